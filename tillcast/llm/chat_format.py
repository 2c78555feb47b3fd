"""Chat transcripts for training, rebuilt from event logs.

A log holds whole messages, streamed deltas, edits and regenerations. Events are folded per
message, messages are put in order per conversation, and a template renders them with a mask of
the text to learn from. All steps are Spark expressions.

The template writes ``<turn ROLE>TEXT</turn>`` and a line break per message. Inside roles and
texts a backslash and angle brackets are escaped, so no text can forge a turn, and
:func:`read_turns` gets every text back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import let, part_of, pieces_of, scan

REPLACING = ("message", "edit", "regenerate")
_TURN = "<turn ([^>]*+)>([^<]*+)</turn>\n"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: between escaped backslashes, only bracket codes follow a backslash."""
    parts = F.split(text, r"\\\\")
    plain = F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\l"), F.lit("<")), F.lit("\\g"), F.lit(">")))
    return F.array_join(plain, "\\")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, place, role, text) of a log (conv_id, seq, event, message_id, role, text).

    ``message``, ``edit`` and ``regenerate`` set a message's text anew, any other event (``delta``)
    adds to it. An event without ``message_id`` is a message of its own. A message stands where its
    first event stood and has the first role given; null texts are empty."""
    text = F.coalesce("text", F.lit(""))
    single = events.where("message_id is null").select("conv_id", F.col("seq").alias("place"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    sets = F.coalesce(F.col("event").isin(*REPLACING), F.lit(False))
    event = F.struct("seq", (~sets).alias("adds"), text.alias("text"), "role")
    logs = events.where("message_id is not null").groupBy("conv_id", "message_id").agg(F.sort_array(F.collect_list(event)).alias("log"))

    last_set = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(~e["adds"], i))), F.lit(0))
    parts = let(last_set, lambda first: F.transform(F.filter("log", lambda e, i: i >= first), lambda e: e["text"]))
    role = F.get(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(0))
    folded = logs.select("conv_id", F.get("log", F.lit(0))["seq"].alias("place"), F.coalesce(role, F.lit("")).alias("role"), F.array_join(parts, "").alias("text"))
    return single.union(folded)


def format_conversations(events: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) per conversation of an event log.

    Messages stand in order of their place; ties are ordered by role and text, and repeated rows
    are all kept. One task builds a conversation, so each has to fit into its memory.
    ``loss_spans`` lists where the texts of the role ``learn_from`` stand in ``formatted``: struct of
    start and end in code points, end exclusive. Other columns are ignored; an empty log gives no
    conversations."""
    turns = fold_events(events).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))

    def render(turn: Column) -> Column:
        head = F.concat(F.lit("<turn "), escape(turn["role"]), F.lit(">"))
        return F.struct(head.alias("head"), escape(turn["text"]).alias("body"), (turn["role"] == learn_from).alias("learn"))

    def body_end(start: Column, piece: Column) -> Column:
        return start + F.length(piece["head"]) + F.length(piece["body"])

    def learned(start: Column, piece: Column) -> Column:
        span = F.struct((start + F.length(piece["head"])).alias("start"), body_end(start, piece).alias("end"))
        return F.when(piece["learn"], F.array(span)).otherwise(F.array().cast("array<struct<start:int,end:int>>"))

    def formatted(pieces: Column) -> Column:
        text = F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["body"], F.lit("</turn>\n"))), "")
        spans = scan(pieces, F.lit(0), lambda start, p: body_end(start, p) + len("</turn>\n"), learned, "struct<start:int,end:int>")
        return F.struct(text.alias("formatted"), spans.alias("loss_spans"))

    return turns.select("conv_id", let(F.transform("turns", render), formatted).alias("f")).select("conv_id", "f.*")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of struct of role and text, unescaped."""
    roles = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return let(pieces_of(formatted), lambda pieces: F.transform(loss_spans, lambda s: unescape(part_of(pieces, s["start"], s["end"]))))
