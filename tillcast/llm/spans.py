"""Pattern matches with their positions, as plain Spark expressions.

A span is a struct of ``start`` and ``end`` (code points, end exclusive), ``rank`` and ``kind``
of the pattern, the matched ``text`` and a ``score``. Spans sort by start, then rank."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.llm.columns import let, part_of, pieces_of, scan

CONTEXT_CHARS = 40
WHOLE_CHARS = 80
SPAN = "struct<start:int,rank:int,end:int,kind:string,text:string,score:double>"


@dataclass(frozen=True)
class Pattern:
    """Leftmost non-overlapping matches of a regular expression that pass ``valid``.

    ``score`` rates a match from its text and the ``CONTEXT_CHARS`` characters before it; the default
    is 1. Where ``regex`` takes only the beginning of a span, ``whole`` matches all of it in the
    ``WHOLE_CHARS`` characters from there on: a span can then begin inside one that is not valid."""

    kind: str
    regex: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    score: Callable[[Column, Column], Column] = lambda match, before: F.lit(1.0)
    whole: str | None = None


def _starts(gaps: Column, matches: Column) -> Column:
    """Where each match starts, from the texts between the matches."""
    sizes = F.zip_with(gaps, matches, lambda g, m: F.struct(F.length(g).alias("gap"), F.coalesce(F.length(m), F.lit(0)).alias("match")))
    return scan(sizes, F.lit(0), lambda at, s: at + s["gap"] + s["match"], lambda at, s: F.array(at + s["gap"]), "int")


def find(text: Column, pattern: Pattern, rank: int = 0) -> Column:
    """The array of spans of one pattern in a text; empty for a null text.

    Splitting a text by a pattern cuts it at exactly the matches that extracting the pattern
    lists, so the pieces between them give the positions."""
    none = F.array().cast(f"array<{SPAN}>")

    def locate(matches: Column) -> Column:
        def spans(starts: Column, pieces: Column) -> Column:
            def span(match: Column, i: Column) -> Column:
                start = F.get(starts, i)
                if pattern.whole:
                    match = F.regexp_extract(part_of(pieces, start, start + WHOLE_CHARS), pattern.whole, 0)
                before = part_of(pieces, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start)
                rated = pattern.score(match, before).cast("double")
                parts = {"start": start, "rank": F.lit(rank), "end": start + F.length(match), "kind": F.lit(pattern.kind), "text": match, "score": rated}
                return F.struct(*[v.alias(k) for k, v in parts.items()])

            return F.filter(F.transform(matches, span), lambda s: pattern.valid(s["text"]))

        located = let(_starts(F.split(text, pattern.regex), matches), lambda starts: let(pieces_of(text), lambda pieces: spans(starts, pieces)))
        return F.when(F.size(matches) == 0, none).otherwise(located)

    return F.coalesce(let(F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0)), locate), none)


def find_all(text: Column, patterns: tuple[Pattern, ...], first_rank: int = 0) -> Column:
    """The spans of all patterns by start, then in the order of the patterns."""
    return F.sort_array(F.concat(*[find(text, p, first_rank + i) for i, p in enumerate(patterns)]))


def listed(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``.

    All are passed in order: a span at its end, when the others that start before it are known, and
    how far the longest of them reaches."""

    def place(at: str, other: bool) -> Callable[[Column], Column]:
        return lambda s: F.struct(s[at].alias("at"), F.lit(other).alias("other"), s.alias("span"))

    in_order = F.sort_array(F.concat(F.transform(spans, place("end", False)), F.transform(others, place("start", True))))
    none = F.array().cast(f"array<{SPAN}>")
    free = scan(
        in_order,
        F.lit(0),
        lambda reach, p: F.when(p["other"], F.greatest(reach, p["span"]["end"])).otherwise(reach),
        lambda reach, p: F.when(~p["other"] & (reach <= p["span"]["start"]), F.array(p["span"])).otherwise(none),
        SPAN,
    )
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(free)
