"""Rule-based quality filter: text statistics and a threshold table in one Spark projection.

Every figure is a built-in expression over the text column, so a table of any size is
filtered in one pass over its files: no shuffle, no user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import let, words_of

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine ist mit nicht sich und von zu "
    "au avec dans de du en est et il la le les par pas pour que qui sur un une "
    "con del el es esta las los no para por se su y"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a document only while ``numerator / denominator`` lies within [least, most].

    Both names are statistics of :func:`text_statistics`; a zero denominator passes."""

    name: str
    numerator: str
    denominator: str
    least: float | None = None
    most: float | None = None


DEFAULT_RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 18.0),
    Rule("symbol_ratio", "n_symbols", "n_words", None, 0.3),
    Rule("shouting_ratio", "n_exclamations", "n_words", None, 0.5),
    Rule("stop_word_ratio", "n_stop_words", "n_words", 0.01, None),
    Rule("repeated_line_ratio", "n_dup_lines", "n_lines", None, 0.5),
)


def _words_in_repeated_windows(words: Column) -> Column:
    """Number of words covered by windows of eight words that occur twice or more.

    Windows are compared by 64-bit hashes. Sorting (hash, position) brings equal windows
    together; the union of their spans then follows from the gaps between their starts."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, j: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, j + 1) - p, F.lit(WINDOW_WORDS))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated_starts(ordered: Column) -> Column:
        def start(x: Column, j: Column) -> Column:
            same = (F.get(ordered, j + 1)["h"] == x["h"]) | ((j > 0) & (F.get(ordered, F.greatest(j - 1, F.lit(0)))["h"] == x["h"]))
            return F.when(same, x["i"])

        return F.array_sort(F.filter(F.transform(ordered, start), lambda p: p.isNotNull()))

    def from_hashes(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(pairs), lambda ordered: let(repeated_starts(ordered), covered))
        )

    def joined(span: int) -> Callable[[Column], Column]:
        return lambda hs: F.transform(hs, lambda h, i: F.xxhash64(h, F.get(hs, i + span)))

    # Hashes of spans of 1, 2, 4 and then 8 words: each doubling joins two neighbouring spans.
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for span in (1, 2, 4):
        hashes = let(hashes, joined(span))
    whole = let(hashes, lambda hs: F.slice(hs, F.lit(1), F.size(hs) - (WINDOW_WORDS - 1)))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(let(whole, from_hashes))


def text_statistics(text: Column) -> Column:
    """A struct of counts (all long) of one text; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_exclamations, n_stop_words,
    n_lines (lines with a word), n_dup_lines (of those, lines equal to an earlier one) and
    n_repeat_words (words in eight-word windows that occur twice or more)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)

    def without(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def statistics(words: Column) -> Column:
        stop = F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))
        figures = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": without(SYMBOLS + "+"),
            "n_exclamations": without("!+"),
            "n_stop_words": F.size(stop),
            "n_repeat_words": _words_in_repeated_windows(words),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in figures.items()])

    def line_statistics(rows: Column) -> Column:
        return F.struct(F.size(rows).cast("long").alias("n_lines"), (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"))

    return F.struct(let(words_of(text), statistics).alias("w"), let(lines, line_statistics).alias("l"))


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations", "n_stop_words")


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression over the statistics' columns: true when every rule holds."""

    def holds(rule: Rule) -> Column:
        value, size = F.col(rule.numerator), F.col(rule.denominator)
        bounds = [value >= rule.least * size] if rule.least is not None else []
        bounds += [value <= rule.most * size] if rule.most is not None else []
        return reduce(Column.__and__, bounds, F.lit(True))

    return reduce(Column.__and__, map(holds, rules), F.lit(True))


def apply_quality_rules(
    documents: DataFrame,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    rules: tuple[Rule, ...] = DEFAULT_RULES,
    min_words: int = 20,
    max_repeated_percent: int = 30,
) -> DataFrame:
    """The ``keep`` columns, the text statistics, ``base_failed`` and ``kept`` per document.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated_percent`` % of
    the words lie in repeated windows. ``kept``: the base holds and so does every rule. Null and
    empty texts have zero counts and fail. Repeated rows each give a row, in no set order; an
    empty table gives an empty result; other columns of the input are ignored."""
    found = documents.select(*keep, text_statistics(F.col(text)).alias("_statistics"))
    flat = found.select(*keep, *[F.col(f"_statistics.{'l' if n in ('n_lines', 'n_dup_lines') else 'w'}.{n}").alias(n) for n in STATISTICS])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return flat.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & compile_rules(rules))
