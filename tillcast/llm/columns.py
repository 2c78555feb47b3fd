"""Small building blocks shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import run_dir

# Words are maximal runs of characters other than ASCII white space.
WHITE_SPACE = "[\\x20\\x09-\\x0D]"
WORD = "[^\\x20\\x09-\\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


# Elements that grow into an array at a time, and characters of a text that are looked through for a part.
_CHUNK = 256
_PIECE_BITS = 10


def scan(values: Column, zero: Column, step: Callable[[Column, Column], Column], item: Callable[[Column, Column], Column], kind: str) -> Column:
    """The elements of the arrays ``item(state, value)`` for each value in turn.

    ``step(state, value)`` gives the next state, the first is ``zero``; ``kind`` is the type of an
    element. Results are gathered in chunks, since an array that grows is copied each time."""

    def add(done: Column, value: Column) -> Column:
        return F.struct(step(done["state"], value).alias("state"), F.concat(done["items"], item(done["state"], value)).alias("items"))

    def over(array: Column) -> Column:
        def add_chunk(done: Column, i: Column) -> Column:
            start = F.struct(done["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("items"))
            part = F.aggregate(F.slice(array, i * _CHUNK + 1, F.lit(_CHUNK)), start, add)
            return let(part, lambda p: F.struct(p["state"].alias("state"), F.concat(done["items"], F.array(p["items"])).alias("items")))

        none = F.struct(zero.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("items"))
        last = F.floor(F.greatest(F.size(array) - 1, F.lit(0)) / _CHUNK).cast("int")
        return F.flatten(F.aggregate(F.sequence(F.lit(0), last), none, add_chunk)["items"])

    return let(values, over)


def pieces_of(text: Column) -> Column:
    """A text in pieces of equal length, for :func:`part_of`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << _PIECE_BITS}}}+"), F.lit(0))


def part_of(pieces: Column, start: Column, end: Column) -> Column:
    """The characters of a text from ``start`` to before ``end``, without a walk from its beginning."""
    first = F.shiftright(start, _PIECE_BITS)
    near = F.array_join(F.transform(F.sequence(first, F.shiftright(end, _PIECE_BITS)), lambda i: F.get(pieces, i)), "")
    return F.substring(near, start - F.shiftleft(first, _PIECE_BITS) + 1, end - start)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE + "+"), "")


def count_words(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor. Every call writes to a new
    folder, so concurrent and repeated runs never meet.
    """
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
