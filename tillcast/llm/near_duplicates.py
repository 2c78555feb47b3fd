"""Near-duplicate documents: MinHash bands propose pairs, full shingle sets confirm them.

Exact copies (equal shingle sets) are merged first by a grouped minimum. The others meet in
band buckets. In a bucket, every member is compared with the smallest one only, which joins a
group of thousands of copies with as many comparisons as members. Buckets that still hold
several components afterwards are compared in full, in blocks: members outside the largest
component with all others. No link between different texts is lost, and no group is gathered in
one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import stored
from tillcast.llm.components import connected_components
from tillcast.llm.shingles import WordHasher, shingle_hashes, slices


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``percent``: least 100 * |A and B| / |A or B| of a link. With 32 bands of 4 minima, a pair
    right at 80 % misses all buckets with a chance of 5e-8. ``block``: members of a bucket that
    one task compares in full with as many others; long texts count as several members."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    block: int = 512


LONG_TEXT = 2048  # shingles that count as one member of a block
ROWS_PER_BAND = 4  # four 16-bit minima make one 64-bit band
_SKETCH = "id long, n_shingles long, set_key binary, bands array<long>"


def _hash_family(count: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20).integers(1, 2**63, size=(2, count, 1), dtype=np.int64).astype(np.uint64)
    return draw[0] | np.uint64(1), draw[1]


def minima(hashes: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each universal hash function a * x + b, 16 bits of the least value over a set."""
    factor, shift = family
    least = np.full(len(factor), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), 2048):
        values = factor * hashes[start : start + 2048]
        values += shift
        np.minimum(least, values.min(axis=1), out=least)
    return (least >> np.uint64(20)).astype(np.uint16)


def _sketcher(settings: NearDuplicateSettings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, family = WordHasher(), _hash_family(settings.bands * ROWS_PER_BAND)
        for batch in slices(batches):
            sizes, keys, bands = [], [], []
            hashes, bounds = words(batch.column(1))
            for first, last in zip(bounds[:-1], bounds[1:]):
                found = np.unique(shingle_hashes(hashes[first:last], settings.shingle_words))
                sizes.append(len(found))
                keys.append(xxhash.xxh128_digest(found.tobytes()) if len(found) else None)
                bands.append(minima(found, family).view(np.int64) if len(found) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_key", "bands"])

    return sketch


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _confirmer(settings: NearDuplicateSettings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs (a, b, text of a, text of b) whose full sets are alike."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last, other = WordHasher(), None, None
        for batch in slices(batches):
            kept = []
            hashes, bounds = words(batch.column(2))
            for i, text in enumerate(batch.column(3).to_pylist()):
                if text != last or other is None:
                    last, other = text, np.unique(shingle_hashes(words.of(text), settings.shingle_words))
                own = np.unique(shingle_hashes(hashes[bounds[i] : bounds[i + 1]], settings.shingle_words))
                kept.append(_alike(own, other, settings.percent))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return confirm


def _block_links(settings: NearDuplicateSettings) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Links between members of two blocks of a bucket that join different components."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        words = WordHasher()
        bands = np.array(rows["bands"].tolist(), dtype=np.int64).view(np.uint16)
        component = rows["component"].to_numpy().copy()
        ids, block = rows["id"].to_numpy(), rows["block"].to_numpy()
        sets: dict[int, np.ndarray] = {}

        def shingles(i: int) -> np.ndarray:
            if i not in sets:
                sets[i] = np.unique(shingle_hashes(words.of(rows["text"].iloc[i]), settings.shingle_words))
            return sets[i]

        # Below this share of equal minima a pair is alike with a chance under one in a billion.
        least = max(0.0, settings.percent / 100 - 0.25)
        found = []
        across = rows["i"].iloc[0] != rows["j"].iloc[0]
        for i in range(len(rows) - 1):
            equal = (bands[i + 1 :] == bands[i]).mean(axis=1)
            for k in np.flatnonzero(equal >= least) + i + 1:
                if component[i] == component[k] or (across and block[i] == block[k]):
                    continue
                if _alike(shingles(i), shingles(k), settings.percent):
                    found.append((ids[i], ids[k]))
                    component[component == component[k]] = component[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def _pivot_links(members: DataFrame, buckets: DataFrame, texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    pairs = members.join(buckets, ["band", "key"]).where("id <> pivot").select("id", "pivot").distinct()
    with_own = pairs.join(texts, "id").withColumnRenamed("text", "text_a")
    with_both = with_own.join(texts.select(F.col("id").alias("pivot"), F.col("text").alias("text_b")), "pivot")
    return with_both.select(F.col("id").alias("a"), F.col("pivot").alias("b"), "text_a", "text_b").mapInArrow(_confirmer(settings), "a long, b long")


def _remaining_links(members: DataFrame, groups: DataFrame, sketches: DataFrame, texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Links inside buckets of three or more members that lie in several components.

    Members of a bucket's largest component meet only the others, which also meet each other."""
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = placed.groupBy("band", "key", "component").agg(
        F.count("*").alias("n"), F.sum("load").alias("load"), F.bit_xor(F.xxhash64("id")).alias("who")
    )
    mixed = parts.groupBy("band", "key").agg(
        F.max(F.struct("load", "component")).alias("main"),
        F.sum("load").alias("load"),
        F.sum("n").alias("n"),
        F.count("*").alias("parts"),
        F.bit_xor("who").alias("who"),
    )
    # Buckets of the same members, met in several bands, are compared once.
    once = mixed.where("parts > 1 and n > 2").groupBy("who", "n").agg(F.min(F.struct("band", "key", "main", "load")).alias("b"))
    # The other members take the first blocks, those of the largest component the blocks after them.
    n_other = F.ceil((F.col("b.load") - F.col("b.main.load")) / settings.block).cast("int")
    n_main = F.ceil(F.col("b.main.load") / settings.block).cast("int")
    once = once.select("b.band", "b.key", F.col("b.main.component").alias("main"), n_other.alias("n_other"), n_main.alias("n_main"))
    dealt = placed.join(once, ["band", "key"]).withColumns({"in_main": F.col("component") == F.col("main"), "hash": F.xxhash64("id")})
    block = F.when(F.col("in_main"), F.col("n_other") + F.pmod("hash", "n_main")).otherwise(F.pmod("hash", "n_other")).cast("int")
    last = F.when(F.col("in_main"), F.col("n_other") - 1).otherwise(F.col("n_other") + F.col("n_main") - 1)
    tasks = dealt.select("band", "key", "id", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    tasks = tasks.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other")
    full = tasks.join(sketches.select("id", "bands"), "id").join(texts, "id")
    return full.groupBy("band", "key", "i", "j").applyInPandas(_block_links(settings), "a long, b long")


def find_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Per document row: the key, n_shingles, component_id and kept.

    The set of a document holds its distinct shingles of ``shingle_words`` words, A-Z
    lower-cased; a shorter text is one shingle, and a null or blank text has an empty set, linked
    with nothing. Documents are linked when their sets are alike by ``percent``; component_id is
    the smallest key that can be reached over links, and ``kept`` marks that document. Rows that
    repeat a key count as one document and are all returned; a null key is its own component,
    null, and kept. Other columns are ignored, whatever their names."""
    source = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(source.mapInArrow(_sketcher(settings), _SKETCH), "sketches")

    identified = sketches.where("set_key is not null and id is not null")
    distinct = stored(identified.groupBy("set_key").agg(F.min(F.struct("id", "n_shingles", "bands")).alias("r")).select("set_key", "r.*"), "distinct")
    rows = distinct.select("id", F.ceil(F.col("n_shingles") / LONG_TEXT).alias("load"), F.posexplode("bands").alias("band", "key"))
    buckets = rows.groupBy("band", "key").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1").select("band", "key", "pivot")
    buckets = stored(buckets, "buckets")
    members = stored(rows.join(buckets.select("band", "key"), ["band", "key"]), "members")
    texts = stored(source.join(members.select("id").distinct(), "id", "left_semi"), "texts")

    links = stored(_pivot_links(members, buckets, texts, settings), "links")
    groups = connected_components(links)
    rest = stored(_remaining_links(members, groups, distinct, texts, settings), "links")
    if not rest.isEmpty():
        groups = connected_components(links.union(rest))

    classes = distinct.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("class"))
    joined = sketches.select("id", "n_shingles", "set_key").join(classes, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("class", "id"))
    return joined.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """``documents`` with one document of each group left: the one with the smallest key."""
    kept = find_near_duplicates(documents, key, text, settings).where("kept").select(F.col(key)).distinct()
    unnamed = documents.where(F.col(key).isNull())
    return documents.join(kept, key, "left_semi").dropDuplicates([key]).union(unnamed)
