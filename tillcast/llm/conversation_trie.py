"""The prefix trie of conversations: which openings they share, and the tokens that sharing saves.

Turns are hashed in blocks of fixed length. A block's digest also covers all turns before it, so
conversations with the same digest agree up to its end. Only where blocks with the same
predecessor differ can a conversation leave the others inside a block; only there are turns
compared one by one. Elsewhere all turns of a block have the same members and are handled as one.

Sums over a node's subtree are taken along the conversations that pass through it: what a node
adds is counted for one of its members alone, so that no level waits for the one below."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.columns import count_words, stored

BLOCK_TURNS = 4
# Groups with a larger share of the rows than one in so many are sent to all tasks. There can't be more.
HOT_SHARE = 1000
# Conversations whose ids are joined to one text before it is hashed.
IDS_PER_TEXT = 50_000
ROOT, ABOVE_ROOT = b"root", b"none"
_BLOCKS = "conv_id long, depth int, parent binary, digest binary, turns array<struct<digest: binary, words: long>>, ends boolean"
_TURNS = pa.list_(pa.struct([("digest", pa.binary()), ("words", pa.int64())]))

Batches = Iterator[pa.RecordBatch]


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Batches:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def _hash_blocks(batches: Batches) -> Batches:
    """Blocks of each conversation, whose rows come in order; the first one is the textless root."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("parent", pa.binary()), ("digest", pa.binary()), ("turns", _TURNS), ("ends", pa.bool_())])

    def blocks() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            depth, parent, digest, turns = 0, ABOVE_ROOT, ROOT, [{"digest": ROOT, "words": 0}]
            for _, content, words in rows:
                if content is None:
                    continue
                if depth == 0 or len(turns) == BLOCK_TURNS:
                    yield conv_id, depth, parent, digest, turns, False
                    depth, parent, turns = depth + len(turns), digest, []
                digest = hashlib.md5(digest + content).digest()
                turns.append({"digest": digest, "words": words})
            yield conv_id, depth, parent, digest, turns, True

    return _batches(blocks(), schema)


def _join_ids(batches: Batches) -> Batches:
    """Ids of each node, in order, as texts of limited length."""
    schema = pa.schema([("digest", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])

    def texts() -> Iterator[tuple]:
        for digest, rows in groupby(_rows(batches), key=lambda row: row[0]):
            for _, part in groupby(enumerate(rows), key=lambda row: row[0] // IDS_PER_TEXT):
                ids = [conv_id for _, (_, conv_id) in part]
                yield digest, ids[0], ",".join(map(str, ids))

    return _batches(texts(), schema, 1000)


def _hash_ids(batches: Batches) -> Batches:
    def hashes() -> Iterator[tuple]:
        for digest, rows in groupby(_rows(batches), key=lambda row: row[0]):
            found, comma = hashlib.sha256(), ""
            for _, _, ids in rows:
                found.update((comma + ids).encode())
                comma = ","
            yield digest, found.hexdigest()

    return _batches(hashes(), pa.schema([("digest", pa.binary()), ("ends_sha256", pa.string())]))


def _join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group. ``groups`` holds its number of rows as ``n_convs``;
    the few groups with many rows are joined by broadcast, so that no task gets them whole."""
    hot = F.broadcast(groups.where(F.col("n_convs") * HOT_SHARE > total))
    cold = groups.where(F.col("n_convs") * HOT_SHARE <= total)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(cold, key))


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.md5(role), text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("content"), count_words(F.col("text")).alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "content")
    return stored(ordered.select("conv_id", "content", "words").mapInArrow(_hash_blocks, _BLOCKS), "blocks")


def _segments(blocks: DataFrame, total: int) -> DataFrame:
    """Runs of turns with the same members: whole blocks, and single turns where blocks differ."""
    same = blocks.groupBy("digest").agg(F.count(F.lit(1)).alias("n_convs"))
    following = blocks.groupBy("parent").agg(F.count(F.lit(1)).alias("n_convs"))
    sized = _join_groups(blocks, same, "digest", total).withColumnRenamed("n_convs", "n_same")
    known = _join_groups(sized, following, "parent", total)
    whole = F.array(F.struct(F.lit(0).alias("at"), "digest", F.col("turns.words").alias("words")))
    single = F.transform("turns", lambda turn, at: F.struct(at.alias("at"), turn["digest"].alias("digest"), F.array(turn["words"]).alias("words")))
    runs = known.withColumn("last", F.size("turns")).select("conv_id", "depth", "ends", "last", F.explode(F.when(F.col("n_same") == F.col("n_convs"), whole).otherwise(single)).alias("run"))
    ends = F.col("ends") & (F.col("run.at") + F.size("run.words") == F.col("last"))
    return stored(runs.select("conv_id", (F.col("depth") + F.col("run.at")).alias("depth"), "run.digest", "run.words", ends.alias("ends")), "segments")


def _end_hashes(segments: DataFrame) -> DataFrame:
    """Per node the hash of the ids of the conversations that end there."""
    ends = segments.where("ends").select("digest", "conv_id")
    texts = ends.repartitionByRange("digest", "conv_id").sortWithinPartitions("digest", "conv_id").mapInArrow(_join_ids, "digest binary, first long, ids string")
    return texts.repartition("digest").sortWithinPartitions("digest", "first").mapInArrow(_hash_ids, "digest binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d is a sequence of d turns, equal in role and text; the root has none. Returns
    conv_id (the smallest of its members, the conversations that start so), depth,
    parent_conv_id, n_convs (members), n_children, n_leaves and saved_tokens (words that need not
    be read again, both over the whole subtree) and ends_sha256 (of the ascending, comma-joined ids
    of the members that end there).

    ``conversations`` may list further ids, which belong to the root only. Turns are ordered by
    number, null first, equal numbers by content. A null role or text is an empty one; rows without
    a conv_id belong to no conversation; other columns are ignored; without conversations there is
    no root. One task reads the turns of a conversation one after another, holding one block."""
    blocks = _blocks(turns, conversations)
    segments = _segments(blocks, blocks.count())
    groups = segments.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("first_conv"), F.count_if("ends").alias("n_ends")
    )
    members = _join_groups(segments, groups, "digest", segments.count())
    first = (F.col("conv_id") == F.col("first_conv")).cast("long")
    words = F.aggregate("words", F.lit(0).cast("long"), lambda a, n: a + n)
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passing = members.withColumn("first", first).select(
        "digest", "depth", "words", "n_convs", "first_conv", "n_ends",
        F.lead("first_conv").over(upwards).alias("parent_conv"),
        F.coalesce(F.lag("first").over(upwards), F.lit(0)).alias("children"),
        F.sum(F.when(F.col("n_convs") == F.col("n_ends"), F.col("first")).otherwise(0)).over(below).alias("leaves"),
        F.sum(words * (1 - F.col("first"))).over(below).alias("saved"),
    )
    same = [F.first(c).alias(c) for c in ("depth", "words", "n_convs", "first_conv", "parent_conv")]
    runs = passing.groupBy("digest").agg(*same, *[F.sum(c).alias(c) for c in ("children", "leaves", "saved")])
    known = runs.join(_end_hashes(segments), "digest", "left")
    nodes = known.select("*", F.posexplode("words").alias("at", "own_words"), F.size("words").alias("size"))
    inner = F.col("at") + 1 < F.col("size")
    before = F.aggregate(F.slice("words", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda a, n: a + n)
    return nodes.select(
        F.col("first_conv").alias("conv_id"),
        (F.col("depth") + F.col("at")).cast("long").alias("depth"),
        F.when(F.col("at") == 0, F.col("parent_conv")).otherwise(F.col("first_conv")).alias("parent_conv_id"),
        "n_convs",
        F.when(inner, 1).otherwise(F.col("children")).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") - (F.col("n_convs") - 1) * before).alias("saved_tokens"),
        F.when(inner | F.col("ends_sha256").isNull(), F.sha2(F.lit(""), 256)).otherwise(F.col("ends_sha256")).alias("ends_sha256"),
    )
