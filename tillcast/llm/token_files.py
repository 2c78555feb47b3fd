"""Documents as files of compressed token ids, in the order of their keys.

A token file set is a folder of Parquet tables:

* ``frequencies``: token, frequency: the shared table of the entropy coder.
* ``blocks``: one row per block of whole documents: shard and block number, the documents' keys
  and token counts, the coders' checkpoints, the coded words and a checksum. A block decodes
  without any other block.
* ``index``: the number of tokens before each block.

Tasks write through Spark's output commit, so lost executors leave no partial or repeated blocks."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillcast.llm.columns import stored
from tillcast.llm.token_coding import LANES, TokenCoder, scaled_frequencies
from tillcast.llm.word_tokens import word_tokenizer
from tillcast.session import run_dir

BLOCK_TOKENS = 65_536
_RAW = "shard int, block int, ids array<long>, sizes array<int>, tokens binary"
_CODED = "shard int, block int, ids array<long>, sizes array<int>, states binary, segment_words array<long>, words binary, checksum long"
_READ = "id long, n_tokens long, ids_crc32 long, shard int, block int, place long"

Batches = Iterator[pa.RecordBatch]


def encoder(tokenizer_json: str, by_word: bool) -> Callable[[list[str]], Iterable[bytes]]:
    """Texts to token ids, as little-endian 32-bit integers; ``by_word`` keeps words in memory."""
    if by_word:
        return word_tokenizer(tokenizer_json).encode
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda texts: (np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False))


def _tokenize(tokenizer_json: str, end_id: int, by_word: bool) -> Callable[[Batches], Batches]:
    def blocks(batches: Batches) -> Batches:
        encode, end = encoder(tokenizer_json, by_word), np.array([end_id], dtype="<u4").tobytes()
        number, ids, parts, filled, shard = 0, [], [], 0, 0

        def block() -> pa.RecordBatch:
            sizes = [len(p) // 4 for p in parts]
            row = [[shard], [number], [ids], [sizes], [b"".join(parts)]]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], ["shard", "block", "ids", "sizes", "tokens"])

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                keys, texts, shards = (c.to_pylist() for c in batch.slice(start, 256).columns)
                shard = shards[0]
                for key, tokens in zip(keys, encode(texts)):
                    ids.append(key)
                    parts.append(tokens + end)
                    filled += len(tokens) // 4 + 1
                    if filled >= BLOCK_TOKENS:
                        yield block()
                        number, ids, parts, filled = number + 1, [], [], 0
        if ids:
            yield block()

    return blocks


def _count_tokens(batches: Batches) -> Batches:
    counts = np.zeros(1, dtype=np.int64)
    for batch in batches:
        for tokens in batch.column(0):
            found = np.bincount(np.frombuffer(tokens.as_buffer(), dtype="<u4"))
            if len(found) > len(counts):
                counts = np.pad(counts, (0, len(found) - len(counts)))
            counts[: len(found)] += found
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())], ["token", "n"])


def _encode(frequencies: np.ndarray) -> Callable[[Batches], Batches]:
    def encode(batches: Batches) -> Batches:
        coder = TokenCoder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                raw = row.column(4)[0].as_buffer()
                states, sizes, words = coder.encode(np.frombuffer(raw, dtype="<u4"))
                coded = [pa.array([states.astype("<u8").tobytes()], pa.binary()), pa.array([sizes], pa.list_(pa.int64()))]
                coded += [pa.array([words.astype("<u4").tobytes()], pa.binary()), pa.array([zlib.crc32(raw)], pa.int64())]
                names = ["shard", "block", "ids", "sizes", "states", "segment_words", "words", "checksum"]
                yield pa.RecordBatch.from_arrays([*row.columns[:4], *coded], names)

    return encode


def decode_block(coder: TokenCoder, row: dict) -> np.ndarray:
    """The token ids of one row of ``blocks``; a wrong checksum is an error."""
    states = np.frombuffer(row["states"], dtype="<u8").reshape(-1, LANES)
    tokens = coder.decode(states, np.array(row["segment_words"], dtype=np.int64), np.frombuffer(row["words"], dtype="<u4"))
    tokens = tokens[: sum(row["sizes"])].astype("<u4")
    if zlib.crc32(tokens.tobytes()) != row["checksum"]:
        raise ValueError(f"token block {row['shard']}/{row['block']} is damaged")
    return tokens


def _digest(frequencies: np.ndarray) -> Callable[[Batches], Batches]:
    def digest(batches: Batches) -> Batches:
        coder = TokenCoder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                tokens, sizes = memoryview(decode_block(coder, row)).cast("B"), np.array(row["sizes"], dtype=np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(tokens[4 * (e - n) : 4 * e]) for n, e in zip(sizes.tolist(), ends.tolist())]
                fixed = [pa.array([row[k]] * len(sizes), pa.int32()) for k in ("shard", "block")]
                columns = [pa.array(row["ids"], pa.int64()), pa.array(sizes), pa.array(sums, pa.int64()), *fixed, pa.array(ends - sizes)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids_crc32", "shard", "block", "place"])

    return digest


def write_token_files(
    documents: DataFrame, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text", by_word: bool = False, path: str | None = None
) -> str:
    """Tokenize ``documents`` and write a token file set; returns its folder.

    Documents lie in ascending order of ``key``, null first; rows that repeat a key stay together
    in order of their text. Each document ends with ``end_id``; a null text is empty. ``by_word``
    states that the tokenizer drops white space, which allows each word to be tokenized once.
    Without ``path`` a new folder below the shared checkpoint folder is used. Other columns are
    ignored, and an empty table gives a file set without blocks."""
    path = path or run_dir(documents.sparkSession, "corpus", f"tokens-{uuid.uuid4().hex}")
    source = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id", "text").withColumn("shard", F.spark_partition_id())
    raw = stored(ordered.mapInArrow(_tokenize(tokenizer_json, end_id, by_word), _RAW), "tokens")

    counts = raw.select("tokens").mapInArrow(_count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = {r["token"]: r["n"] for r in counts.collect()}  # one row per entry of the vocabulary
    frequencies = np.zeros(max([end_id, *found]) + 1, dtype=np.int64)
    frequencies[list(found)] = list(found.values())
    frequencies = scaled_frequencies(frequencies)
    table = [(int(t), int(frequencies[t])) for t in np.flatnonzero(frequencies)]
    documents.sparkSession.createDataFrame(table, "token long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")

    # The words are random bits, which another compression could not shorten.
    raw.mapInArrow(_encode(frequencies), _CODED).write.option("compression", "none").parquet(f"{path}/blocks")
    sizes = raw.select("shard", "block", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", F.coalesce(F.sum("n").over(before.orderBy("shard")), F.lit(0)).alias("first"))
    within = F.coalesce(F.sum("n").over(before.partitionBy("shard").orderBy("block")), F.lit(0))
    sizes.withColumn("within", within).join(shards, "shard").select("shard", "block", (F.col("first") + F.col("within")).alias("first_token")).write.parquet(f"{path}/index")
    return path


def read_frequencies(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    frequencies = np.zeros(max(r["token"] for r in rows) + 1, dtype=np.int64)
    frequencies[[r["token"] for r in rows]] = [r["frequency"] for r in rows]
    return frequencies


def read_token_digests(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Decode a token file set: per document its key, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    blocks = spark.read.schema(_CODED).parquet(f"{path}/blocks")
    found = blocks.mapInArrow(_digest(read_frequencies(spark, path)), _READ)
    index = spark.read.schema("shard int, block int, first_token long").parquet(f"{path}/index")
    return found.join(index, ["shard", "block"]).select(F.col("id").alias(key), (F.col("first_token") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
