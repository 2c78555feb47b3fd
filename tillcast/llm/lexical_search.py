"""Ranked lexical search: the best documents of a whole table for every text of a query set.

Documents are reduced once to their counts of the terms that queries hold. Tasks then go through
them in blocks. For a query, one bit per term marks the documents of the block that hold it, and
documents with the same bits form a group. The largest score that a group can reach follows from its
bits. Groups are scored from the most promising one down, until no other can enter the best ``k``.

Weights and scores are whole numbers, so results do not depend on the order of additions."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.columns import stored

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Queries that one pass over the documents answers; their terms are sent to every task.
QUERIES_PER_PASS = 5_000
# A term's weight in a document grows with its count up to this limit, slower in long documents.
SATURATION, LENGTH_SHARE = 12, 25
_COUNTED = "id long, n_terms long, terms array<int>, counts array<int>"
_LAST = np.iinfo(np.int64).max  # stands for a missing id, after all others

Batches = Iterator[pa.RecordBatch]


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Query:
    """Numbers of a query's distinct terms and how often it holds each."""

    terms: np.ndarray
    repeats: np.ndarray


def _count_terms(vocabulary: dict[bytes, int]) -> Callable[[Batches], Batches]:
    """Per document the number of its terms and the counts of those in ``vocabulary``."""

    def count(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                lengths, sizes, terms, counts = [], [0], [], []
                for text in part.column(1).to_pylist():
                    words = terms_of(text)
                    found = Counter(filter(None, map(vocabulary.get, words)))
                    lengths.append(len(words))
                    sizes.append(sizes[-1] + len(found))
                    terms.extend(found.keys())
                    counts.extend(found.values())
                lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths, pa.int64()), *lists], ["id", "n_terms", "terms", "counts"])

    return count


def _count_documents(batches: Batches) -> Batches:
    """The number of documents that hold each term."""
    total = np.zeros(1, dtype=np.int64)
    for batch in batches:
        found = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
        found[: len(total)] += total
        total = found
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["term", "n"])


@dataclass
class Best:
    """The best documents found for a query, by falling score and rising id."""

    k: int
    scores: np.ndarray
    ids: np.ndarray

    def least(self) -> int:
        """A document needs this score to be listed; ties are decided by id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))
        order = order[scores[order] > 0][: self.k]
        self.scores, self.ids = scores[order], ids[order]


class Block:
    """Documents with their terms turned around: for each term its documents and what it adds there."""

    def __init__(self, batch: pa.RecordBatch, n_documents: int, n_terms: int):
        self.ids = batch.column(0).fill_null(_LAST).to_numpy()
        terms, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        sizes = batch.column(2).value_lengths().to_numpy()
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column(1).to_numpy() * n_documents // n_terms
        documents = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(terms, kind="stable")
        terms, self.documents, counts = terms[order], documents[order], counts[order]
        self.gain = 1_000_000_000 * counts // (1000 * counts + SATURATION * length[self.documents])
        present, starts = np.unique(terms, return_index=True)
        self.places = dict(zip(present.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(terms)])))
        self.most = dict(zip(present.tolist(), np.maximum.reduceat(self.gain, starts).tolist())) if len(terms) else {}

    def search(self, query: Query, weights: np.ndarray, best: Best) -> None:
        """Add the documents of this block that belong to the best of ``query``."""
        held = [(t, int(weights[t]) * int(r)) for t, r in zip(query.terms.tolist(), query.repeats.tolist()) if t in self.places]
        if not held:
            return
        masks = np.zeros((-(-len(held) // 64), len(self.ids)), dtype=np.uint64)
        for bit, (term, _) in enumerate(held):
            masks[bit // 64, self.documents[slice(*self.places[term])]] |= np.uint64(1 << bit % 64)
        group, first = np.zeros(len(self.ids), dtype=np.int64), np.zeros(1, dtype=np.int64)
        for word in masks:
            values, code = np.unique(word, return_inverse=True)
            _, first, group = np.unique(group * len(values) + code, return_index=True, return_inverse=True)
        limit = np.zeros(len(first), dtype=np.int64)
        for bit, (term, weight) in enumerate(held):
            limit += (masks[bit // 64, first] >> np.uint64(bit % 64) & np.uint64(1)).astype(np.int64) * (weight * self.most[term])
        by_group = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group))
        falling = np.argsort(-limit, kind="stable")
        at, step = 0, 8
        # A group whose limit equals the least score may still win by a smaller id.
        while at < len(falling) and limit[falling[at]] >= best.least():
            groups = [g for g in falling[at : at + step] if limit[g] >= best.least()]
            chosen = np.sort(np.concatenate([by_group[ends[g - 1] if g else 0 : ends[g]] for g in groups]))
            best.add(self._scores(chosen, held), self.ids[chosen])
            at, step = at + step, 2 * step

    def _scores(self, chosen: np.ndarray, held: list[tuple[int, int]]) -> np.ndarray:
        scores = np.zeros(len(chosen), dtype=np.int64)
        for term, weight in held:
            start, end = self.places[term]
            documents = self.documents[start:end]
            place = np.minimum(np.searchsorted(documents, chosen), len(documents) - 1)
            scores += np.where(documents[place] == chosen, weight * self.gain[start + place], 0)
        return scores


def _search(queries: list[Query], weights: np.ndarray, n_documents: int, n_terms: int, k: int) -> Callable[[Batches], Batches]:
    def search(batches: Batches) -> Batches:
        none = np.zeros(0, dtype=np.int64)
        best = [Best(k, none, none) for _ in queries]
        for batch in batches:
            block = Block(batch, n_documents, n_terms)
            for query, found in zip(queries, best):
                block.search(query, weights, found)
        ids = np.concatenate([b.ids for b in best])
        columns = [
            pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), pa.int32()),
            pa.array(ids, pa.int64(), mask=ids == _LAST),
            pa.array(np.concatenate([b.scores for b in best]), pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    return search


def _answer(source: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best documents for at most ``QUERIES_PER_PASS`` queries of ``item`` and ``text``."""
    spark = source.sparkSession
    rows = queries.collect()
    counted = [Counter(terms_of(r["text"])) for r in rows]
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*counted)), start=1)}
    documents = stored(source.mapInArrow(_count_terms(vocabulary), _COUNTED), "terms")
    size = documents.where("n_terms > 0").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("n_terms"), F.lit(1)).alias("terms")).first()
    # One row per term of the queries.
    holding = documents.select("terms").mapInArrow(_count_documents, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    weights = np.zeros(len(vocabulary) + 1, dtype=np.int64)
    for r in holding:
        weights[r["term"]] = math.floor(1000 * math.log((2 * size["n"] + 2) / (2 * r["n"] + 1)))
    plans = [Query(np.array([vocabulary[t] for t in c], dtype=np.int64), np.array(list(c.values()), dtype=np.int64)) for c in counted]
    found = documents.mapInArrow(_search(plans, weights, size["n"], size["terms"], k), "query int, id long, score long")
    items = spark.createDataFrame([(n, r["item"]) for n, r in enumerate(rows)], f"query int, item {queries.schema['item'].dataType.simpleString()}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(items), "query").select("item", "rank", "id", "score")  # one row per query of the pass


def rank_documents(
    documents: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents for every query: its key, rank (from 1), the document's key, score.

    Rare terms weigh more, repeated ones add less each time, and long documents need more of them.
    Equal scores are ranked by ascending key, missing keys last. Documents that score 0 are left
    out, so a query without terms has no rows. Null texts have no terms. Repeated documents are
    ranked one by one, repeated queries once; other columns are ignored."""
    source = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    asked = queries.select(F.col(query_key).alias("item"), F.col(query_text).cast("binary").alias("text")).distinct()
    passes = max(1, -(-asked.count() // QUERIES_PER_PASS))
    parts = [asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == p) for p in range(passes)]
    found = reduce(DataFrame.union, [_answer(source, part, k) for part in parts])
    return found.select(F.col("item").alias(query_key), "rank", F.col("id").alias(key), "score")
