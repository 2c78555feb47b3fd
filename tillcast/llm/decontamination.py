"""Benchmark passages inside documents: runs of words as long as an item and similar to it.

A run at least ``least`` similar to an item lacks at most 1 - ``least`` of the item's shingles. So
of any larger share of them, its seeds, it holds one. Where a document has a seed, the exact
similarity of weighted shingles decides on every run around it, so that none is missed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.shingles import WordHasher, shingle_hashes, slices

_STEP = 1 << 18  # words whose shingles are in memory at a time


@dataclass
class _Seeds:
    """The seeds of one width in words, by hash, with the item of each."""

    width: int
    hashes: np.ndarray
    items: np.ndarray
    shift: np.uint64
    known: np.ndarray  # whether any seed begins with these bits

    @classmethod
    def build(cls, width: int, hashes: np.ndarray, items: np.ndarray) -> _Seeds:
        order, bits = np.argsort(hashes, kind="stable"), len(hashes).bit_length() + 4
        known, shift = np.zeros(1 << bits, dtype=bool), np.uint64(64 - bits)
        known[hashes >> shift] = True
        return cls(width, hashes[order], items[order], shift, known)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, item) of every seed in ``words``."""
        found = shingle_hashes(words, self.width)
        hit = np.flatnonzero(self.known[found >> self.shift])
        first = np.searchsorted(self.hashes, found[hit], "left")
        count = np.searchsorted(self.hashes, found[hit], "right") - first
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(hit, count), self.items[entry]


@dataclass
class BenchmarkIndex:
    """The items of a benchmark: their shingles, and their seeds by width."""

    ids: list[int]
    lengths: list[int]
    shingles: list[tuple[np.ndarray, np.ndarray]]
    seeds: list[_Seeds]
    shingle_words: int
    least: float

    @classmethod
    def build(cls, items: list[tuple[int, str]], shingle_words: int, least: float) -> BenchmarkIndex:
        hashes = WordHasher()
        ids, lengths, shingles = [], [], []
        for item, text in items:
            words = hashes.of(text)
            if not len(words):
                continue
            ids.append(item)
            lengths.append(len(words))
            shingles.append(np.unique(shingle_hashes(words, shingle_words), return_counts=True))
        common = np.unique(np.concatenate([own for own, _ in shingles]), return_counts=True) if shingles else ()
        by_width: dict[int, list[tuple[np.ndarray, int]]] = {}
        for i, (own, weights) in enumerate(shingles):
            # Shingles of few items first: phrases that many share would be met too often.
            order = np.argsort(common[1][np.searchsorted(common[0], own)], kind="stable")
            enough = np.cumsum(weights[order]) > (1 - least) * weights.sum() + 1e-6
            chosen = own[order[: int(enough.argmax()) + 1 if enough.any() else len(own)]]
            by_width.setdefault(min(shingle_words, lengths[i]), []).append((chosen, i))
        seeds = [_Seeds.build(w, np.concatenate([s for s, _ in x]), np.repeat([i for _, i in x], [len(s) for s, _ in x])) for w, x in sorted(by_width.items())]
        return cls(ids, lengths, shingles, seeds, shingle_words, least)

    def similarity(self, item: int, words: np.ndarray) -> float:
        """Shared weight over joint weight of the shingles; a shingle weighs its occurrences."""
        own, weights = self.shingles[item]
        other, counts = np.unique(shingle_hashes(words, self.shingle_words), return_counts=True)
        _, a, b = np.intersect1d(own, other, assume_unique=True, return_indices=True)
        shared = int(np.minimum(weights[a], counts[b]).sum())
        return shared / (int(weights.sum()) + int(counts.sum()) - shared)

    def _limits(self, item: int, words: np.ndarray, runs: int, width: int) -> np.ndarray:
        """What the similarity of each of the first ``runs`` runs in ``words`` cannot exceed."""
        found = shingle_hashes(words, width)
        known = np.concatenate(([0], np.cumsum(np.isin(found, self.shingles[item][0]))))
        size, first = self.lengths[item] - width + 1, np.arange(runs)
        last = np.minimum(first + size, len(found))
        shared = known[last] - known[first]
        return shared / (size + last - first - shared)

    def passages(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """Best (similarity, first word) by (text, item) in texts joined end to end."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for seeds in self.seeds:
            for start in range(0, len(words), _STEP):
                places, items = seeds.search(words[start : start + _STEP + seeds.width - 1])
                places += start
                texts = np.searchsorted(bounds, places, "right") - 1
                inside = places + seeds.width <= bounds[texts + 1]
                order = np.lexsort((places, items, texts))
                pair, after = None, 0  # runs before ``after`` have been compared
                for text, item, place in zip(*(x[order][inside[order]].tolist() for x in (texts, items, places))):
                    begin, end, length = int(bounds[text]), int(bounds[text + 1]), self.lengths[item]
                    first = max(begin, place - length + seeds.width, after if pair == (text, item) else 0)
                    pair, after = (text, item), place + 1
                    limits = self._limits(item, words[first : min(place + length, end)], after - first, seeds.width)
                    for run in np.argsort(-limits, kind="stable").tolist():
                        known = best.get(pair, (self.least, -end))
                        if limits[run] < known[0] or known[0] == 1.0:
                            break
                        alike = self.similarity(item, words[first + run : min(first + run + length, end)])
                        best |= {pair: (alike, begin - first - run)} if (alike, begin - first - run) > known else {}
        return best


def _searcher(index: BenchmarkIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHasher()
        for batch in slices(batches):
            found = index.passages(*hashes(batch.column(1)))
            rows = [(t, index.ids[i], -first, alike) for (t, i), (alike, first) in sorted(found.items())]
            at, items, firsts, alike = zip(*rows) if rows else ((), (), (), ())
            columns = [batch.column(0).take(pa.array(at, pa.int64())), pa.array(items, pa.int64()), pa.array(firsts, pa.int64()), pa.array(alike, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "item_id", "first_word", "similarity"])

    return search


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    least: float = 0.8,
    items_at_a_time: int = 20_000,
) -> DataFrame:
    """(key, item_id, first_word, similarity) per document row and benchmark item found in it.

    The place is that of the best match. The items (item_id, text) are the query set: they go to
    the tasks in blocks of ``items_at_a_time``, each searched against all documents. Null and
    blank texts on either side match nothing; an empty benchmark gives an empty result; repeated
    rows each give their matches; other columns are ignored."""
    source = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    searches = [_searcher(index) for index in _indexes(benchmark, shingle_words, least, items_at_a_time)]
    found = [source.mapInArrow(search, "id long, item_id long, first_word long, similarity double") for search in searches]
    return reduce(DataFrame.union, found).withColumnRenamed("id", key)


def _indexes(benchmark: DataFrame, shingle_words: int, least: float, items_at_a_time: int) -> Iterator[BenchmarkIndex]:
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    blocks = max(1, -(-items.count() // items_at_a_time))
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield BenchmarkIndex.build(sorted(map(tuple, chosen)), shingle_words, least)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", shingle_words: int = 5, least: float = 0.8, items_at_a_time: int = 20_000
) -> DataFrame:
    """``documents`` without those that hold a passage of ``benchmark``.

    Rows are judged where they lie and keep all columns."""
    place = documents.columns.index(text)

    def without(index: BenchmarkIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHasher()
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row for row, _ in index.passages(*hashes(batch.column(place)))]] = False
                yield batch.filter(pa.array(clean))

        return keep

    for index in _indexes(benchmark, shingle_words, least, items_at_a_time):
        documents = documents.mapInArrow(without(index), documents.schema)
    return documents
