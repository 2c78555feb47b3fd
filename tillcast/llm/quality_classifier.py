"""Ordinal quality classifier: one score per text, cut by ordered thresholds into grades.

The cumulative-link model P(grade > k) = sigmoid(score - threshold k) shares its weights of hashed
text features among all grades. It is fitted on a bounded sample of rated documents in one task
and then rates every document where it lies, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.shingles import WHITE_SPACE, WordHasher, mixed, slices

BUCKETS = 1 << 18

_ALPHANUMERIC = np.zeros(256, dtype=bool)
_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class TextFeatures:
    """Hashed features of texts: words without punctuation, punctuation marks and how common
    each is, and bands of text length and of words that repeat the one before."""

    def __init__(self) -> None:
        self.words = WordHasher(~_ALPHANUMERIC)
        self.marks = WordHasher(_ALPHANUMERIC | WHITE_SPACE)

    @staticmethod
    def _bucket(kind: int, values: np.ndarray) -> np.ndarray:
        return (mixed(values + np.uint64(kind * 0x1F123BB5)) >> np.uint64(20)).astype(np.int64) % BUCKETS

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        words, word_bounds = self.words(texts)
        marks, mark_bounds = self.marks(texts)
        word_buckets = self._bucket(1, words)
        found = []
        for i in range(len(texts)):
            own = words[word_bounds[i] : word_bounds[i + 1]]
            kinds, counts = np.unique(marks[mark_bounds[i] : mark_bounds[i + 1]], return_counts=True)
            share = np.ceil(np.log2(1 + 32 * counts / max(1, len(own)))).astype(np.uint64)
            repeats = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0.0
            shape = np.array([np.log2(1 + len(own)), 100 + np.ceil(np.log2(1 + 64 * repeats))]).astype(np.uint64)
            parts = [word_buckets[word_bounds[i] : word_bounds[i + 1]], self._bucket(2, kinds), self._bucket(3, kinds + share), self._bucket(4, shape)]
            found.append(np.unique(np.concatenate(parts)).astype(np.int32))
        return found


@dataclass
class OrdinalModel:
    """Weights by feature bucket and ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -60, 60)))

    def score(self, features: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[f].sum() for f in features])


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, grade_count: int, steps: int = 300, penalty: float = 2e-4, min_texts: int = 5) -> OrdinalModel:
    """Maximum likelihood with an L2 penalty, by Adam steps over all texts.

    Features of fewer than ``min_texts`` texts keep a weight of zero. Without texts, every grade
    is equally likely."""
    cuts = np.arange(1, grade_count)
    thresholds = np.log(cuts / (grade_count - cuts))
    model = OrdinalModel(np.zeros(BUCKETS), thresholds)
    if not len(features):
        return model
    flat, sizes = np.concatenate(features), np.array([len(f) for f in features])
    used = np.flatnonzero(np.bincount(flat, minlength=BUCKETS) >= min_texts)
    place = np.full(BUCKETS, -1, dtype=np.int32)
    place[used] = np.arange(len(used))
    column, text = place[flat], np.repeat(np.arange(len(features), dtype=np.int32), sizes)
    column, text = column[column >= 0], text[column >= 0]
    del flat
    # The first threshold and the logarithms of the gaps keep the thresholds in order.
    x = np.concatenate([np.zeros(len(used)), thresholds[:1], np.log(np.diff(thresholds))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    passed = grades[:, None] > np.arange(grade_count - 1)
    for step in range(1, steps + 1):
        gaps = np.exp(x[len(used) + 1 :])
        cut = x[len(used)] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(text, weights=x[column], minlength=len(features))
        edge = np.concatenate([np.ones((len(scores), 1)), OrdinalModel(x, cut).above(scores), np.zeros((len(scores), 1))], axis=1)
        rows = np.arange(len(scores))
        high, low = edge[rows, grades], edge[rows, grades + 1]
        chance = np.maximum(high - low, 1e-12)
        slope_high, slope_low = high * (1 - high) / chance, low * (1 - low) / chance
        by_score = (slope_high - slope_low) / len(scores)
        by_cut = np.array([(slope_low[grades == k].sum() - slope_high[grades == k + 1].sum()) / len(scores) for k in range(grade_count - 1)])
        later = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(column, weights=by_score[text], minlength=len(used)) - penalty * x[: len(used)], later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        rate = 0.05 * (1 - step / (steps + 1))
        x += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights[used] = x[: len(used)]
    model.thresholds = x[len(used)] + np.concatenate([[0], np.cumsum(np.exp(x[len(used) + 1 :]))])
    return model


def _trainer(grade_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract, features, grades = TextFeatures(), [], []
        for batch in slices(batches):
            features += extract(batch.column(0))
            grades += batch.column(1).to_pylist()
        model = fit_ordinal(features, np.array(grades, dtype=np.int64), grade_count)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.thresholds.tobytes()])], ["weights", "thresholds"])

    return train


def train_quality_classifier(
    documents: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade", grade_count: int = 3, max_rated: int = 15_000
) -> OrdinalModel:
    """Fit the model on ``ratings`` (key, grade from 0 up) of ``documents``.

    The sample is the ``max_rated`` ratings with the smallest hashed keys, so reruns agree and the
    work of the single training task is bounded. Null keys and grades are ignored."""
    rated = ratings.select(F.col(key).alias("_key"), F.col(grade).cast("long").alias("_grade")).dropna()
    sample = rated.orderBy(F.xxhash64("_key"), "_key", "_grade").limit(max_rated)
    texts = documents.select(key, text).join(F.broadcast(sample), F.col(key) == F.col("_key"))
    ordered = texts.select(F.col(text).alias("text"), "_grade", "_key").repartition(1).sortWithinPartitions("_key", "text", "_grade")
    row = ordered.select("text", "_grade").mapInArrow(_trainer(grade_count), "weights binary, thresholds binary").first()
    return OrdinalModel(np.frombuffer(row["weights"]), np.frombuffer(row["thresholds"]))


def _rater(model: OrdinalModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract = TextFeatures()
        for batch in slices(batches):
            above = model.above(model.score(extract(batch.column(batch.num_columns - 1))))
            columns = [*batch.columns[:-1], pa.array(above.sum(axis=1)), pa.array(above[:, -1])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "expected_grade", "top_probability"])

    return rate


def rate_quality(documents: DataFrame, model: OrdinalModel, key: str = "doc_id", text: str = "text", min_probability: float = 0.5) -> DataFrame:
    """Per document row: key, expected_grade, top_probability (of the highest grade) and kept.

    Null and empty texts are rated as texts without words. Repeated rows each give a row; other
    columns are ignored."""
    kind = documents.schema[key].dataType.simpleString()
    rated = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(_rater(model), f"id {kind}, expected_grade double, top_probability double")
    return rated.select(F.col("id").alias(key), "expected_grade", "top_probability", (F.col("top_probability") >= min_probability).alias("kept"))


def drop_low_quality(documents: DataFrame, model: OrdinalModel, text: str = "text", min_probability: float = 0.5) -> DataFrame:
    """``documents`` without those whose chance of the highest grade is under ``min_probability``.

    Rows are judged where they lie and keep all columns."""
    place = documents.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract = TextFeatures()
        for batch in slices(batches):
            top = model.above(model.score(extract(batch.column(place))))[:, -1]
            yield batch.filter(pa.array(top >= min_probability))

    return documents.mapInArrow(keep, documents.schema)
