"""Model training, scoring and error metrics.

Global models are tree ensembles over all stores' feature rows (see ``growing``). Per-store
baselines (a weekly-seasonal ARIMA-style model and an additive trend + seasonality model)
are fitted with ``applyInPandas``: one group per store, whose size is bounded by the number
of calendar days, with numpy least squares inside the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.operators.growing import BINS, Growth, Tree, bin_inputs, grow, join_inputs, single_leaf
from tillcast.operators.trees import NODE_COLUMNS, FlatForest, shared

# Global random forest settings: 200 trees, depth at most 16, at least 3 rows per leaf.
RANDOM_FOREST_PARAMS = dict(numTrees=200, maxDepth=16, minInstancesPerNode=3, seed=42)
# Global boosted trees: 400 rounds, depth 7, learning rate 0.05; each round draws 80 % of the rows and of the inputs.
BOOSTED_TREES_PARAMS = dict(maxIter=400, maxDepth=7, stepSize=0.05, subsamplingRate=0.8, featureRate=0.8, l2=1.0, seed=42)
# A tree of the forest learns from at most so many rows (on average), drawn anew for each tree.
ROWS_PER_TREE = 1_000_000
# Boosting fits one model to so many rows, and several to more. Beyond what they may hold together,
# it learns from rows chosen by a hash.
ROWS_PER_MODEL, MAX_MODELS, MAX_ROWS_PER_MODEL = 100_000, 8, 5_000_000
# So many trees of a forest grow in one task, one after the other.
TREES_PER_TASK = 5
KEPT_VALUES = 200_000
_BINNED = "row long, bins binary, label double"
_NODES = ", ".join(f"{name} {kind}" for name, kind in NODE_COLUMNS.items())


def drop_incomplete(df: DataFrame, inputs: list[str], label: str) -> DataFrame:
    """Rows with a value for every input and the label."""
    return df.na.drop(subset=[*inputs, label])


def _cut_points(rows: DataFrame, inputs: list[str], count: int) -> list[np.ndarray]:
    """Per input up to ``BINS`` - 1 values that part its ``count`` rows evenly. Beyond ``KEPT_VALUES``
    rows, values from each sorted batch stand for equally many of its rows, so what is kept stays bounded."""

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_each = max(1, min(count // KEPT_VALUES, batch.num_rows // 10))
            kept = [np.sort(column.to_numpy())[(rows_each - 1) // 2 :: rows_each].tobytes() for column in batch.columns]
            columns = np.arange(len(kept), dtype=np.int32), np.full(len(kept), float(rows_each)), kept
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["input", "rows_each", "kept"])

    def part_evenly(found: pa.Table) -> pa.Table:
        kept = [np.frombuffer(k) for k in found["kept"].to_pylist()]
        values, counts = np.concatenate(kept), np.repeat(found["rows_each"].to_numpy(), [len(k) for k in kept])
        order = np.argsort(values)
        upto = np.cumsum(counts[order])
        cuts = np.unique(values[order][np.searchsorted(upto, upto[-1] * np.arange(1, BINS) / BINS)]) if len(values) else values
        return pa.table({"input": found["input"][:1], "cuts": pa.array([cuts.tolist()], pa.list_(pa.float64()))})

    kept = rows.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(inputs)]).mapInArrow(thin_out, "input int, rows_each double, kept binary")
    found = {r["input"]: r["cuts"] for r in kept.groupBy("input").applyInArrow(part_evenly, "input int, cuts array<double>").collect()}
    return [np.array(found.get(i, []), dtype=float) for i in range(len(inputs))]


def _binned(rows: DataFrame, inputs: list[str], label: str, keys: list[str], cuts: list[np.ndarray]) -> DataFrame:
    """Rows as one byte per input, with a hash of their key that tells them apart on every cluster."""
    row = F.xxhash64(*keys, "sale_date").alias("row")

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = bin_inputs(np.column_stack([c.to_numpy() for c in batch.columns[2:]]), cuts)
            packed = pa.array([b.tobytes() for b in bins.T], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed, batch.column(1)], ["row", "bins", "label"])

    values = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(inputs)]
    return rows.select(row, F.col(label).cast("double").alias("label"), *values).mapInArrow(to_bytes, _BINNED)


def _columns(packed: list[bytes], inputs: int) -> np.ndarray:
    """Packed rows as one array of bytes per input, still stored row by row."""
    return np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(-1, inputs).T


def _node_table(trees: list[tuple[int, float, Tree]]) -> pa.Table:
    """Nodes of numbered, weighted trees as rows."""
    sizes = [len(tree.cover) for _, _, tree in trees]
    columns = {
        "tree": np.repeat([number for number, _, _ in trees], sizes).astype(np.int32),
        "id": np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]),
        "weight": np.repeat([weight for _, weight, _ in trees], sizes),
        **{name: np.concatenate([getattr(tree, name) for _, _, tree in trees]) for name in vars(trees[0][2])},
    }
    kinds = {"int": pa.int32(), "double": pa.float64()}
    return pa.table({name: pa.array(columns[name]).cast(kinds[kind]) for name, kind in NODE_COLUMNS.items()})


def _draws(row: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """A number in [0, 1) for each row hash and tree, the same on every cluster (splitmix64)."""
    x = row ^ np.random.default_rng([seed, tree]).integers(1 << 63, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def fit_random_forest(train: DataFrame, inputs: list[str], label: str, keys: list[str], **overrides) -> DataFrame:
    """Nodes of a random forest. Every row is offered to every tree and joins it 0, 1 or more times
    by a seeded draw. A task grows a few trees: a row that joins several of them travels there once,
    with the number of times for each. Rows travel in blocks, as there are many times more of them
    than training rows."""
    params = {**RANDOM_FOREST_PARAMS, **overrides}
    count, growth = params["numTrees"], Growth(params["maxDepth"], params["minInstancesPerNode"])
    rows = train.count()
    cuts, rate = _cut_points(train, inputs, rows), min(1.0, ROWS_PER_TREE / max(1, rows))
    # The Poisson distribution: a row joins a tree n times when its draw exceeds the first n sums.
    sums = np.cumsum(np.exp(-rate) * np.cumprod([1.0, *[rate / k for k in range(1, 8)]]))
    groups = [range(first, min(first + TREES_PER_TASK, count)) for first in range(0, count, TREES_PER_TASK)]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, labels = batch.column(0).to_numpy().view(np.uint64), batch.column(2).to_numpy()
            bins = _columns(batch.column(1).to_pylist(), len(inputs)).T
            for number, group in enumerate(groups):
                times = np.stack([np.searchsorted(sums, _draws(row, tree, params["seed"]), side="right").astype(np.uint8) for tree in group], axis=1)
                own = np.flatnonzero(times.any(axis=1))
                block = [[number], [bins[own].tobytes()], [labels[own].tobytes()], [times[own].tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(block, (pa.int32(), *[pa.binary()] * 3))], ["part", "bins", "labels", "times"])

    def grow_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [batch for batch in batches if batch.num_rows]
        if not blocks:
            return
        group = groups[blocks[0].column(0)[0].as_py()]
        packed, labels, times = (b"".join(x for block in blocks for x in block.column(c).to_pylist()) for c in (1, 2, 3))
        del blocks
        bins, labels = _columns([packed], len(inputs)), np.frombuffer(labels, float)
        joined = join_inputs(bins)
        for tree, joins in zip(group, _columns([times], len(group))):
            own = np.flatnonzero(joins)
            columns = [replace(one, column=one.column[own]) for one in joined]
            grown, _ = grow(bins.T[own].T, cuts, labels[own], joins[own].astype(float), np.arange(len(inputs)), growth, columns)
            yield from _node_table([(tree, 1.0 / count, grown)]).to_batches()

    blocks = _binned(train, inputs, label, keys, cuts).mapInArrow(draw, "part int, bins binary, labels binary, times binary")
    return blocks.repartitionById(len(groups), F.col("part")).mapInArrow(grow_trees, _NODES)


def fit_boosted_trees(train: DataFrame, inputs: list[str], label: str, keys: list[str], **overrides) -> DataFrame:
    """Nodes of boosted trees. Up to ``ROWS_PER_MODEL`` rows make one model. More rows are dealt at
    random to up to ``MAX_MODELS`` models, fitted side by side, whose mean is the prediction: no
    task waits for another one, and a lost one is fitted again alone."""
    params = {**BOOSTED_TREES_PARAMS, **overrides}
    growth, rounds = Growth(params["maxDepth"], 1, params["l2"]), params["maxIter"]
    rows = train.count()
    cuts = _cut_points(train, inputs, rows)
    models = max(1, min(-(-rows // ROWS_PER_MODEL), MAX_MODELS))
    share = min(1.0, models * MAX_ROWS_PER_MODEL / max(1, rows))
    dealt = _binned(train, inputs, label, keys, cuts).where(F.pmod("row", F.lit(1_000_003)) < share * 1_000_003)

    def boost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed: list[bytes] = []
        labels = [np.zeros(0)]
        for batch in batches:
            packed += batch.column(1).to_pylist()
            labels.append(batch.column(2).to_numpy())
        bins, rest = _columns(packed, len(inputs)), np.concatenate(labels)
        part = TaskContext.get().partitionId()
        rng, mean = np.random.default_rng([params["seed"], part]), single_leaf(rest.mean() if len(rest) else 0.0, len(rest))
        rest = rest - mean.prediction[0]
        first, joined = part * (rounds + 1), join_inputs(bins)
        trees = [(first, 1.0 / models, mean)]
        for number in range(1, rounds + 1):
            features = np.sort(rng.permutation(len(inputs))[: max(1, round(params["featureRate"] * len(inputs)))])
            drawn = (rng.random(len(rest)) < params["subsamplingRate"]).astype(float)
            tree, ends = grow(bins, cuts, rest, drawn, features, growth, joined)
            rest = rest - params["stepSize"] * np.array(tree.prediction)[ends]
            trees.append((first + number, params["stepSize"] / models, tree))
        yield from _node_table(trees).to_batches()

    return dealt.repartition(models, "row").sortWithinPartitions("row").mapInArrow(boost, _NODES)


def score(forest: FlatForest, df: DataFrame, inputs: list[str]) -> DataFrame:
    """Rows of ``df`` with the model's ``prediction``."""
    model = shared(df.sparkSession, forest)

    @F.pandas_udf("double")
    def predict(x: pd.DataFrame) -> pd.Series:
        return pd.Series(FlatForest(**model.value).predict(x.to_numpy(dtype=float)))

    return df.withColumn("prediction", predict(F.struct(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(inputs)])))


def error_metrics(df: DataFrame, actual: str, prediction: str, group: list[str | Column] | None = None) -> DataFrame:
    """rows, MAE, RMSE and MAPE (percent, over rows with a non-zero actual) per group."""
    err = F.col(actual) - F.col(prediction)
    ape = F.when(F.col(actual) != 0, F.abs(err) / F.abs(F.col(actual)))
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(ape) * 100).alias("mape"),
    ]
    return df.groupBy(*(group or [])).agg(*aggs)


SEASONAL_AR_SCHEMA = T.StructType(
    [T.StructField("store_id", T.LongType()), T.StructField("sale_date", T.DateType()), T.StructField("prediction", T.DoubleType())]
)


def _no_predictions() -> pd.DataFrame:
    return pd.DataFrame(
        {"store_id": np.array([], dtype=np.int64), "sale_date": np.array([], dtype="datetime64[ns]"), "prediction": np.array([], dtype=float)}
    )


def _seasonal_arima_forecast(y: np.ndarray, steps: int, period: int = 7, long_ar: int = 21) -> np.ndarray:
    """(1,1,1)(1,1,1)_period forecast by two-stage least squares (Hannan–Rissanen).

    The series is differenced once and seasonally once; a long autoregression gives
    innovation estimates; the ARMA terms at lags 1, period and period + 1 are then fitted by
    ordinary least squares on lagged values and innovations, and the forecast is integrated
    back. Future innovations are zero.
    """
    d1 = np.diff(y)
    w = d1[period:] - d1[:-period]
    n = len(w)
    e = np.zeros(n)
    p = min(long_ar, max(1, n // 4))
    if n > p + 5:
        X = np.column_stack([w[p - k - 1:n - k - 1] for k in range(p)])
        coef, *_ = np.linalg.lstsq(X, w[p:], rcond=None)
        e[p:] = w[p:] - X @ coef
    lags = [1, period, period + 1]
    start = max(lags) + p
    beta = np.zeros(2 * len(lags))
    if n > start + 2 * len(lags) + 2:
        X = np.column_stack([w[start - k:n - k] for k in lags] + [e[start - k:n - k] for k in lags])
        beta, *_ = np.linalg.lstsq(X, w[start:], rcond=None)
    w_ext = np.concatenate([w, np.zeros(steps)])
    e_ext = np.concatenate([e, np.zeros(steps)])
    for t in range(n, n + steps):
        w_ext[t] = sum(beta[i] * w_ext[t - k] for i, k in enumerate(lags)) + sum(
            beta[len(lags) + i] * e_ext[t - k] for i, k in enumerate(lags)
        )
    d_ext = np.concatenate([d1, np.zeros(steps)])
    y_ext = np.concatenate([y, np.zeros(steps)])
    m = len(d1)
    for s in range(steps):
        t = m + s
        d_ext[t] = w_ext[n + s] + d_ext[t - period]
        y_ext[len(y) + s] = y_ext[len(y) + s - 1] + d_ext[t]
    return y_ext[len(y):]


def seasonal_ar_forecasts(dense_train: DataFrame, forecast_days: DataFrame, min_days: int = 60) -> DataFrame:
    """Per-store multi-step forecasts from dense daily training series.

    ``dense_train``: (store_id, day, value) every calendar day up to the day before the
    cutoff; ``forecast_days``: (store_id, day) to forecast. Stores with fewer than
    ``min_days`` training days get no rows.
    """
    rows = dense_train.select("store_id", "day", F.col("value").cast("double").alias("value"), F.lit(True).alias("is_train")).unionByName(
        forecast_days.select("store_id", "day", F.lit(None).cast("double").alias("value"), F.lit(False).alias("is_train"))
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["is_train"]].sort_values("day")
        future = pdf[~pdf["is_train"]].sort_values("day")
        if len(train) < min_days or future.empty:
            return _no_predictions()
        last = pd.Timestamp(train["day"].iloc[-1])
        steps_ahead = ((pd.to_datetime(future["day"]) - last).dt.days).to_numpy()
        horizon = int(steps_ahead.max())
        path = _seasonal_arima_forecast(train["value"].to_numpy(dtype=float), horizon)
        return pd.DataFrame(
            {"store_id": future["store_id"].to_numpy(), "sale_date": future["day"].to_numpy(), "prediction": path[steps_ahead - 1]}
        )

    return rows.groupBy("store_id").applyInPandas(fit, SEASONAL_AR_SCHEMA)


ADDITIVE_SCHEMA = SEASONAL_AR_SCHEMA


def _fourier(t_days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        ang = 2 * np.pi * k * t_days / period
        cols += [np.sin(ang), np.cos(ang)]
    return np.column_stack(cols)


def _additive_design(t_days, t0, span, changepoints, regressors):
    t = (t_days - t0) / span
    trend = [np.ones_like(t), t] + [np.maximum(0.0, t - c) for c in changepoints]
    return np.column_stack(trend + [_fourier(t_days, 7.0, 3), _fourier(t_days, 365.25, 10), regressors])


def additive_trend_forecasts(train: DataFrame, holdout: DataFrame, n_changepoints: int = 25, ridge: float = 1.0) -> DataFrame:
    """Per-store additive model: piecewise-linear trend with ridge-penalised changepoints,
    weekly (order 3) and yearly (order 10) Fourier terms and promo / holiday / school-holiday
    effects, solved by regularised normal equations; predicts the store's holdout rows."""
    cols = ["store_id", "sale_date", "sales", "promo", "is_holiday", "school_holiday"]
    rows = train.select(*cols, F.lit(True).alias("is_train")).unionByName(holdout.select(*cols, F.lit(False).alias("is_train")))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tr = pdf[pdf["is_train"]].sort_values("sale_date")
        te = pdf[~pdf["is_train"]].sort_values("sale_date")
        if len(tr) < 2 or te.empty:
            return _no_predictions()
        epoch = pd.Timestamp("1970-01-01")
        t_tr = (pd.to_datetime(tr["sale_date"]) - epoch).dt.days.to_numpy(dtype=float)
        t_te = (pd.to_datetime(te["sale_date"]) - epoch).dt.days.to_numpy(dtype=float)
        t0, span = t_tr.min(), max(1.0, t_tr.max() - t_tr.min())
        k = min(n_changepoints, max(0, len(tr) // 10))
        changepoints = np.quantile((t_tr[: max(1, int(len(t_tr) * 0.8))] - t0) / span, np.linspace(0, 1, k + 2)[1:-1]) if k else []
        reg_cols = ["promo", "is_holiday", "school_holiday"]
        X = _additive_design(t_tr, t0, span, changepoints, tr[reg_cols].fillna(0).to_numpy(dtype=float))
        Xt = _additive_design(t_te, t0, span, changepoints, te[reg_cols].fillna(0).to_numpy(dtype=float))
        y = tr["sales"].to_numpy(dtype=float)
        scale = max(1.0, np.abs(y).max())
        penalty = np.full(X.shape[1], 1e-3 * ridge)
        penalty[:2] = 0.0
        penalty[2:2 + len(changepoints)] = ridge
        beta = np.linalg.solve(X.T @ X + np.diag(penalty) * len(y), X.T @ (y / scale))
        return pd.DataFrame({"store_id": te["store_id"].to_numpy(), "sale_date": te["sale_date"].to_numpy(), "prediction": (Xt @ beta) * scale})

    return rows.groupBy("store_id").applyInPandas(fit, ADDITIVE_SCHEMA)
