"""Model jobs: time split, global tree models, per-store baselines, comparison and the
serving model that forecasts and attributions use.

Fitted models are saved under this run's model folder and loaded from there by later jobs
of the same run, so the serving model is trained once per run and input folder.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast import session
from tillcast.functions.calendar import holiday_flag
from tillcast.operators import features as FX
from tillcast.operators import models as M
from tillcast.operators import trees
from tillcast.operators.growing import BINS
from tillcast.plans.common import clean_sales, trading_sales
from tillcast.plans.features import stored_store_features

GLOBAL_MODELS = ("random_forest", "boosted_trees")
BENCHMARK_STORE = 262
_LOCK = threading.RLock()
_FIT_LOCKS: defaultdict[str, threading.RLock] = defaultdict(threading.RLock)  # one per model path


def cutoff_date(spark: SparkSession, data_dir: str, days: int = 42):
    """The holdout cutoff as a scalar-subquery column."""
    return FX.holdout_cutoff(clean_sales(spark, data_dir, []), days)


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feature rows with every model input present (the first rows of a store lack lags)."""
    return M.drop_incomplete(stored_store_features(spark, data_dir), FX.STORE_MODEL_INPUTS, "sales")


def split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = complete_feature_rows(spark, data_dir)
    cutoff = cutoff_date(spark, data_dir)
    return rows.where(F.col("sale_date") < cutoff), rows.where(F.col("sale_date") >= cutoff)


_SETTINGS: dict[tuple, dict] = {}
_MODELS: dict[str, trees.FlatForest] = {}  # by model path


def configure_model(spark: SparkSession, data_dir: str, kind: str, **params) -> None:
    """Settings used by this run for the global model ``kind`` over ``data_dir`` (for quick
    trials; without a call the full default settings apply)."""
    _SETTINGS[(spark.sparkContext.applicationId, data_dir, kind)] = dict(params)


def model_settings(spark: SparkSession, data_dir: str, kind: str, **overrides) -> dict:
    defaults = M.RANDOM_FOREST_PARAMS if kind == "random_forest" else M.BOOSTED_TREES_PARAMS
    return {**defaults, **_SETTINGS.get((spark.sparkContext.applicationId, data_dir, kind), {}), **overrides}


def global_model_path(spark: SparkSession, data_dir: str, kind: str, rows: str = "", **overrides) -> str:
    """Registry location of the global model of ``kind`` under the run's settings; ``rows`` names
    the training rows when they aren't all rows before the holdout."""
    settings = {**model_settings(spark, data_dir, kind, **overrides), "bins": BINS, "rows": rows}
    return session.model_folder(spark, session.registry_path(spark, data_dir, kind, ["daily_sales", "outlets"], settings))


def fitted_model(spark: SparkSession, data_dir: str, kind: str, train: DataFrame | None = None, rows: str = "", **overrides) -> trees.FlatForest:
    """A global model of ``kind``: loaded from the model registry when one of the same inputs and
    settings exists, else fitted to the complete rows of ``train`` and stored there."""
    path = global_model_path(spark, data_dir, kind, rows, **overrides)
    with _LOCK:
        lock = _FIT_LOCKS[path]
    with lock:
        if path in _MODELS:
            return _MODELS[path]
        if session.path_state(spark, path) == "absent":
            complete = split_rows(spark, data_dir)[0] if train is None else M.drop_incomplete(train, FX.STORE_MODEL_INPUTS, "sales")
            fit = M.fit_random_forest if kind == "random_forest" else M.fit_boosted_trees
            settings = model_settings(spark, data_dir, kind, **overrides)
            fit(complete, FX.STORE_MODEL_INPUTS, "sales", ["store_id"], **settings).write.parquet(f"{path}/data")
        _MODELS[path] = trees.load_forest(spark, path)
        return _MODELS[path]


def _holdout_predictions(spark: SparkSession, data_dir: str, kind: str, **overrides) -> DataFrame:
    model = fitted_model(spark, data_dir, kind, **overrides)
    _, test = split_rows(spark, data_dir)
    scored = M.score(model, test, FX.STORE_MODEL_INPUTS)
    return scored.select("store_id", "sale_date", F.col("sales").alias("actual"), "prediction")


def train_global_random_forest(spark: SparkSession, data_dir: str, **overrides) -> DataFrame:
    """Fit (and save) the global random forest on rows before the cutoff; score the holdout."""
    return _holdout_predictions(spark, data_dir, "random_forest", **overrides)


def train_global_boosted_trees(spark: SparkSession, data_dir: str, **overrides) -> DataFrame:
    """Fit (and save) the global boosted trees on rows before the cutoff; score the holdout."""
    return _holdout_predictions(spark, data_dir, "boosted_trees", **overrides)


def benchmark_store(spark: SparkSession, data_dir: str, preferred: int = BENCHMARK_STORE) -> int:
    """The preferred benchmark store when it trades, else the store with the largest total
    sales (ties to the smaller id)."""
    totals = trading_sales(spark, data_dir, ["sales"]).groupBy("store_id").agg(F.sum("sales").alias("total"))
    row = totals.agg(
        F.max(F.when(F.col("store_id") == preferred, F.col("store_id"))).alias("preferred"),
        F.max_by("store_id", F.struct(F.col("total"), -F.col("store_id"))).alias("largest"),
    ).first()
    if row is None or (row["preferred"] is None and row["largest"] is None):
        raise ValueError("no store has trading days")
    return int(row["preferred"] if row["preferred"] is not None else row["largest"])


def _dense_training_series(trading: DataFrame, cutoff) -> DataFrame:
    """Every calendar day from a store's first to last trading day before the cutoff, gaps
    filled by straight lines between trading days (a window per store: at most one row per day)."""
    train = trading.where(F.col("sale_date") < cutoff)
    bounds = train.groupBy("store_id").agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    grid = bounds.select("store_id", F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    g = grid.join(train.select("store_id", F.col("sale_date").alias("day"), F.col("sales").cast("double").alias("v")), ["store_id", "day"], "left")
    g = g.withColumn("pos", F.datediff("day", F.lit("1970-01-01").cast("date")))
    w, from_last = (Window.partitionBy("store_id").orderBy(day).rowsBetween(Window.unboundedPreceding, 0) for day in ("pos", F.desc("pos")))
    kp = F.when(F.col("v").isNotNull(), F.col("pos"))
    pv, pp = (F.last(c, ignorenulls=True).over(w) for c in (F.col("v"), kp))
    nv, np_ = (F.last(c, ignorenulls=True).over(from_last) for c in (F.col("v"), kp))
    value = F.coalesce(F.col("v"), pv + (nv - pv) * (F.col("pos") - pp) / (np_ - pp))
    return g.select("store_id", "day", value.alias("value"))


def per_store_seasonal_ar(spark: SparkSession, data_dir: str, store: int | None = None) -> DataFrame:
    """Weekly-seasonal ARIMA-style baseline for every store (or one), forecast over the holdout days."""
    clean = clean_sales(spark, data_dir, ["open", "sales"], cluster_by_store=True)
    # The whole network sets the holdout days, also for a single store.
    cutoff = FX.holdout_cutoff(clean)
    last_day = clean.select(F.max("sale_date")).scalar()
    if store is not None:
        clean = clean.where(F.col("store_id") == F.lit(store))
    trading = clean.where((F.col("open") == 1) & (F.col("sales") > 0))
    stores = trading.where(F.col("sale_date") < cutoff).select("store_id").distinct()
    days = stores.select("store_id", F.explode(F.sequence(cutoff, last_day, F.expr("interval 1 day"))).alias("day"))
    return M.seasonal_ar_forecasts(_dense_training_series(trading, cutoff), days)


def per_store_additive_trend(spark: SparkSession, data_dir: str, store: int | None = None) -> DataFrame:
    """Additive trend + seasonality + regressor baseline for every store (or one) over its holdout rows."""
    clean = clean_sales(spark, data_dir, ["open", "sales", "promo", "state_holiday", "school_holiday"], cluster_by_store=True)
    cutoff = FX.holdout_cutoff(clean)
    if store is not None:
        clean = clean.where(F.col("store_id") == F.lit(store))
    rows = clean.where((F.col("open") == 1) & (F.col("sales") > 0)).withColumn("is_holiday", holiday_flag(F.col("state_holiday")))
    return M.additive_trend_forecasts(rows.where(F.col("sale_date") < cutoff), rows.where(F.col("sale_date") >= cutoff))


def model_comparison_and_selection(spark: SparkSession, data_dir: str, store: int | None = None) -> DataFrame:
    """Score both global models on the holdout (globally and on the benchmark store) and the
    per-store baselines on the benchmark store; promote the global model with the lowest MAPE
    to serving model; write the comparison as CSV and JSON and the selection report."""
    bench = benchmark_store(spark, data_dir) if store is None else store
    stored_store_features(spark, data_dir)
    with ThreadPoolExecutor(len(GLOBAL_MODELS)) as pool:  # boosting leaves most of the cluster to the forest
        list(pool.map(lambda kind: fitted_model(spark, data_dir, kind), GLOBAL_MODELS))
    scored = {k: _holdout_predictions(spark, data_dir, k) for k in GLOBAL_MODELS}
    parts = []
    for kind, df in scored.items():
        parts.append(df.withColumn("model", F.lit(kind)).withColumn("scope", F.lit("global")))
        parts.append(df.where(F.col("store_id") == bench).withColumn("model", F.lit(kind)).withColumn("scope", F.lit("store")))
    clean = clean_sales(spark, data_dir, ["open", "sales"])
    cutoff = FX.holdout_cutoff(clean)
    bench_holdout = clean.where(
        (F.col("store_id") == bench) & (F.col("open") == 1) & (F.col("sales") > 0) & (F.col("sale_date") >= cutoff)
    ).select("store_id", "sale_date", F.col("sales").alias("actual"))
    for kind, preds in (("seasonal_ar", per_store_seasonal_ar(spark, data_dir, bench)), ("additive_trend", per_store_additive_trend(spark, data_dir, bench))):
        p = preds
        parts.append(bench_holdout.join(p, ["store_id", "sale_date"]).withColumn("model", F.lit(kind)).withColumn("scope", F.lit("store")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    metrics = M.error_metrics(union, "actual", "prediction", ["model", "scope"])
    rank = Window.partitionBy("scope").orderBy(F.col("mape").asc_nulls_last(), F.col("model"))
    result = metrics.withColumn("is_best", (F.col("scope") == "global") & (F.row_number().over(rank) == 1))
    result = result.select("model", "scope", "rows", "mae", "rmse", "mape", "is_best")
    path = session.report_path(spark, data_dir, "model_comparison")
    result.coalesce(1).write.mode("overwrite").json(f"{path}/json")
    stored = spark.read.schema(result.schema).json(f"{path}/json")
    stored.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{path}/csv")
    best = stored.where("is_best").select("model", "mape").first()
    promote_serving_model(spark, data_dir, best["model"])
    return stored


def seasonal_ar_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors of the weekly-seasonal baseline for every store that it can forecast."""
    held_out = trading_sales(spark, data_dir, ["sales"]).where(F.col("sale_date") >= cutoff_date(spark, data_dir))
    scored = held_out.join(per_store_seasonal_ar(spark, data_dir), ["store_id", "sale_date"])
    return M.error_metrics(scored, "sales", "prediction", ["store_id"])


def best_model_per_store(spark: SparkSession, data_dir: str, store: int | None = None) -> DataFrame:
    """Holdout MAPE of both global models and both per-store baselines by store (or for one), and
    the model with the lowest; ties go to the first name."""
    days = split_rows(spark, data_dir)[1]
    if store is not None:
        days = days.where(F.col("store_id") == F.lit(store))
    for kind in GLOBAL_MODELS:
        days = M.score(fitted_model(spark, data_dir, kind), days, FX.STORE_MODEL_INPUTS).withColumnRenamed("prediction", kind)
    days = days.select("store_id", "sale_date", "sales", *GLOBAL_MODELS)
    baselines = {"seasonal_ar": per_store_seasonal_ar, "additive_trend": per_store_additive_trend}
    for kind, forecast in baselines.items():
        days = days.join(forecast(spark, data_dir, store).withColumnRenamed("prediction", kind), ["store_id", "sale_date"], "left")
    kinds = [*GLOBAL_MODELS, *baselines]
    errors = [(F.avg(F.abs(F.col("sales") - F.col(k)) / F.col("sales")) * 100).alias(f"mape_{k}") for k in kinds]
    scores = F.filter(F.array(*[F.struct(F.col(f"mape_{k}").alias("mape"), F.lit(k).alias("model")) for k in kinds]), lambda s: s["mape"].isNotNull())
    by_store = days.groupBy("store_id").agg(F.count(F.lit(1)).alias("rows"), *errors)
    return by_store.withColumn("best_model", F.array_min(scores)["model"])


def promote_serving_model(spark: SparkSession, data_dir: str, kind: str) -> None:
    """Record the stored global model of ``kind`` as the serving model."""
    selection = spark.createDataFrame([(kind,)], "model string")
    selection.coalesce(1).write.mode("overwrite").json(session.report_path(spark, data_dir, "model_selection"))


def serving_kind(spark: SparkSession, data_dir: str) -> str:
    """Kind of the serving model, running the comparison when this run has not selected one."""
    path = session.report_path(spark, data_dir, "model_selection")
    if session.path_state(spark, path) != "complete":
        model_comparison_and_selection(spark, data_dir)
    return spark.read.schema("model string").json(path).first()["model"]


def serving_model(spark: SparkSession, data_dir: str) -> trees.FlatForest:
    """The promoted model of this run (loaded once per run and input folder)."""
    return fitted_model(spark, data_dir, serving_kind(spark, data_dir))


def serving_predictions(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """``rows`` (complete feature rows) with the serving model's prediction."""
    return M.score(serving_model(spark, data_dir), rows, FX.STORE_MODEL_INPUTS)
