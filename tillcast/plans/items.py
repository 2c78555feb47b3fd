"""Store-article model jobs: the item boosted-tree model and its recursive forecast."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import session
from tillcast.operators import features as FX
from tillcast.operators import forecast as FC
from tillcast.operators import models as M
from tillcast.operators import procurement as PR
from tillcast.operators import trees
from tillcast.operators.growing import BINS
from tillcast.operators.stats import exact_quantiles, kruskal_by_month
from tillcast.plans.features import item_rows, stored_item_features

ITEM_HOLDOUT_DAYS = 90
ITEM_KEYS = ["store_id", "item_id"]
_LOCK = threading.RLock()
_MODELS: dict[str, trees.FlatForest] = {}


def _item_model_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = M.drop_incomplete(stored_item_features(spark, data_dir), FX.ITEM_MODEL_INPUTS, "sales")
    cutoff = stored_item_features(spark, data_dir).select(F.date_sub(F.max("sale_date"), ITEM_HOLDOUT_DAYS)).scalar()
    return rows.where(F.col("sale_date") <= cutoff), rows.where(F.col("sale_date") > cutoff)


_SETTINGS: dict[tuple, dict] = {}


def configure_item_model(spark: SparkSession, data_dir: str, **params) -> None:
    """Settings used by this run for the item model (without a call the full defaults apply)."""
    _SETTINGS[(spark.sparkContext.applicationId, data_dir)] = dict(params)


def item_model_path(spark: SparkSession, data_dir: str, **overrides) -> str:
    params = {**M.BOOSTED_TREES_PARAMS, **_SETTINGS.get((spark.sparkContext.applicationId, data_dir), {}), **overrides}
    path = session.registry_path(spark, data_dir, "item_boosted_trees", ["item_daily_units"], {**params, "bins": BINS})
    return session.model_folder(spark, path)


def fitted_item_model(spark: SparkSession, data_dir: str, **overrides) -> trees.FlatForest:
    """The item model: loaded from the model registry when one of the same inputs and
    settings exists, else fitted and stored there."""
    params = {**M.BOOSTED_TREES_PARAMS, **_SETTINGS.get((spark.sparkContext.applicationId, data_dir), {}), **overrides}
    path = item_model_path(spark, data_dir, **overrides)
    with _LOCK:
        if path not in _MODELS:
            if session.path_state(spark, path) == "absent":
                train, _ = _item_model_rows(spark, data_dir)
                M.fit_boosted_trees(train, FX.ITEM_MODEL_INPUTS, "sales", ITEM_KEYS, **params).write.parquet(f"{path}/data")
            _MODELS[path] = trees.load_forest(spark, path)
        return _MODELS[path]


def item_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the store-article boosted trees on days up to the cutoff, score the last 90 days
    (predictions below zero become zero) and report counts and errors; metrics also go to JSON."""
    model = fitted_item_model(spark, data_dir)
    train, test = _item_model_rows(spark, data_dir)
    scored = M.score(model, test, FX.ITEM_MODEL_INPUTS).withColumn("prediction", F.greatest(F.col("prediction"), F.lit(0.0)))
    metrics = M.error_metrics(scored, "sales", "prediction")
    both = train.select(*ITEM_KEYS).unionByName(test.select(*ITEM_KEYS))
    row = metrics.select(
        train.select(F.count(F.lit(1))).scalar().alias("train_rows"),
        F.col("rows").alias("test_rows"),
        both.select(F.count_distinct(*[F.col(k) for k in ITEM_KEYS])).scalar().alias("pairs"),
        "mae", "rmse", "mape",
    )
    path = session.report_path(spark, data_dir, "item_model_metrics")
    row.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(row.schema).json(path)


def recursive_item_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Units for every store-article pair over ``horizon`` days (7, 14 or 30), clipped at zero."""
    if horizon not in (7, 14, 30):
        raise ValueError("horizon must be 7, 14 or 30 days")
    feats = stored_item_features(spark, data_dir)
    state = FC.series_state(feats, ITEM_KEYS, "sales", FC.ITEM_STATE_WIDTH, ITEM_KEYS)
    bc = trees.shared(spark, fitted_item_model(spark, data_dir))
    return FC.recursive_item_forecast(state, bc, horizon)


def item_forecast_bands(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """The forecast of every pair with bands from the 10th and 90th percentile of the item model's holdout errors."""
    _, test = _item_model_rows(spark, data_dir)
    scored = M.score(fitted_item_model(spark, data_dir), test, FX.ITEM_MODEL_INPUTS)
    path = session.table_path(spark, data_dir, "item_holdout_residuals")
    scored.select((F.col("sales") - F.greatest(F.col("prediction"), F.lit(0.0))).alias("r")).write.mode("overwrite").parquet(path)
    low, high = exact_quantiles(spark.read.parquet(path), "r", [0.1, 0.9])
    predicted = F.col("predicted_units")
    return recursive_item_forecast(spark, data_dir, horizon).select(
        *ITEM_KEYS, "forecast_date", "predicted_units",
        F.greatest(F.lit(0.0), predicted + F.lit(low)).alias("lower"),
        (predicted + F.lit(high)).alias("upper"),
    )


def item_planning_sheet(spark: SparkSession, data_dir: str, horizon: int = 14, lead_time_days: int = 7, service_level: float = 0.95) -> DataFrame:
    """Coming demand, stock to hold, reorder point and seasonality of every pair side by side.

    A pair without any recorded units keeps its row, with nulls where nothing can be said."""
    rows = item_rows(spark, data_dir)
    demand = recursive_item_forecast(spark, data_dir, horizon).groupBy(*ITEM_KEYS).agg(F.sum("predicted_units").alias("forecasted_units"))
    stock = PR.item_reorder_points(rows, lead_time_days, service_level).select(*ITEM_KEYS, "mean_units", "safety_stock", "reorder_point")
    seasons = kruskal_by_month(rows.where(F.col("units").isNotNull()), ITEM_KEYS, "units")
    return stock.join(demand, ITEM_KEYS, "left").join(seasons, ITEM_KEYS, "left").select(
        *ITEM_KEYS, "forecasted_units", "mean_units", "safety_stock", "reorder_point",
        F.coalesce("is_seasonal", F.lit(False)).alias("is_seasonal"), "peak_month", "trough_month", "seasonal_swing_pct",
    )
