"""Explicit schemas and readers of the four raw tables, and the cleaned store-day tables.

The nightly load delivers a store-day more than once: exact repeats and corrections with a
later ``loaded_at``. The clean table keeps, per (store_id, sale_date), the row with the
greatest ``loaded_at``. It is computed with a grouped ``max_by`` rather than a window:
the aggregate combines map-side, so a store-day that is delivered very often (or a hot
store) is reduced inside each input task before any row crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTLETS_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_type", T.StringType()),
        T.StructField("assortment", T.StringType()),
        T.StructField("competition_distance", T.DoubleType()),
        T.StructField("competition_open_since_month", T.IntegerType()),
        T.StructField("competition_open_since_year", T.IntegerType()),
        T.StructField("promo2", T.IntegerType()),
        T.StructField("promo2_since_week", T.IntegerType()),
        T.StructField("promo2_since_year", T.IntegerType()),
        T.StructField("promo_interval", T.StringType()),
    ]
)

DAILY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("sales", T.LongType()),
        T.StructField("customers", T.LongType()),
        T.StructField("open", T.IntegerType()),
        T.StructField("promo", T.IntegerType()),
        T.StructField("state_holiday", T.StringType()),
        T.StructField("school_holiday", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ITEM_UNITS_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("units", T.LongType()),
    ]
)

WEATHER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

SALES_COLUMNS = [f.name for f in DAILY_SALES_SCHEMA.fields]
OUTLET_COLUMNS = [f.name for f in OUTLETS_SCHEMA.fields]
# The 18 columns of the enriched store-day table: nine sales columns, nine outlet columns.
ENRICHED_COLUMNS = [c for c in SALES_COLUMNS if c != "loaded_at"] + [c for c in OUTLET_COLUMNS if c != "store_id"]

# Outlet masters above this many rows are joined by shuffle instead of being broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def stream_source(data_dir: str, name: str) -> str:
    """The path of a table for a file stream: as a pattern, it matches one file as well as a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parque[t]"


def read_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "outlets", OUTLETS_SCHEMA)


def read_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "daily_sales", DAILY_SALES_SCHEMA)


def read_item_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "item_daily_units", ITEM_UNITS_SCHEMA)


def read_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "weather_feed", WEATHER_FEED_SCHEMA)


def latest_deliveries(daily_sales: DataFrame, columns: list[str] | None = None, cluster_by_store: bool = False) -> DataFrame:
    """One row per (store_id, sale_date): the delivered row with the greatest loaded_at.

    Rows equal in (store_id, sale_date, loaded_at) are copies, so the pick is unique.
    ``columns`` limits the carried columns to what the caller reads, so the scan reads only
    those (Catalyst cannot prune fields inside the aggregate's struct by itself).
    ``cluster_by_store`` shuffles by store only: per-store windows downstream then reuse this
    partitioning instead of shuffling again (a store holds at most one row per day).
    """
    keys = ["store_id", "sale_date"]
    wanted = [c for c in SALES_COLUMNS if c not in keys and (columns is None or c in columns)]
    source = daily_sales.repartition("store_id") if cluster_by_store else daily_sales
    if not wanted:
        return source.select(*keys).distinct()
    latest = F.max_by(F.struct(*[F.col(c) for c in wanted]), F.col("loaded_at")).alias("r")
    return source.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"r.{c}").alias(c) for c in wanted])


def open_days(clean_sales: DataFrame) -> DataFrame:
    """Rows of outlets that were open (zero-sales days included)."""
    return clean_sales.filter(F.col("open") == 1)


def trading_days(clean_sales: DataFrame) -> DataFrame:
    """Feature rows: open days with positive sales, the rows models learn from."""
    return clean_sales.filter((F.col("open") == 1) & (F.col("sales") > 0))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count of a dimension table is cheap; beyond the bound the join falls back to a
    shuffle join chosen by Spark (and AQE may still convert it at run time).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def enrich(clean_sales: DataFrame, outlets: DataFrame, how: str = "left") -> DataFrame:
    """Store-day rows with the outlet attributes added (left join keeps unknown stores)."""
    return clean_sales.join(bounded_broadcast(outlets), "store_id", how)


def clean_item_units(item_units: DataFrame, cluster_by: tuple[str, str] = ("store_id", "item_id")) -> DataFrame:
    """Distinct (store_id, item_id, sale_date) rows; repeats of a delivery count once.

    Rows equal in the three keys are equal in all columns; if they aren't, the most units count.
    Rows come clustered and sorted by the two keys of ``cluster_by``, then by the third one, so that
    windows and joins by these two need no further shuffle. Repeats are rare: dropping them from sorted
    rows takes a fraction of the memory of grouping, which keeps nearly every row in a hash table.
    """
    (last_key,) = {"store_id", "item_id", "sale_date"} - set(cluster_by)
    in_order = Window.partitionBy(*cluster_by).orderBy(last_key, F.desc_nulls_last("units"))
    key = F.struct(last_key)  # unlike a null key, a missing previous row is a null struct
    rows = item_units.select("store_id", "item_id", "sale_date", "units").repartition(*cluster_by)
    return rows.withColumn("repeated", key.eqNullSafe(F.lag(key).over(in_order))).where(~F.col("repeated")).drop("repeated")


def clean_sales_for(spark: SparkSession, data_dir: str, columns: list[str] | None = None, cluster_by_store: bool = False) -> DataFrame:
    return latest_deliveries(read_daily_sales(spark, data_dir), columns, cluster_by_store)
