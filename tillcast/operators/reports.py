"""Demand reports over the enriched store-day table: format/assortment totals, top
outlets, promotion and holiday splits, weekly and monthly trends, network totals, the
format-by-month heat map, run-rates and a null-count data-quality summary.

All are grouped aggregates with map-side combining; top-k reports use ordered limits
(per-partition top-k then a merge), never a full sort of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import monday_week_label, year_month_label

TARGET_NETWORK_STORES = 500
DAYS_PER_YEAR = 365


def demand_by_format_assortment(open_enriched: DataFrame) -> DataFrame:
    agg = open_enriched.groupBy("store_type", "assortment").agg(
        F.sum("sales").alias("total_demand"), F.count_distinct("store_id").alias("node_count")
    )
    return agg.select(
        "store_type",
        "assortment",
        "total_demand",
        "node_count",
        F.round(F.col("total_demand") / F.col("node_count"), 2).alias("avg_demand_per_node"),
    )


def top_demand_stores(open_enriched: DataFrame, n: int = 20) -> DataFrame:
    per_store = open_enriched.groupBy("store_id").agg(
        F.first("store_type", ignorenulls=True).alias("store_type"),
        F.first("assortment", ignorenulls=True).alias("assortment"),
        F.sum("sales").alias("total_demand"),
        F.avg("sales").alias("avg_sales"),
    )
    return (
        per_store.orderBy(F.col("total_demand").desc(), F.col("store_id").asc())
        .limit(n)
        .select("store_id", "store_type", "assortment", "total_demand", F.round("avg_sales", 2).alias("avg_daily_demand"))
    )


def promo_vs_nonpromo(open_sales: DataFrame) -> DataFrame:
    period = F.when(F.col("promo") == 1, "Promotional").otherwise("Non-Promotional").alias("period_type")
    return open_sales.groupBy(period).agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.sum("sales").alias("total_demand"),
        F.round(F.avg("sales"), 2).alias("avg_daily_demand"),
        F.round(F.avg("customers"), 2).alias("avg_daily_customers"),
    )


def holiday_impact_by_segment(open_enriched: DataFrame) -> DataFrame:
    # An unreported holiday code counts as a regular day in this report.
    day_type = F.when(F.col("state_holiday") != "0", "Holiday").otherwise("Regular Day").alias("day_type")
    return open_enriched.groupBy(F.col("store_type").alias("distribution_segment"), day_type).agg(
        F.count(F.lit(1)).alias("days_observed"), F.round(F.avg("sales"), 2).alias("avg_daily_demand")
    )


def _trend(open_sales: DataFrame, label, name: str) -> DataFrame:
    return open_sales.groupBy(label.alias(name)).agg(
        F.sum("sales").alias("total_demand"), F.round(F.avg("sales"), 2).alias("avg_daily_demand")
    )


def weekly_demand_trend(open_sales: DataFrame) -> DataFrame:
    return _trend(open_sales, monday_week_label(F.col("sale_date")), "year_week")


def monthly_demand_trend(open_sales: DataFrame) -> DataFrame:
    return _trend(open_sales, year_month_label(F.col("sale_date")), "year_month")


def network_daily_demand(open_sales: DataFrame) -> DataFrame:
    return open_sales.groupBy("sale_date").agg(
        F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("open_stores")
    )


def network_total_and_top_store(open_sales: DataFrame) -> DataFrame:
    per_store = open_sales.groupBy("store_id").agg(F.sum("sales").alias("total"))
    # Ties on the total go to the smallest store id: order by (total, -store_id).
    rank_key = F.struct(F.col("total"), -F.col("store_id"))
    return per_store.agg(
        F.sum("total").alias("grand_total"),
        F.count(F.lit(1)).alias("stores"),
        F.max_by("store_id", rank_key).alias("top_store_id"),
        F.max("total").alias("top_store_total"),
    )


def format_month_heatmap(trading_enriched: DataFrame) -> DataFrame:
    months = list(range(1, 13))
    pivot = (
        trading_enriched.withColumn("month", F.month("sale_date"))
        .groupBy("store_type")
        .pivot("month", months)
        .agg(F.avg("sales"))
    )
    return pivot.select("store_type", *[F.col(str(m)).alias(f"m{m:02d}") for m in months])


def annual_run_rate(trading_sales: DataFrame, target_stores: int = TARGET_NETWORK_STORES) -> DataFrame:
    """Run-rates from the open-day mean: mean × 365 × stores (multiplied by 365 on purpose)."""
    agg = trading_sales.agg(F.avg("sales").alias("mean_daily_sales"), F.count_distinct("store_id").alias("stores"))
    return agg.select(
        "mean_daily_sales",
        "stores",
        (F.col("mean_daily_sales") * DAYS_PER_YEAR * F.col("stores")).alias("run_rate_current"),
        (F.col("mean_daily_sales") * DAYS_PER_YEAR * F.lit(target_stores)).alias("run_rate_target"),
    )


def null_report(df: DataFrame, columns: list[str], top: int = 10) -> DataFrame:
    """The ``top`` columns with the most nulls, ties by column name."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])).alias("r")
    ).select("r.column_name", "r.null_count")
    return stacked.orderBy(F.col("null_count").desc(), F.col("column_name").asc()).limit(top)
