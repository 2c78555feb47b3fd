"""Shared inputs of the jobs: clean store-days, feature rows and the DuckDB building blocks
of the SQL statements of expected results that tests compare the jobs with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import tables

# Clean store-days in DuckDB: the latest delivered row per store and day.
CLEAN_SALES_CTE = """clean as (
  select * exclude (rn) from (
    select *, row_number() over (partition by store_id, sale_date order by loaded_at desc) rn
    from daily_sales) where rn = 1)"""

# Open rows, feature rows (open with positive sales) and the enriched join in DuckDB.
OPEN_SALES_CTE = CLEAN_SALES_CTE + """,
open_rows as (select * from clean where open = 1),
feature_rows as (select * from clean where open = 1 and sales > 0),
open_enriched as (select c.*, o.* exclude (store_id) from open_rows c left join outlets o using (store_id))"""


def clean_sales(spark: SparkSession, data_dir: str, columns: list[str] | None = None, cluster_by_store: bool = False) -> DataFrame:
    """Latest delivery per store-day, carrying ``columns`` (all when None)."""
    return tables.clean_sales_for(spark, data_dir, columns, cluster_by_store)


def _with(columns: list[str] | None, *needed: str) -> list[str] | None:
    return None if columns is None else list(dict.fromkeys([*columns, *needed]))


def open_sales(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return tables.open_days(clean_sales(spark, data_dir, _with(columns, "open")))


def trading_sales(spark: SparkSession, data_dir: str, columns: list[str] | None = None, cluster_by_store: bool = False) -> DataFrame:
    return tables.trading_days(clean_sales(spark, data_dir, _with(columns, "open", "sales"), cluster_by_store))


def open_enriched(spark: SparkSession, data_dir: str, how: str = "left", columns: list[str] | None = None) -> DataFrame:
    return tables.enrich(open_sales(spark, data_dir, columns), tables.read_outlets(spark, data_dir), how)


def trading_enriched(
    spark: SparkSession, data_dir: str, how: str = "left", columns: list[str] | None = None, cluster_by_store: bool = False
) -> DataFrame:
    return tables.enrich(trading_sales(spark, data_dir, columns, cluster_by_store), tables.read_outlets(spark, data_dir), how)
