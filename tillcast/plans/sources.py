"""Ingest jobs: the latest-delivery store-day star and the de-duplicated item sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast import session
from tillcast.plans.features import write_table
from tillcast.sources import tables

ENRICHED_VIEW = "sales_enriched"


def load_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest delivery per store-day and the outlet master; publish the enriched join.

    Both tables are read with explicit schemas. The stored sales table is clustered by
    store so per-store feature windows read co-located rows. The enriched join is published
    as the temp view ``sales_enriched`` for SQL users.
    """
    sales = write_table(
        tables.latest_deliveries(tables.read_daily_sales(spark, data_dir)),
        session.table_path(spark, data_dir, "sales"),
        ["store_id"],
        ["store_id", "sale_date"],
    )
    outlets = write_table(tables.read_outlets(spark, data_dir), session.table_path(spark, data_dir, "outlets"))
    enriched = tables.enrich(sales.drop("loaded_at"), outlets).select(*tables.ENRICHED_COLUMNS)
    enriched.createOrReplaceTempView(ENRICHED_VIEW)
    return enriched


LOAD_SALES_STAR_SQL = """with clean as (
  select * exclude (rn) from (
    select *, row_number() over (partition by store_id, sale_date order by loaded_at desc) rn from daily_sales) where rn = 1)
select c.* exclude (loaded_at), o.* exclude (store_id) from clean c left join outlets o using (store_id)"""


def load_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store distinct (store_id, item_id, sale_date) rows of the article feed, units as delivered."""
    rows = tables.clean_item_units(tables.read_item_units(spark, data_dir)).select("sale_date", "store_id", "item_id", "units")
    return write_table(rows, session.table_path(spark, data_dir, "item_sales"), ["store_id", "item_id"], ["store_id", "item_id", "sale_date"])


LOAD_ITEM_SALES_SQL = "select distinct sale_date, store_id, item_id, units from item_daily_units"
