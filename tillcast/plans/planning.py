"""What the planning pages show first: headline figures and the lists to choose from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import features as FX
from tillcast.plans.common import trading_sales
from tillcast.plans.features import STORE_FEATURE_TABLE_SQL, stored_store_features
from tillcast.plans.models import model_comparison_and_selection
from tillcast.plans.procurement import business_impact_summary
from tillcast.plans.reports import stored_report
from tillcast.plans.stats import eda_summary_report
from tillcast.sources import tables


def planner_selection_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store the days whose prediction can be explained, latest first, and the articles sold.

    Lists are as long as the calendar and the catalogue at most."""
    features = stored_store_features(spark, data_dir)
    missing = F.greatest(*[F.col(c).isNull() for c in ["sales", *FX.STORE_MODEL_INPUTS]])
    days = features.groupBy("store_id").agg(F.sort_array(F.collect_set(F.when(~missing, F.col("sale_date"))), asc=False).alias("days"))
    items = tables.read_item_units(spark, data_dir).groupBy("store_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    lists = days.join(items, "store_id", "full")
    return lists.select("store_id", F.coalesce("days", F.array().cast("array<date>")).alias("days"), F.coalesce("items", F.array().cast("array<long>")).alias("items"))


PLANNER_SELECTION_LISTS_SQL = f"""with f as ({STORE_FEATURE_TABLE_SQL}),
d as (select store_id, coalesce(list(sale_date order by sale_date desc) filter (where {" and ".join(f"{c} is not null" for c in FX.STORE_MODEL_INPUTS)}), []) as days
  from f group by 1),
i as (select store_id, list(distinct item_id order by item_id) as items from item_daily_units group by 1)
select store_id, coalesce(days, []) as days, coalesce(items, []) as items from d full join i using (store_id)"""


def landing_page_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected model and its error, the business case, the promotion lift and the number of
    stores, in one row read from the stored reports of the jobs that found them."""
    selected = stored_report(spark, data_dir, "model_comparison/json", model_comparison_and_selection).where("is_best").first()
    impact = stored_report(spark, data_dir, "business_impact", business_impact_summary).first()
    lift = stored_report(spark, data_dir, "eda_summary", eda_summary_report).first()["promo_pct_lift"]
    figures = {
        "selected_model": F.lit(selected["model"]),
        "model_mape": F.lit(selected["mape"]).cast("double"),
        **{c: F.lit(impact[c]).cast("double") for c in ("relative_gain_pct", "savings_base", "run_rate_current")},
        "promo_pct_lift": F.lit(lift).cast("double"),
    }
    stores = trading_sales(spark, data_dir, []).agg(F.count_distinct("store_id").alias("stores"))
    return stores.select(*[value.alias(name) for name, value in figures.items()], "stores")
