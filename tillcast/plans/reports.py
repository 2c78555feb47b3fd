"""Report jobs and the named report library."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import session
from tillcast.operators import reports as R
from tillcast.plans.common import OPEN_SALES_CTE, clean_sales, open_enriched, open_sales, trading_enriched, trading_sales
from tillcast.sources import tables


def demand_by_format_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.demand_by_format_assortment(open_enriched(spark, data_dir, columns=["sales"]))


DEMAND_BY_FORMAT_ASSORTMENT_SQL = "with " + OPEN_SALES_CTE + """
select store_type, assortment, cast(sum(sales) as bigint) total_demand,
  cast(count(distinct store_id) as bigint) node_count,
  round(sum(sales) / count(distinct store_id), 2)::double avg_demand_per_node
from open_enriched group by 1, 2"""


def top20_demand_stores(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return R.top_demand_stores(open_enriched(spark, data_dir, columns=["sales"]), n)


TOP20_DEMAND_STORES_SQL = "with " + OPEN_SALES_CTE + """
select store_id, any_value(store_type) store_type, any_value(assortment) assortment,
  cast(sum(sales) as bigint) total_demand, round(avg(sales), 2)::double avg_daily_demand
from open_enriched group by store_id order by total_demand desc, store_id limit 20"""


def promo_vs_nonpromo_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.promo_vs_nonpromo(open_sales(spark, data_dir, ["sales", "customers", "promo"]))


PROMO_VS_NONPROMO_DEMAND_SQL = "with " + OPEN_SALES_CTE + """
select case when promo = 1 then 'Promotional' else 'Non-Promotional' end period_type,
  count(*)::bigint days_observed, sum(sales)::bigint total_demand,
  round(avg(sales), 2)::double avg_daily_demand, round(avg(customers), 2)::double avg_daily_customers
from open_rows group by 1"""


def holiday_impact_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.holiday_impact_by_segment(open_enriched(spark, data_dir, columns=["sales", "state_holiday"]))


HOLIDAY_IMPACT_BY_SEGMENT_SQL = "with " + OPEN_SALES_CTE + """
select store_type distribution_segment,
  case when state_holiday <> '0' then 'Holiday' else 'Regular Day' end day_type,
  count(*)::bigint days_observed, round(avg(sales), 2)::double avg_daily_demand
from open_enriched group by 1, 2"""


def weekly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_demand_trend(open_sales(spark, data_dir, ["sales"]))


WEEKLY_DEMAND_TREND_SQL = "with " + OPEN_SALES_CTE + """
select strftime(sale_date, '%Y-%W') year_week, sum(sales)::bigint total_demand,
  round(avg(sales), 2)::double avg_daily_demand
from open_rows group by 1"""


def monthly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_demand_trend(open_sales(spark, data_dir, ["sales"]))


MONTHLY_DEMAND_TREND_SQL = "with " + OPEN_SALES_CTE + """
select strftime(sale_date, '%Y-%m') year_month, sum(sales)::bigint total_demand,
  round(avg(sales), 2)::double avg_daily_demand
from open_rows group by 1"""


def network_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.network_daily_demand(open_sales(spark, data_dir, ["sales"]))


NETWORK_DAILY_DEMAND_SQL = "with " + OPEN_SALES_CTE + """
select sale_date, sum(sales)::bigint total_sales, count(*)::bigint open_stores from open_rows group by 1"""


def network_total_and_top_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.network_total_and_top_store(open_sales(spark, data_dir, ["sales"]))


NETWORK_TOTAL_AND_TOP_STORE_SQL = "with " + OPEN_SALES_CTE + """,
per_store as (select store_id, sum(sales) total from open_rows group by 1)
select (select sum(total) from per_store)::bigint grand_total, (select count(*) from per_store)::bigint stores,
  store_id::bigint top_store_id, total::bigint top_store_total
from per_store order by total desc, store_id limit 1"""


def format_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.format_month_heatmap(trading_enriched(spark, data_dir, how="inner", columns=["sales"]))


FORMAT_MONTH_HEATMAP_SQL = "with " + OPEN_SALES_CTE + """,
t as (select f.*, o.store_type from feature_rows f join outlets o using (store_id))
select store_type, """ + ", ".join(
    f"avg(sales) filter (where month(sale_date) = {m})::double m{m:02d}" for m in range(1, 13)
) + """
from t group by store_type"""


def annual_run_rate(spark: SparkSession, data_dir: str, target_stores: int = R.TARGET_NETWORK_STORES) -> DataFrame:
    return R.annual_run_rate(trading_sales(spark, data_dir, ["sales"]), target_stores)


ANNUAL_RUN_RATE_SQL = "with " + OPEN_SALES_CTE + """
select avg(sales)::double mean_daily_sales, count(distinct store_id)::bigint stores,
  (avg(sales) * 365 * count(distinct store_id))::double run_rate_current, (avg(sales) * 365 * 500)::double run_rate_target
from feature_rows"""


def enriched_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = tables.enrich(clean_sales(spark, data_dir), tables.read_outlets(spark, data_dir))
    return R.null_report(enriched, tables.ENRICHED_COLUMNS, 10)


ENRICHED_NULL_REPORT_SQL = "with " + OPEN_SALES_CTE.replace("open_rows c left join", "clean c left join") + """,
counts as (unpivot (select """ + ", ".join(
    f"count(*) filter (where {c} is null) as {c}" for c in tables.ENRICHED_COLUMNS
) + """ from open_enriched) on columns(*) into name column_name value null_count)
select column_name, null_count::bigint null_count from counts order by null_count desc, column_name limit 10"""


def store_sales_history(spark: SparkSession, data_dir: str, store: int | None = None) -> DataFrame:
    """One store's trading history (open days with positive sales), an error when it has none."""
    from tillcast.operators.features import store_history
    from tillcast.plans.models import benchmark_store

    clean = clean_sales(spark, data_dir, ["open", "sales", "promo", "state_holiday"])
    store_id = benchmark_store(spark, data_dir) if store is None else store
    return store_history(clean, store_id)


def stored_report(spark: SparkSession, data_dir: str, name: str, make: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """The JSON report ``name`` made from the tables of ``data_dir``; ``make`` writes a missing one.

    A report that exists but can't be read in full is an error."""
    path = session.report_path(spark, data_dir, name)
    if session.path_state(spark, path) == "absent":
        make(spark, data_dir)
    report = spark.read.option("mode", "FAILFAST").json(path)
    if session.path_state(spark, path) != "complete" or report.isEmpty():
        raise ValueError(f"the report at {path} is damaged")
    return report


STORE_SALES_HISTORY_SQL = "with " + OPEN_SALES_CTE + """,
t as (select store_id, sum(sales) total from feature_rows group by 1),
b as (select coalesce(max(store_id) filter (where store_id = 262), arg_max(store_id, (total, -store_id))) s from t)
select sale_date, sales, promo, (case when state_holiday = '0' then 0 else 1 end)::int is_holiday
from feature_rows, b where store_id = b.s"""


# The named report library: report name -> job taking (spark, data_dir, **parameters).
REPORT_LIBRARY: dict[str, Callable[..., DataFrame]] = {
    "demand_by_format_assortment": demand_by_format_assortment,
    "top20_demand_stores": top20_demand_stores,
    "promo_vs_nonpromo_demand": promo_vs_nonpromo_demand,
    "holiday_impact_by_segment": holiday_impact_by_segment,
    "weekly_demand_trend": weekly_demand_trend,
    "monthly_demand_trend": monthly_demand_trend,
    "store_sales_history": store_sales_history,
}


def run_named_report(spark: SparkSession, data_dir: str, name: str = "demand_by_format_assortment", **params) -> DataFrame:
    """Run one report of the library by name; unknown names are an error listing the known ones."""
    if name not in REPORT_LIBRARY:
        raise KeyError(f"unknown report {name!r}; known: {', '.join(sorted(REPORT_LIBRARY))}")
    return REPORT_LIBRARY[name](spark, data_dir, **params)
