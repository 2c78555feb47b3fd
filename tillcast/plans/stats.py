"""Statistics jobs: effect tests, correlations, box plots, quantiles, the network series and
its decomposition, the exploratory summary report, and per store-article seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import session
from tillcast.functions.calendar import holiday_flag, iso_weekday
from tillcast.operators import reports as R
from tillcast.operators import stats as S
from tillcast.plans.common import OPEN_SALES_CTE, open_enriched, open_sales, trading_sales
from tillcast.plans.features import item_rows
from tillcast.sources import tables

CORRELATION_MEASURES = [
    "sales", "customers", "promo", "is_holiday", "school_holiday", "day_of_week",
    "competition_distance", "promo2", "store_type_code", "assortment_code",
]


def _effect(df: DataFrame, group_a, names: tuple[str, str, str]) -> DataFrame:
    t = S.two_sample_test(df, group_a)
    mean_a, mean_b, diff = names
    return t.select(
        F.col("mean_a").alias(mean_a), F.col("mean_b").alias(mean_b), F.col("pct_diff").alias(diff),
        "t_statistic", "p_value", "cohens_d", "significant",
    )


def promo_effect_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect(open_sales(spark, data_dir, ["sales", "promo"]), F.col("promo") == 1, ("promo_mean", "non_promo_mean", "pct_lift"))


def holiday_effect_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect(open_sales(spark, data_dir, ["sales", "state_holiday"]), holiday_flag(F.col("state_holiday")) == 1, ("holiday_mean", "regular_mean", "pct_diff"))


def _effect_sql(cond: str, names: tuple[str, str, str]) -> str:
    a, b, d = names
    return "with " + OPEN_SALES_CTE + f""",
g as (select ({cond}) ga, sales from open_rows),
s as (select count(*) filter (where ga) na, avg(sales) filter (where ga) ma, var_samp(sales) filter (where ga) va,
             count(*) filter (where not ga) nb, avg(sales) filter (where not ga) mb, var_samp(sales) filter (where not ga) vb from g)
select ma::double {a}, mb::double {b}, ((ma - mb) / mb * 100)::double {d},
  ((ma - mb) / sqrt(va / na + vb / nb))::double t_statistic,
  ((ma - mb) / sqrt(((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)))::double cohens_d
from s"""


# Means, difference, t and d of the promotion test (p-values are checked against published tables).
PROMO_EFFECT_MOMENTS_SQL = _effect_sql("promo = 1", ("promo_mean", "non_promo_mean", "pct_lift"))
HOLIDAY_EFFECT_MOMENTS_SQL = _effect_sql("coalesce(state_holiday, 'x') <> '0'", ("holiday_mean", "regular_mean", "pct_diff"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["sales", "customers", "promo", "state_holiday", "school_holiday", "day_of_week"]
    rows = open_enriched(spark, data_dir, columns=columns).withColumn("is_holiday", holiday_flag(F.col("state_holiday")))
    codes = S.label_codes(open_enriched(spark, data_dir, columns=[]), ["store_type", "assortment"])
    coded = rows.select("*", *[code.alias(f"{c}_code") for c, code in codes.items()])
    return S.correlation_matrix(coded, CORRELATION_MEASURES)


CORRELATION_MATRIX_SQL = "with " + OPEN_SALES_CTE + """,
t as (select *, (case when state_holiday = '0' then 0 else 1 end) is_holiday,
  coalesce(dense_rank() over (order by store_type) - 1 + case when store_type is null then null else 0 end, -1) store_type_code,
  coalesce(dense_rank() over (order by assortment) - 1 + case when assortment is null then null else 0 end, -1) assortment_code
  from open_enriched),
long as (unpivot (select row_number() over () rid, sales::double sales, customers::double customers, promo::double promo,
    is_holiday::double is_holiday, school_holiday::double school_holiday, day_of_week::double day_of_week,
    competition_distance::double competition_distance, promo2::double promo2, store_type_code::double store_type_code,
    assortment_code::double assortment_code from t) on columns(* exclude (rid)) into name m value v)
select a.m x, b.m y, corr(a.v, b.v)::double corr from long a join long b using (rid) group by 1, 2"""


def sales_box_summary_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.box_summary(open_enriched(spark, data_dir, how="inner", columns=["sales"]), "store_type", "sales")


SALES_BOX_SUMMARY_BY_STORE_TYPE_SQL = "with " + OPEN_SALES_CTE + """,
t as (select r.sales, o.store_type from open_rows r join outlets o using (store_id)),
q as (select store_type, count(*) n, quantile_cont(sales, 0.25) q1, quantile_cont(sales, 0.5) med, quantile_cont(sales, 0.75) q3
      from t group by 1)
select q.store_type, any_value(n)::bigint n, any_value(q1)::double q1, any_value(med)::double median, any_value(q3)::double q3,
  min(sales) filter (where sales >= q1 - 1.5 * (q3 - q1))::bigint whisker_low,
  max(sales) filter (where sales <= q3 + 1.5 * (q3 - q1))::bigint whisker_high
from t join q using (store_type) group by q.store_type"""


def approx_sales_quartiles_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = open_enriched(spark, data_dir, how="inner", columns=["sales"])
    return S.approx_quantiles(rows, "store_type", "sales", [0.25, 0.5, 0.75], ["q1", "median", "q3"])


def approx_units_quantiles_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = item_rows(spark, data_dir).where(F.col("units").isNotNull())
    return S.approx_quantiles(rows, "item_id", "units", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def _network_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.network_daily_demand(open_sales(spark, data_dir, ["sales"]))


def gap_filled_network_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.gap_filled_series(_network_daily(spark, data_dir))


GAP_FILLED_SERIES_CTE = OPEN_SALES_CTE + """,
d as (select sale_date, sum(sales)::double v from open_rows group by 1),
grid as (select cast(unnest(generate_series(min(sale_date), max(sale_date), interval 1 day)) as date) as day from d),
g as (select grid.day, d.v, case when d.v is not null then grid.day end kd from grid left join d on d.sale_date = grid.day),
f as (select day, v,
  last_value(v ignore nulls) over (order by day rows between unbounded preceding and current row) pv,
  last_value(kd ignore nulls) over (order by day rows between unbounded preceding and current row) pd,
  first_value(v ignore nulls) over (order by day rows between current row and unbounded following) nv,
  first_value(kd ignore nulls) over (order by day rows between current row and unbounded following) nd from g),
series as (select day, coalesce(v, pv + (nv - pv) * (day - pd) / (nd - pd))::double total_sales, v is null is_filled from f)"""

GAP_FILLED_NETWORK_SERIES_SQL = "with " + GAP_FILLED_SERIES_CTE + "\nselect * from series"


def weekly_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    series = gap_filled_network_series(spark, data_dir).select("day", F.col("total_sales").alias("observed"))
    return S.weekly_decomposition(series)


WEEKLY_SEASONAL_DECOMPOSITION_SQL = "with " + GAP_FILLED_SERIES_CTE + """,
b as (select day, total_sales observed,
  case when count(total_sales) over (order by day rows between 3 preceding and 3 following) = 7
       then avg(total_sales) over (order by day rows between 3 preceding and 3 following) end trend,
  (day - min(day) over ()) % 7 p from series),
sp as (select p, avg(observed - trend) s from b where trend is not null group by p),
sc as (select p, s - avg(s) over () seasonal from sp)
select day, observed, trend, seasonal, observed - trend - seasonal residual from b left join sc using (p)"""


def eda_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decomposition statistics and both effect tests as one row, also written as a JSON report."""
    dec = weekly_seasonal_decomposition(spark, data_dir)
    stats = dec.agg(
        F.min_by("trend", F.when(F.col("trend").isNotNull(), F.col("day"))).alias("trend_start"),
        F.max_by("trend", F.when(F.col("trend").isNotNull(), F.col("day"))).alias("trend_end"),
        (F.max("seasonal") - F.min("seasonal")).alias("seasonal_amplitude"),
        F.stddev_samp("residual").alias("residual_std"),
    )
    promo = promo_effect_test(spark, data_dir).select(F.col("pct_lift").alias("promo_pct_lift"), F.col("p_value").alias("promo_p_value"))
    holiday = holiday_effect_test(spark, data_dir).select(
        F.col("pct_diff").alias("holiday_pct_diff"), F.col("p_value").alias("holiday_p_value")
    )
    row = _one_row(stats, promo, holiday)
    path = session.report_path(spark, data_dir, "eda_summary")
    row.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(row.schema).json(path)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side (each is a scalar subquery)."""
    cols = []
    first = frames[0]
    for f in frames[1:]:
        for c in f.columns:
            cols.append(f.select(c).scalar().alias(c))
    return first.select("*", *cols)


def item_seasonality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = item_rows(spark, data_dir).where(F.col("units").isNotNull())
    return S.kruskal_by_month(rows, ["store_id", "item_id"], "units")


# Kruskal–Wallis H, peak/trough months and swing per pair (p-values checked against tables).
ITEM_SEASONALITY_STATISTIC_SQL = """with r as (select distinct store_id, item_id, sale_date, units from item_daily_units where units is not null),
k as (select *, month(sale_date) m,
  rank() over (partition by store_id, item_id order by units) + (count(*) over (partition by store_id, item_id, units) - 1) / 2.0 rk
  from r),
pm as (select store_id, item_id, m, sum(rk) rs, count(*) n, avg(units) mu from k group by 1, 2, 3),
tie as (select store_id, item_id, sum(t * t * t - t) ts, count(*) nv from (select store_id, item_id, units, count(*)::double t from r group by 1, 2, 3) group by 1, 2),
ps as (select store_id, item_id, sum(n)::double nn, sum(rs * rs / n) s, count(*) g,
  arg_max(m, (mu, -m)) peak, arg_min(m, (mu, m)) trough, max(mu) hi, min(mu) lo, avg(mu) mm from pm group by 1, 2)
select store_id, item_id,
  (case when g >= 2 and nv >= 2 then (12 / (nn * (nn + 1)) * s - 3 * (nn + 1)) / (1 - ts / (nn * nn * nn - nn)) end)::double kruskal_stat,
  peak::int peak_month, trough::int trough_month, ((hi - lo) / nullif(mm, 0) * 100)::double seasonal_swing_pct
from ps join tie using (store_id, item_id)"""


def item_seasonality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonality test of every store-article pair as a sentence for planners."""
    return S.seasonality_verdict(item_seasonality_test(spark, data_dir))


def item_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.monthly_profile(item_rows(spark, data_dir), ["store_id", "item_id"], "units")


ITEM_MONTHLY_PROFILE_SQL = """with r as (select distinct store_id, item_id, sale_date, units from item_daily_units),
p as (select distinct store_id, item_id from r), m as (select unnest(range(1, 13)) as month),
a as (select store_id, item_id, month(sale_date) as month, avg(units) avg_units, count(units) n from r group by 1, 2, 3)
select p.store_id, p.item_id, m.month::int as month, a.avg_units::double avg_units, coalesce(a.n, 0)::bigint rows
from p cross join m left join a on a.store_id = p.store_id and a.item_id = p.item_id and a.month = m.month"""


def item_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more of each article is sold on promotion days than on others of the same weekday.

    A pair counts on all trading days of its store between its first and last row: days without a
    row as zero units, days with unknown units not at all. Days are counted per pair and units summed
    from recorded rows, so that no grid of pairs and days is shuffled. Repeated rows don't move the ends
    of a pair, which are taken before any shuffle."""
    trading = trading_sales(spark, data_dir, ["promo"], cluster_by_store=True).select(
        "store_id", "sale_date", iso_weekday(F.col("sale_date")).alias("day_of_week"), (F.col("promo") == 1).alias("promoted")
    )
    rows = item_rows(spark, data_dir, cluster_by=("store_id", "sale_date"))
    stretches = tables.read_item_units(spark, data_dir).groupBy("store_id", "item_id").agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    group = ["item_id", "day_of_week", "promoted"]
    days = stretches.join(trading, "store_id").where(F.col("sale_date").between(F.col("first"), F.col("last"))).groupBy(*group).agg(F.count(F.lit(1)).alias("days"))
    sold = rows.join(trading, ["store_id", "sale_date"]).groupBy(*group).agg(
        F.sum("units").alias("units"), F.count_if(F.col("units").isNull()).alias("unknown")
    )
    known = F.col("days") - F.coalesce("unknown", F.lit(0))
    counted = days.join(sold, group, "left").select(*group, known.alias("days"), F.coalesce("units", F.lit(0)).cast("double").alias("units")).where("days > 0")

    def total(column: str, promoted: bool):
        return F.sum(F.when(F.col("promoted") == promoted, F.col(column)))

    lift = counted.groupBy("item_id", "day_of_week").agg(
        F.coalesce(total("days", True), F.lit(0)).alias("promo_days"),
        F.coalesce(total("days", False), F.lit(0)).alias("other_days"),
        (total("units", True) / total("days", True)).alias("promo_units"),
        (total("units", False) / total("days", False)).alias("other_units"),
    )
    change = (F.col("promo_units") - F.col("other_units")) / F.col("other_units") * 100
    return lift.withColumn("lift_pct", F.when(F.col("other_units") > 0, change))


ITEM_PROMO_LIFT_SQL = "with " + OPEN_SALES_CTE + """,
r as (select distinct store_id, item_id, sale_date, units from item_daily_units),
p as (select store_id, item_id, min(sale_date) lo, max(sale_date) hi from r group by 1, 2),
d as (select p.item_id, isodow(f.sale_date)::int day_of_week, f.promo = 1 promoted, case when r.item_id is null then 0 else r.units end units
  from p join feature_rows f on f.store_id = p.store_id and f.sale_date between lo and hi
  left join r on r.store_id = p.store_id and r.item_id = p.item_id and r.sale_date = f.sale_date),
g as (select item_id, day_of_week, count(*) filter (where promoted) promo_days, count(*) filter (where not promoted) other_days,
  (avg(units) filter (where promoted))::double promo_units, (avg(units) filter (where not promoted))::double other_units
  from d where units is not null group by 1, 2)
select *, case when other_units > 0 then (promo_units - other_units) / other_units * 100 end lift_pct from g"""
