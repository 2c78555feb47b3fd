"""Feature jobs: the stored store-day and store-article feature tables and their parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import session
from tillcast.operators import feature_refresh as FR
from tillcast.operators import features as FX
from tillcast.plans.common import OPEN_SALES_CTE, clean_sales, trading_enriched, trading_sales
from tillcast.sources import tables
from tillcast.sources.commits import Commit, CommitLog, Part, split_parts


# Sales columns the store feature table reads.
FEATURE_SALES_COLUMNS = ["sales", "day_of_week", "promo", "state_holiday", "school_holiday"]


def write_table(df: DataFrame, path: str, cluster_by: list[str] | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing what this run wrote there) and read it back.

    Clustering rows of one key into the same files keeps later per-key windows local and
    lets readers skip row groups by key statistics. Reading back cuts the lineage.
    """
    spark = df.sparkSession
    out = df
    if cluster_by:
        out = out.repartition(*[F.col(c) for c in cluster_by])
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def store_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store-day feature table as a plan (not stored)."""
    return FX.store_features(trading_enriched(spark, data_dir, columns=FEATURE_SALES_COLUMNS, cluster_by_store=True))


def _features_path(spark: SparkSession, data_dir: str, name: str, inputs: list[str]) -> str:
    """Where features are stored: another place as soon as an input file changes."""
    digest = session.input_fingerprint(spark, [f"{str(data_dir).rstrip('/')}/{t}.parquet" for t in inputs])
    return session.table_path(spark, data_dir, f"{name}-{digest}")


def store_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the store-day feature table; returns the stored rows."""
    path = _features_path(spark, data_dir, "store_features", ["daily_sales", "outlets"])
    return write_table(store_feature_frame(spark, data_dir), path, ["store_id"], ["store_id", "sale_date"])


def stored_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table of this run, built on first use."""
    path = _features_path(spark, data_dir, "store_features", ["daily_sales", "outlets"])
    return spark.read.parquet(path) if session.path_state(spark, path) == "complete" else store_feature_table(spark, data_dir)


def read_features(spark: SparkSession, commit: Commit) -> DataFrame:
    """The feature table of ``commit``: each part replaces its stores' rows from a start day on."""
    rows = None
    for part in commit.parts:
        own = spark.read.parquet(f"{part.folder}/rows")
        rows = own if rows is None else FR.without_replaced(rows, spark.read.parquet(f"{part.folder}/starts")).unionByName(own)
    return rows


def _write_features(log: CommitLog, before: Commit, rows: DataFrame, starts: DataFrame, progress: dict) -> Commit:
    """Commit ``rows``, which replace those of ``before`` from the stores' start days on."""
    spark, folder = log.spark, log.new_folder()
    starts = write_table(starts, f"{folder}/starts")
    rows = write_table(rows, f"{folder}/rows", ["store_id"], ["store_id", "sale_date"])
    n = rows.count()
    kept, taken_in = split_parts(before.parts, n)
    if taken_in:
        rows = FR.without_replaced(read_features(spark, Commit(parts=taken_in)), starts).unionByName(rows)
        for part in taken_in:
            starts = starts.unionByName(spark.read.parquet(f"{part.folder}/starts"))
        folder = log.new_folder()
        write_table(starts.groupBy("store_id").agg(F.min("start").alias("start")), f"{folder}/starts")
        n = write_table(rows, f"{folder}/rows", ["store_id"], ["store_id", "sale_date"]).count()
    return log.commit(before, [*kept, Part(folder, n)], progress)


def _features_before(log: CommitLog, deliveries: DataFrame, outlets: DataFrame, source: str, until: str) -> Commit:
    """The stored table of the deliveries loaded before ``until``, built when no commit holds it."""
    progress = {"source": source, "loaded_before": until}
    for version in reversed(log.history()):
        commit = log.read(version)
        if commit.progress == progress:
            return commit
    clean = tables.latest_deliveries(deliveries.where(F.col("loaded_at") < F.lit(until).cast("timestamp")), ["open", *FEATURE_SALES_COLUMNS], True)
    rows = FX.store_features(tables.enrich(tables.trading_days(clean), outlets))
    return _write_features(log, Commit(log.latest().version), rows, log.spark.createDataFrame([], "store_id long, start date"), progress)


def update_store_features(log: CommitLog, before: Commit, deliveries: DataFrame, outlets: DataFrame, progress: dict) -> Commit:
    """Apply ``deliveries``, all loaded after those in ``before``, to the stored feature table."""
    stored = read_features(log.spark, before)
    changes = write_table(FR.changed_days(stored, deliveries), f"{log.new_folder()}/changes")
    base = FR.updated_base(stored, changes)
    distance = FR.stand_in_distance(base, outlets)
    moved = distance != FR.stand_in_distance(stored, outlets)
    starts = write_table(FR.replaced_from(stored, changes, outlets, moved), f"{log.new_folder()}/starts")
    return _write_features(log, before, FR.features_from(base, starts, outlets, distance), starts, progress)


def refresh_store_features(spark: SparkSession, data_dir: str, since: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Bring the stored feature table from the deliveries loaded before ``since`` (UTC, by default
    the start of the last business day) to all deliveries, and list the rows that this changed.

    Only rows that a changed store-day can touch are computed and written again. Both states stay
    in the table's history; a later run finds the earlier one there instead of building it."""
    deliveries, outlets = tables.read_daily_sales(spark, data_dir), tables.read_outlets(spark, data_dir)
    last_day = deliveries.agg(F.max("sale_date").cast("string").alias("d")).first()["d"]
    until = since or f"{last_day or FR.FIRST_DAY} 00:00:00 UTC"
    source = session.input_fingerprint(spark, [f"{str(data_dir).rstrip('/')}/{t}.parquet" for t in ("daily_sales", "outlets")])
    log = CommitLog(spark, session.state_path(spark, data_dir, "store_features", state_dir))
    before = _features_before(log, deliveries, outlets, source, until)
    latest = log.latest()
    new = deliveries.where(F.col("loaded_at") >= F.lit(until).cast("timestamp"))
    after = update_store_features(log, Commit(latest.version, before.parts), new, outlets, {"source": source, "loaded_before": None})
    replaced = spark.read.parquet(f"{after.parts[-1].folder}/starts")
    old, found = (FR.without_replaced(read_features(spark, c), replaced, replaced=True) for c in (before, after))
    return FR.changed_features(old, found)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.calendar_features(trading_sales(spark, data_dir, ["day_of_week", "promo", "state_holiday", "school_holiday"]))


CALENDAR_FEATURES_SQL = "with " + OPEN_SALES_CTE + """
select store_id, sale_date, year(sale_date)::int as year, month(sale_date)::int as month, quarter(sale_date)::int as quarter,
  weekofyear(sale_date)::int week_of_year, day_of_week, (day_of_week in (6, 7))::int is_weekend,
  (day(sale_date) = 1)::int is_month_start, (sale_date = last_day(sale_date))::int is_month_end,
  (case when state_holiday = '0' then 0 else 1 end)::int is_holiday,
  (promo * (day_of_week in (6, 7))::int)::int promo_weekend, (promo * day_of_week)::int promo_day_of_week,
  (promo * school_holiday)::int promo_school_holiday
from feature_rows"""


def holiday_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.holiday_proximity(trading_sales(spark, data_dir, ["state_holiday"], cluster_by_store=True))


HOLIDAY_PROXIMITY_SQL = "with " + OPEN_SALES_CTE + """,
h as (select *, case when coalesce(state_holiday, 'x') <> '0' then sale_date end hd from feature_rows)
select store_id, sale_date,
  coalesce(first_value(hd ignore nulls) over (partition by store_id order by sale_date
     rows between current row and unbounded following) - sale_date, 9999)::int days_to_holiday,
  coalesce(sale_date - last_value(hd ignore nulls) over (partition by store_id order by sale_date
     rows between unbounded preceding and 1 preceding), 9999)::int days_since_holiday
from h"""


def store_lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.store_lag_rolling(trading_sales(spark, data_dir, ["sales"], cluster_by_store=True))


STORE_LAG_ROLLING_FEATURES_SQL = "with " + OPEN_SALES_CTE + """
select store_id, sale_date, sales,
  lag(sales, 7) over w sales_lag_7, lag(sales, 14) over w sales_lag_14, lag(sales, 30) over w sales_lag_30,
  avg(sales) over (w rows between 7 preceding and 1 preceding)::double rolling_mean_7,
  stddev_samp(sales) over (w rows between 7 preceding and 1 preceding)::double rolling_std_7,
  avg(sales) over (w rows between 30 preceding and 1 preceding)::double rolling_mean_30,
  stddev_samp(sales) over (w rows between 30 preceding and 1 preceding)::double rolling_std_30,
  avg(sales) over (w rows between unbounded preceding and 1 preceding)::double store_avg_sales_expanding
from feature_rows window w as (partition by store_id order by sale_date)"""


def competition_promo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.competition_promo_features(trading_enriched(spark, data_dir, columns=["sales"]))


COMPETITION_PROMO_FEATURES_SQL = "with " + OPEN_SALES_CTE + """,
t as (select f.*, o.* exclude (store_id) from feature_rows f left join outlets o using (store_id)),
m as (select median(competition_distance) md from t)
select store_id, sale_date, coalesce(competition_distance, md)::double competition_distance,
  greatest(0, (year(sale_date) - coalesce(competition_open_since_year, year(sale_date))) * 12
     + (month(sale_date) - coalesce(competition_open_since_month, month(sale_date))))::int months_since_competition,
  (competition_open_since_year is not null)::int has_competition_info,
  (coalesce(promo2, 0) = 1 and coalesce(case promo_interval
      when 'Jan,Apr,Jul,Oct' then month(sale_date) in (1, 4, 7, 10)
      when 'Feb,May,Aug,Nov' then month(sale_date) in (2, 5, 8, 11)
      when 'Mar,Jun,Sept,Dec' then month(sale_date) in (3, 6, 9, 12) end, false))::int is_promo2_month,
  coalesce(promo2, 0)::int promo2,
  coalesce((store_type = 'a')::int, 0) store_type_a, coalesce((store_type = 'b')::int, 0) store_type_b,
  coalesce((store_type = 'c')::int, 0) store_type_c, coalesce((store_type = 'd')::int, 0) store_type_d,
  coalesce((assortment = 'a')::int, 0) assortment_a, coalesce((assortment = 'b')::int, 0) assortment_b,
  coalesce((assortment = 'c')::int, 0) assortment_c
from t, m"""


def calendar_day_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.calendar_day_lag(trading_sales(spark, data_dir, ["sales"], cluster_by_store=True))


CALENDAR_DAY_LAG_SQL = "with " + OPEN_SALES_CTE + """,
l as (select store_id, sale_date, sales, lag(sales, 7) over w row_lag_7, lag(sale_date, 7) over w lag_date
      from feature_rows window w as (partition by store_id order by sale_date))
select l.store_id, l.sale_date, p.sales sales_7_days_ago, l.row_lag_7,
  (p.sales is not null and l.row_lag_7 is not null and l.lag_date = l.sale_date - 7)::int same_day
from l left join feature_rows p on p.store_id = l.store_id and p.sale_date = l.sale_date - 7"""


def recurring_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.recurring_holiday_calendar(trading_sales(spark, data_dir, ["state_holiday"]))


RECURRING_HOLIDAY_CALENDAR_SQL = "with " + OPEN_SALES_CTE + """
select distinct month(sale_date)::int as month, day(sale_date)::int as day from feature_rows
where coalesce(state_holiday, 'x') <> '0'"""


def promo_probability_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.promo_probability_by_weekday(trading_sales(spark, data_dir, ["promo"]))


PROMO_PROBABILITY_BY_WEEKDAY_SQL = "with " + OPEN_SALES_CTE + """
select store_id, isodow(sale_date)::int day_of_week, avg(promo)::double promo_share,
  round_even(avg(promo), 0)::int promo_default
from feature_rows group by 1, 2"""


def holdout_split(spark: SparkSession, data_dir: str, days: int = 42) -> DataFrame:
    clean = clean_sales(spark, data_dir, ["open", "sales"])
    return FX.holdout_split(tables.trading_days(clean), FX.holdout_cutoff(clean, days))


HOLDOUT_SPLIT_SQL = "with " + OPEN_SALES_CTE + """,
c as (select max(sale_date) - 42 cutoff from clean)
select store_id, sale_date, case when sale_date < cutoff then 'train' else 'test' end split, cutoff::date cutoff
from feature_rows, c"""


def item_rows(spark: SparkSession, data_dir: str, cluster_by: tuple[str, str] = ("store_id", "item_id")) -> DataFrame:
    """Distinct unit rows, clustered and sorted by the keys of ``cluster_by``, which later windows,
    groupings and joins by them reuse."""
    return tables.clean_item_units(tables.read_item_units(spark, data_dir), cluster_by)


def item_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.item_features(item_rows(spark, data_dir))


def item_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the store-article feature table; returns the stored rows."""
    path = _features_path(spark, data_dir, "item_features", ["item_daily_units"])
    return write_table(item_feature_frame(spark, data_dir), path, ["store_id", "item_id"], ["store_id", "item_id", "sale_date"])


def stored_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _features_path(spark, data_dir, "item_features", ["item_daily_units"])
    return spark.read.parquet(path) if session.path_state(spark, path) == "complete" else item_feature_table(spark, data_dir)


ITEM_FEATURE_TABLE_SQL = """with r as (select distinct store_id, item_id, sale_date, units from item_daily_units)
select store_id, item_id, sale_date, units sales, year(sale_date)::int as year, month(sale_date)::int as month,
  quarter(sale_date)::int as quarter, isodow(sale_date)::int day_of_week, weekofyear(sale_date)::int week_of_year,
  (isodow(sale_date) in (6, 7))::int is_weekend, (day(sale_date) = 1)::int is_month_start,
  (sale_date = last_day(sale_date))::int is_month_end,
  lag(units, 7) over w sales_lag_7, lag(units, 14) over w sales_lag_14, lag(units, 28) over w sales_lag_28,
  avg(units) over (w rows between 7 preceding and 1 preceding)::double rolling_mean_7,
  stddev_samp(units) over (w rows between 7 preceding and 1 preceding)::double rolling_std_7,
  avg(units) over (w rows between 28 preceding and 1 preceding)::double rolling_mean_28,
  stddev_samp(units) over (w rows between 28 preceding and 1 preceding)::double rolling_std_28,
  avg(units) over (w rows between unbounded preceding and 1 preceding)::double expanding_mean
from r window w as (partition by store_id, item_id order by sale_date)"""


def item_dataset_counters(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    return FX.item_dataset_counters(item_rows(spark, data_dir), days)


ITEM_DATASET_COUNTERS_SQL = """with r as (select distinct store_id, item_id, sale_date, units from item_daily_units),
c as (select max(sale_date) - 90 cutoff from r)
select count(*)::bigint rows, count(distinct (store_id, item_id))::bigint pairs, count(distinct store_id)::bigint stores,
  count(distinct item_id)::bigint items, count(*) filter (where sale_date <= cutoff)::bigint train_rows,
  count(*) filter (where sale_date > cutoff)::bigint test_rows, any_value(cutoff)::date cutoff
from r, c"""


def _store_feature_table_sql() -> str:
    base = "with " + OPEN_SALES_CTE + "\nselect store_id, sale_date, sales, promo, school_holiday from feature_rows"
    parts = {
        "b": base,
        "c": CALENDAR_FEATURES_SQL,
        "h": HOLIDAY_PROXIMITY_SQL,
        "l": STORE_LAG_ROLLING_FEATURES_SQL,
        "k": COMPETITION_PROMO_FEATURES_SQL,
    }
    source = {
        "store_id": "b", "promo": "b", "school_holiday": "b",
        "competition_distance": "k", "promo2": "k", "months_since_competition": "k", "has_competition_info": "k",
        "is_promo2_month": "k", "days_to_holiday": "h", "days_since_holiday": "h",
    }
    for c in FX.STORE_MODEL_INPUTS:
        if c.startswith(("store_type_", "assortment_")):
            source[c] = "k"
        elif c.startswith(("sales_lag_", "rolling_", "store_avg")):
            source[c] = "l"
        else:
            source.setdefault(c, "c")
    cols = ["b.sale_date", "b.sales"] + [f"{source[c]}.{c}" for c in FX.STORE_MODEL_INPUTS]
    joins = " ".join(f"join ({sql}) {alias} on {alias}.store_id = b.store_id and {alias}.sale_date = b.sale_date" for alias, sql in parts.items() if alias != "b")
    return f"select {', '.join(cols)} from ({parts['b']}) b {joins}"


# The whole feature table as the join of its parts.
STORE_FEATURE_TABLE_SQL = _store_feature_table_sql()
