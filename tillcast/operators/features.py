"""Leakage-safe feature tables at two grains: store-day and store-article-day.

Every sequence feature is a window over one store (or one store-article pair) ordered by
date, so a window partition holds at most one row per calendar day of that series: its size
is bounded by the length of the calendar, not by the size of the network. All windows of a
grain share one partitioning and ordering, so Spark plans a single exchange and sort for
all lags, rolling statistics, expanding means and holiday distances.

Leakage rule: a value on day t only reads rows strictly before t (frames end at -1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import calendar_parts, holiday_flag, iso_weekday
from tillcast.functions.labels import promo_interval_months

NO_HOLIDAY = 9999
STORE_LAGS = (7, 14, 30)
STORE_WINDOWS = (7, 30)
ITEM_LAGS = (7, 14, 28)
ITEM_WINDOWS = (7, 28)
STORE_TYPES = ("a", "b", "c", "d")
ASSORTMENTS = ("a", "b", "c")

# The 37 model inputs of the store feature table, in the order models see them.
STORE_MODEL_INPUTS = [
    "store_id", "day_of_week", "promo", "school_holiday", "competition_distance", "promo2",
    "year", "month", "quarter", "week_of_year", "is_weekend", "is_month_start", "is_month_end",
    "is_holiday", "days_to_holiday", "days_since_holiday",
    "sales_lag_7", "sales_lag_14", "sales_lag_30",
    "rolling_mean_7", "rolling_std_7", "rolling_mean_30", "rolling_std_30",
    "promo_weekend", "promo_day_of_week", "promo_school_holiday", "store_avg_sales_expanding",
    "months_since_competition", "has_competition_info", "is_promo2_month",
    "store_type_a", "store_type_b", "store_type_c", "store_type_d",
    "assortment_a", "assortment_b", "assortment_c",
]

# The 18 model inputs of the store-article feature table.
ITEM_MODEL_INPUTS = [
    "store_id", "item_id", "year", "month", "quarter", "day_of_week", "week_of_year",
    "is_weekend", "is_month_start", "is_month_end",
    "sales_lag_7", "sales_lag_14", "sales_lag_28",
    "rolling_mean_7", "rolling_std_7", "rolling_mean_28", "rolling_std_28", "expanding_mean",
]


def _series_window(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy("sale_date")


def lag_rolling_columns(value: str, keys: tuple[str, ...], lags, windows, expanding_name: str) -> dict[str, Column]:
    """Row lags, rolling mean/sample std over the previous n rows, expanding mean of earlier rows."""
    w = _series_window(*keys)
    cols: dict[str, Column] = {}
    for n in lags:
        cols[f"sales_lag_{n}"] = F.lag(value, n).over(w)
    for n in windows:
        frame = w.rowsBetween(-n, -1)
        cols[f"rolling_mean_{n}"] = F.avg(value).over(frame)
        cols[f"rolling_std_{n}"] = F.stddev_samp(value).over(frame)
    cols[expanding_name] = F.avg(value).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return cols


def store_lag_rolling(trading: DataFrame) -> DataFrame:
    cols = lag_rolling_columns("sales", ("store_id",), STORE_LAGS, STORE_WINDOWS, "store_avg_sales_expanding")
    return trading.select("store_id", "sale_date", "sales", *[c.alias(k) for k, c in cols.items()])


def holiday_proximity_columns(state_holiday: str = "state_holiday") -> dict[str, Column]:
    """Days to the next holiday (0 on one) and since the previous one (strictly earlier).

    Both look back, the first one from the last day on: a frame that ends with the series would be
    read again for each of its rows."""
    w = _series_window("store_id")
    from_last = Window.partitionBy("store_id").orderBy(F.desc("sale_date"))
    holiday_day = F.when(holiday_flag(F.col(state_holiday)) == 1, F.col("sale_date"))
    nxt = F.last(holiday_day, ignorenulls=True).over(from_last.rowsBetween(Window.unboundedPreceding, 0))
    prev = F.last(holiday_day, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return {
        "days_to_holiday": F.coalesce(F.datediff(nxt, F.col("sale_date")), F.lit(NO_HOLIDAY)).cast("int"),
        "days_since_holiday": F.coalesce(F.datediff(F.col("sale_date"), prev), F.lit(NO_HOLIDAY)).cast("int"),
    }


def holiday_proximity(trading: DataFrame) -> DataFrame:
    cols = holiday_proximity_columns()
    return trading.select("store_id", "sale_date", *[c.alias(k) for k, c in cols.items()])


def calendar_columns() -> dict[str, Column]:
    d = F.col("sale_date")
    parts = calendar_parts(d)
    dow = F.col("day_of_week")
    promo = F.col("promo")
    weekend = dow.isin(6, 7).cast("int")
    return {
        "year": parts["year"],
        "month": parts["month"],
        "quarter": parts["quarter"],
        "week_of_year": parts["week_of_year"],
        "day_of_week": dow,
        "is_weekend": weekend,
        "is_month_start": parts["is_month_start"],
        "is_month_end": parts["is_month_end"],
        "is_holiday": holiday_flag(F.col("state_holiday")),
        "promo_weekend": (promo * weekend).cast("int"),
        "promo_day_of_week": (promo * dow).cast("int"),
        "promo_school_holiday": (promo * F.col("school_holiday")).cast("int"),
    }


def calendar_features(trading: DataFrame) -> DataFrame:
    cols = calendar_columns()
    return trading.select("store_id", "sale_date", *[c.alias(k) for k, c in cols.items()])


def competition_columns(median_distance: Column) -> dict[str, Column]:
    """Outlet-derived inputs; ``median_distance`` fills unknown competitor distances."""
    year, month = F.year("sale_date"), F.month("sale_date")
    cy = F.coalesce(F.col("competition_open_since_year"), year)
    cm = F.coalesce(F.col("competition_open_since_month"), month)
    promo2 = F.coalesce(F.col("promo2"), F.lit(0)).cast("int")
    in_cycle = F.array_contains(promo_interval_months(F.col("promo_interval")), month)
    cols = {
        "competition_distance": F.coalesce(F.col("competition_distance"), median_distance).cast("double"),
        "months_since_competition": F.greatest(F.lit(0), (year - cy) * 12 + (month - cm)).cast("int"),
        "has_competition_info": F.col("competition_open_since_year").isNotNull().cast("int"),
        "is_promo2_month": ((promo2 == 1) & F.coalesce(in_cycle, F.lit(False))).cast("int"),
        "promo2": promo2,
    }
    for t in STORE_TYPES:
        cols[f"store_type_{t}"] = F.coalesce((F.col("store_type") == t).cast("int"), F.lit(0))
    for a in ASSORTMENTS:
        cols[f"assortment_{a}"] = F.coalesce((F.col("assortment") == a).cast("int"), F.lit(0))
    return cols


def median_distance(trading_enriched: DataFrame) -> Column:
    """Row-weighted median of known competitor distances over the feature rows, as a scalar
    subquery. The exact median keeps one count per distinct distance (bounded by outlets)."""
    return trading_enriched.select(F.median("competition_distance")).scalar()


def competition_promo_features(trading_enriched: DataFrame) -> DataFrame:
    cols = competition_columns(median_distance(trading_enriched))
    return trading_enriched.select("store_id", "sale_date", *[c.alias(k) for k, c in cols.items()])


def store_features(trading_enriched: DataFrame, unknown_distance: Column | None = None) -> DataFrame:
    """sale_date, sales and the 37 model inputs for every trading store-day. Unknown competitor
    distances become ``unknown_distance``, by default the median over the given rows."""
    cols: dict[str, Column] = {}
    cols.update(calendar_columns())
    cols.update(holiday_proximity_columns())
    cols.update(lag_rolling_columns("sales", ("store_id",), STORE_LAGS, STORE_WINDOWS, "store_avg_sales_expanding"))
    cols.update(competition_columns(median_distance(trading_enriched) if unknown_distance is None else unknown_distance))
    cols["promo"] = F.col("promo").cast("int")
    cols["school_holiday"] = F.col("school_holiday").cast("int")
    exprs = [F.col("store_id")] + [cols[k].alias(k) for k in STORE_MODEL_INPUTS if k != "store_id"]
    return trading_enriched.select("sale_date", "sales", *exprs)


def calendar_day_lag(trading: DataFrame) -> DataFrame:
    """Sales exactly seven calendar days earlier beside the sales seven trading rows earlier."""
    day = F.datediff(F.col("sale_date"), F.lit("1970-01-01").cast("date"))
    by_day = Window.partitionBy("store_id").orderBy(day).rangeBetween(-7, -7)
    w = _series_window("store_id")
    lag_date = F.lag("sale_date", 7).over(w)
    out = trading.select(
        "store_id",
        "sale_date",
        F.first("sales").over(by_day).alias("sales_7_days_ago"),
        F.lag("sales", 7).over(w).alias("row_lag_7"),
        lag_date.alias("_lag_date"),
    )
    same = (
        F.col("sales_7_days_ago").isNotNull()
        & F.col("row_lag_7").isNotNull()
        & (F.col("_lag_date") == F.date_sub(F.col("sale_date"), 7))
    )
    return out.select("store_id", "sale_date", "sales_7_days_ago", "row_lag_7", same.cast("int").alias("same_day"))


def recurring_holiday_calendar(trading: DataFrame) -> DataFrame:
    holidays = trading.filter(holiday_flag(F.col("state_holiday")) == 1)
    return holidays.select(F.month("sale_date").cast("int").alias("month"), F.dayofmonth("sale_date").cast("int").alias("day")).distinct()


def promo_probability_by_weekday(trading: DataFrame) -> DataFrame:
    """Share of trading days with promotion per store and ISO weekday; default rounds half to even."""
    agg = trading.groupBy("store_id", iso_weekday(F.col("sale_date")).alias("day_of_week")).agg(
        F.avg("promo").alias("promo_share")
    )
    return agg.select("store_id", "day_of_week", "promo_share", F.bround("promo_share", 0).cast("int").alias("promo_default"))


def holdout_cutoff(clean: DataFrame, days: int = 42) -> Column:
    """Greatest delivered business day (closed days included) minus ``days``, as a scalar subquery."""
    return clean.select(F.date_sub(F.max("sale_date"), days)).scalar()


def holdout_split(trading: DataFrame, cutoff: Column) -> DataFrame:
    return trading.select(
        "store_id",
        "sale_date",
        F.when(F.col("sale_date") < cutoff, "train").otherwise("test").alias("split"),
        cutoff.alias("cutoff"),
    )


def store_history(clean: DataFrame, store_id: int) -> DataFrame:
    rows = clean.filter((F.col("store_id") == F.lit(store_id)) & (F.col("open") == 1) & (F.col("sales") > 0)).select(
        "sale_date", "sales", "promo", holiday_flag(F.col("state_holiday")).alias("is_holiday")
    )
    if rows.isEmpty():
        raise ValueError(f"store {store_id} has no trading days")
    return rows


def item_features(item_rows: DataFrame) -> DataFrame:
    """Calendar parts, row lags and rolling/expanding unit statistics per store-article pair.

    Missing days are not filled: lags count recorded rows. Null units keep their row
    position but are skipped by means and deviations.
    """
    d = F.col("sale_date")
    parts = calendar_parts(d)
    cols = lag_rolling_columns("units", ("store_id", "item_id"), ITEM_LAGS, ITEM_WINDOWS, "expanding_mean")
    return item_rows.select(
        "store_id",
        "item_id",
        "sale_date",
        F.col("units").alias("sales"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["quarter"].alias("quarter"),
        iso_weekday(d).alias("day_of_week"),
        parts["week_of_year"].alias("week_of_year"),
        parts["is_weekend"].alias("is_weekend"),
        parts["is_month_start"].alias("is_month_start"),
        parts["is_month_end"].alias("is_month_end"),
        *[cols[f"sales_lag_{n}"].alias(f"sales_lag_{n}") for n in ITEM_LAGS],
        *[c for n in ITEM_WINDOWS for c in (cols[f"rolling_mean_{n}"].alias(f"rolling_mean_{n}"), cols[f"rolling_std_{n}"].alias(f"rolling_std_{n}"))],
        cols["expanding_mean"].alias("expanding_mean"),
    )


def item_dataset_counters(item_rows: DataFrame, days: int = 90) -> DataFrame:
    cutoff = item_rows.select(F.date_sub(F.max("sale_date"), days)).scalar()
    return item_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("store_id", "item_id").alias("pairs"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("item_id").alias("items"),
        F.count_if(F.col("sale_date") <= cutoff).alias("train_rows"),
        F.count_if(F.col("sale_date") > cutoff).alias("test_rows"),
    ).select("*", cutoff.alias("cutoff"))
