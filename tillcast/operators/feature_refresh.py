"""Bringing a stored store-day feature table up to date after further deliveries.

A changed store-day touches the lags, rolling and expanding figures of all later rows of its
store, and the days to the next holiday back to the holiday before it. So per store all rows
from one day on are replaced, and no others. The stored table itself holds what the features
are made of; earlier deliveries aren't read again. One figure is shared by all stores: the
median competitor distance, which stands in for unknown ones. When it moves, the stores that
use it are replaced as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import holiday_flag
from tillcast.operators import features as FX
from tillcast.sources import tables

KEYS = ["store_id", "sale_date"]
# What the features of a trading store-day are made of, apart from the outlet's attributes.
BASE = ["sales", "day_of_week", "promo", "school_holiday", "is_holiday"]
FIRST_DAY = "0001-01-01"
TOLERANCE = 1e-9


def base_rows(clean_sales: DataFrame) -> DataFrame:
    """The base columns of trading store-days, as the feature table holds them."""
    flag = holiday_flag(F.col("state_holiday")).alias("is_holiday")
    rows = tables.trading_days(clean_sales).select(*KEYS, "sales", "day_of_week", "promo", "school_holiday", flag)
    return rows.select(*KEYS, "sales", *[F.col(c).cast("int").alias(c) for c in BASE[1:]])


def changed_days(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Store-days that ``deliveries`` add, remove or alter, with their new base columns.

    All of them were loaded after those in ``stored``, so each replaces what is stored.
    ``trades`` is false for days that no longer count as trading days."""
    latest = tables.latest_deliveries(deliveries, ["sales", "open", "state_holiday", *BASE[1:4]])
    new = latest.select(*KEYS).join(base_rows(latest).withColumn("trades", F.lit(True)), KEYS, "left")
    old = stored.select(*KEYS, F.struct(*BASE).alias("old"))
    both = new.withColumn("trades", F.coalesce("trades", F.lit(False))).join(old, KEYS, "left")
    same = F.when(F.col("trades"), F.struct(*BASE).eqNullSafe(F.col("old"))).otherwise(F.col("old").isNull())
    return both.where(~same).select(*KEYS, *BASE, "trades")


def updated_base(stored: DataFrame, changes: DataFrame) -> DataFrame:
    kept = stored.select(*KEYS, *BASE).join(changes.select(*KEYS), KEYS, "left_anti")
    return kept.unionByName(changes.where("trades").drop("trades"))


def stand_in_distance(base: DataFrame, outlets: DataFrame) -> float | None:
    """Median competitor distance over all feature rows, from the number of rows per store."""
    rows = base.groupBy("store_id").agg(F.count(F.lit(1)).alias("n")).join(outlets.select("store_id", "competition_distance"), "store_id")
    return rows.agg(F.percentile("competition_distance", F.lit(0.5), F.col("n")).alias("m")).first()["m"]


def replaced_from(stored: DataFrame, changes: DataFrame, outlets: DataFrame, distance_moved: bool) -> DataFrame:
    """Per affected store the day (``start``) from which on its rows are replaced."""
    earliest = changes.groupBy("store_id").agg(F.min("sale_date").alias("changed"))
    holidays = stored.where("is_holiday = 1").select("store_id", F.col("sale_date").alias("holiday"))
    before = earliest.join(holidays, "store_id", "left").groupBy("store_id").agg(
        F.max(F.when(F.col("holiday") < F.col("changed"), F.date_add("holiday", 1))).alias("start")
    )
    starts = before.select("store_id", F.coalesce("start", F.lit(FIRST_DAY).cast("date")).alias("start"))
    if distance_moved:
        known = outlets.where("competition_distance is not null").select("store_id")
        unknown = stored.select("store_id").distinct().join(known, "store_id", "left_anti")
        starts = starts.unionByName(unknown.withColumn("start", F.lit(FIRST_DAY).cast("date")))
    return starts.groupBy("store_id").agg(F.min("start").alias("start"))


def features_from(base: DataFrame, starts: DataFrame, outlets: DataFrame, distance: float | None) -> DataFrame:
    """Feature rows of the stores in ``starts`` from their start day on."""
    # Features read only whether a day was a holiday, so any holiday code will do.
    rows = base.join(starts, "store_id").withColumn("state_holiday", F.when(F.col("is_holiday") == 1, "a").otherwise("0"))
    enriched = tables.enrich(rows.drop("is_holiday"), outlets)
    found = FX.store_features(enriched, F.lit(distance).cast("double"))
    return without_replaced(found, starts, replaced=True)


def without_replaced(rows: DataFrame, starts: DataFrame, replaced: bool = False) -> DataFrame:
    """``rows`` before their store's start day; with ``replaced`` those from it on."""
    joined = rows.join(starts, "store_id", "inner" if replaced else "left")
    keep = F.col("sale_date") >= F.col("start") if replaced else F.col("start").isNull() | (F.col("sale_date") < F.col("start"))
    return joined.where(keep).select(*rows.columns)


def _differs(name: str, kind: str) -> Column:
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    if kind != "double":
        return ~old.eqNullSafe(new)
    close = F.abs(old - new) <= TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    return ~F.coalesce(close, old.isNull() & new.isNull())


def changed_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Feature rows that were added, removed or changed, with their new figures."""
    columns = [c for c in new.columns if c not in KEYS]
    pairs = old.select(*KEYS, F.struct(*columns).alias("old")).join(new.select(*KEYS, F.struct(*columns).alias("new")), KEYS, "full")
    differs = F.array_contains(F.array(*[_differs(c, t) for c, t in new.dtypes if c in columns]), True)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
    return pairs.withColumn("change", change).where("change is not null").select(
        *KEYS, "change", "new.sales", "new.sales_lag_7", "new.rolling_mean_30", "new.store_avg_sales_expanding"
    )
