"""Laws of the jobs on small rows built here (including odd rows) and on the odd tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators import features as FX
from tillcast.operators import stats as S
from tillcast.operators.features import ITEM_MODEL_INPUTS
from tillcast.operators.trees import FlatForest, shared
from tillcast.plans import features as PF
from tillcast.plans import stats as PS
from tillcast.sources import tables
from tillcast.sources.store_days import latest_rows

SALES_DDL = "store_id bigint, sale_date date, sales bigint, promo int, state_holiday string, school_holiday int, day_of_week int, open int"


def _rows(spark, values):
    return spark.createDataFrame(values, SALES_DDL)


def _store_series(store, n, start=dt.date(2024, 1, 1), holiday_every=None, holiday_code="a"):
    out = []
    for i in range(n):
        d = start + dt.timedelta(days=i)
        code = holiday_code if holiday_every and i % holiday_every == 0 else "0"
        out.append((store, d, 100 + 7 * i + (i % 3), i % 2, code, 0, d.isoweekday(), 1))
    return out


def test_lag_features_do_not_read_the_future(spark):
    base = _store_series(1, 60)
    changed = list(base)
    changed[40] = changed[40][:2] + (999_999,) + changed[40][3:]
    a = FX.store_lag_rolling(_rows(spark, base)).where(F.col("sale_date") <= dt.date(2024, 2, 10)).orderBy("sale_date").collect()
    b = FX.store_lag_rolling(_rows(spark, changed)).where(F.col("sale_date") <= dt.date(2024, 2, 10)).orderBy("sale_date").collect()
    features_only = [[(k, v) for k, v in r.asDict().items() if k != "sales"] for r in a]
    assert features_only == [[(k, v) for k, v in r.asDict().items() if k != "sales"] for r in b]
    first = a[0]
    assert first["rolling_mean_7"] is None and first["store_avg_sales_expanding"] is None and first["sales_lag_7"] is None


def test_lags_ignore_input_order(spark):
    rows = _store_series(1, 45) + _store_series(2, 45)
    a = FX.store_lag_rolling(_rows(spark, rows)).orderBy("store_id", "sale_date").collect()
    b = FX.store_lag_rolling(_rows(spark, list(reversed(rows))).repartition(5)).orderBy("store_id", "sale_date").collect()
    assert a == b


def test_days_to_holiday_read_each_series_once(spark):
    rows = _store_series(1, 40, holiday_every=9) + _store_series(2, 25, holiday_every=11)
    found = FX.holiday_proximity(_rows(spark, rows))
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
    holidays = {(r[0], r[1]) for r in rows if r[4] != "0"}
    for r in found.collect():
        ahead = [(day - r.sale_date).days for store, day in holidays if store == r.store_id and day >= r.sale_date]
        assert r.days_to_holiday == min(ahead, default=9999)


def test_store_without_holiday_gets_9999_and_null_code_counts(spark):
    rows = _store_series(1, 10) + _store_series(2, 10, holiday_every=4)
    # An unreported holiday code (null) on store 3's only holiday day.
    rows += [(3, dt.date(2024, 1, 1), 50, 0, None, 0, 1, 1), (3, dt.date(2024, 1, 3), 60, 0, "0", 0, 3, 1)]
    out = {(r.store_id, r.sale_date): r for r in FX.holiday_proximity(_rows(spark, rows)).collect()}
    assert all(out[(1, d)].days_to_holiday == 9999 and out[(1, d)].days_since_holiday == 9999 for s, d in out if s == 1)
    assert out[(2, dt.date(2024, 1, 1))].days_to_holiday == 0
    assert out[(2, dt.date(2024, 1, 5))].days_since_holiday == 4  # on a holiday it looks to the previous one
    assert out[(2, dt.date(2024, 1, 2))].days_to_holiday == 3
    assert out[(3, dt.date(2024, 1, 3))].days_since_holiday == 2


def test_latest_delivery_wins_whatever_the_order(spark):
    ts = dt.datetime(2024, 1, 2, 1, 0)
    raw = [
        (1, dt.date(2024, 1, 1), 1, 100, 10, 1, 0, "0", 0, ts),
        (1, dt.date(2024, 1, 1), 1, 100, 10, 1, 0, "0", 0, ts),  # exact repeat
        (1, dt.date(2024, 1, 1), 1, 130, 12, 1, 0, "0", 0, ts + dt.timedelta(days=20)),  # late correction
        (2, dt.date(2024, 1, 1), 1, 0, None, None, 0, None, 0, ts),
    ]
    df = spark.createDataFrame(raw, tables.DAILY_SALES_SCHEMA)
    a = tables.latest_deliveries(df).orderBy("store_id").collect()
    b = tables.latest_deliveries(df.orderBy(F.rand(3))).orderBy("store_id").collect()
    assert a == b and a[0]["sales"] == 130 and a[1]["open"] is None


def test_kruskal_all_equal_and_single_month_are_null(spark):
    rows = [(1, 1, dt.date(2024, m, d), 5) for m in (1, 2, 3) for d in (1, 2)]
    rows += [(2, 1, dt.date(2024, 1, d), d) for d in range(1, 6)]
    rows += [(3, 1, dt.date(2024, m, d), m * 10 + d) for m in (1, 2) for d in (1, 2, 3)]
    df = spark.createDataFrame(rows, "store_id bigint, item_id bigint, sale_date date, units bigint")
    out = {r.store_id: r for r in S.kruskal_by_month(df, ["store_id", "item_id"]).collect()}
    assert out[1].kruskal_stat is None and out[1].is_seasonal is False
    assert out[2].kruskal_stat is None and out[2].p_value is None
    # Two fully separated months of three values: H = 3.857..., p = 0.0495.
    assert out[3].kruskal_stat == pytest.approx(27 / 7, rel=1e-9)
    assert out[3].p_value == pytest.approx(0.049535, abs=1e-5)
    assert out[3].peak_month == 2 and out[3].trough_month == 1


def test_holdout_split_is_disjoint_and_complete(spark, odd):
    split = PF.holdout_split(spark, odd)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    total = tables.trading_days(tables.clean_sales_for(spark, odd)).count()
    assert counts["train"] + counts["test"] == total
    assert split.where("split = 'test'").select(F.countDistinct("sale_date")).first()[0] <= 43


@pytest.mark.parametrize("values", [list(range(1, 1001)), [5.0] * 50 + [1.0, 9.0], [3.5], [float(i % 7) * 0.5 - 1 for i in range(2500)]])
def test_exact_quantiles_match_the_exact_aggregate(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    want = df.agg(F.percentile("x", F.array(*[F.lit(p) for p in probs]))).first()[0]
    for limit in (20, 10_000):  # with narrowing, and all values at once
        assert S.exact_quantiles(df, "x", probs, limit=limit) == pytest.approx(want, abs=1e-12)


def _rank_error_ok(values_by_group, approx_rows, probs, names, tolerance):
    for row in approx_rows:
        vals = sorted(values_by_group[row[0]])
        n = len(vals)
        assert row["n"] == n
        for p, name in zip(probs, names):
            v = row[name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            # Some rank held by the returned value lies within the tolerance of the exact rank.
            assert lo - tolerance * n <= target <= hi + tolerance * n, (row[0], name, v, lo, hi, target)


def test_approx_quantiles_respect_their_rank_error(spark, odd):
    from tillcast.plans import stats as PS

    rows = PS.approx_units_quantiles_by_item(spark, odd).collect()
    units = tables.clean_item_units(tables.read_item_units(spark, odd)).where("units is not null").select("item_id", "units").collect()
    groups = {}
    for r in units:
        groups.setdefault(r.item_id, []).append(r.units)
    _rank_error_ok(groups, rows, [0.5, 0.9, 0.99], ["p50", "p90", "p99"], 0.005)
    rows = PS.approx_sales_quartiles_by_store_type(spark, odd).collect()
    sales = tables.enrich(tables.open_days(tables.clean_sales_for(spark, odd)), tables.read_outlets(spark, odd), "inner").select("store_type", "sales").collect()
    groups = {}
    for r in sales:
        groups.setdefault(r.store_type, []).append(r.sales)
    _rank_error_ok(groups, rows, [0.25, 0.5, 0.75], ["q1", "median", "q3"], 0.01)


def _steps(df, *names):
    """How often each operator occurs in the plan of ``df``."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [sum(line.lstrip(" :+-*()0123456789").startswith(name) for line in lines) for name in names]


@pytest.mark.parametrize("cluster_by", [("store_id", "item_id"), ("store_id", "sale_date")])
def test_item_rows_count_once_with_null_keys_and_units(spark, cluster_by):
    day = dt.date(2024, 1, 1)
    rows = [(day, 1, 1, 5), (day, 1, 1, 5), (day, 1, 1, None), (day, 1, 2, None), (day, 1, 2, None)]
    rows += [(None, 1, 1, 3), (None, 1, 1, 3), (day, None, 1, 2), (day, 1, None, 4), (day, 1, None, 4)]
    units = spark.createDataFrame(rows, "sale_date date, store_id bigint, item_id bigint, units bigint")
    found = tables.clean_item_units(units, cluster_by).select("sale_date", "store_id", "item_id", "units").collect()
    expected = {(day, 1, 1, 5), (day, 1, 2, None), (None, 1, 1, 3), (day, None, 1, 2), (day, 1, None, 4)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_item_features_sort_rows_once_and_hash_none(spark, odd):
    assert _steps(PF.item_feature_frame(spark, odd), "Exchange", "Sort ", "HashAggregate") == [1, 1, 0]


def test_seasonality_shuffles_rows_once(spark, odd):
    assert _steps(PS.item_seasonality_test(spark, odd), "Exchange", "SortMergeJoin") == [1, 0]


def test_promo_lift_joins_item_rows_where_they_lie(spark, odd):
    plan = PS.item_promo_lift(spark, odd)._jdf.queryExecution().executedPlan().toString()
    # Only the ends of a pair are grouped by article and store; units are shuffled by store and day alone.
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(store_id" in line and "item_id" in line]
    assert len(exchanges) == 1


def test_merged_deliveries_are_sorted_after_the_shuffle(spark, odd):
    plan = latest_rows(tables.read_daily_sales(spark, odd))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan.split("Exchange hashpartitioning")[0] and "SortAggregate" not in plan.split("Exchange hashpartitioning")[1]
