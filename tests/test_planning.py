"""Backtest, gaps in deliveries, stored reports and selection lists."""

import os

import pytest
from pyspark.sql import functions as F

from tillcast import session
from tillcast.plans import  items, models, planning
from tillcast.sources import tables


@pytest.fixture(scope="module")
def quick(spark, tiny):
    models.configure_model(spark, tiny, "random_forest", numTrees=5, maxDepth=5)
    models.configure_model(spark, tiny, "boosted_trees", maxIter=8, maxDepth=4)
    return tiny


def _later_days_changed(spark, source, target) -> str:
    """A copy of the tables with made-up sales, promotions and holidays from the cutoff on."""
    raw = tables.read_daily_sales(spark, source)
    held_out = F.col("sale_date") >= F.date_sub(raw.select(F.max("sale_date")).scalar(), 42)
    changes = {"sales": F.col("sales") * 3 + 1, "promo": 1 - F.col("promo"), "state_holiday": F.lit("b"), "school_holiday": F.lit(1)}
    columns = [F.when(held_out, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in raw.columns]
    raw.select(columns).coalesce(1).write.parquet(f"{target}/daily_sales.parquet")
    tables.read_outlets(spark, source).coalesce(1).write.parquet(f"{target}/outlets.parquet")
    return str(target)


def test_landing_page_reads_stored_reports(spark, quick, tmp_path):
    first = planning.landing_page_figures(spark, quick).collect()
    assert len(first) == 1 and first[0].selected_model in models.GLOBAL_MODELS
    assert planning.landing_page_figures(spark, quick).collect() == first
    report = session.report_path(spark, quick, "business_impact").removeprefix("file:")
    for name in os.listdir(report):
        if name.endswith(".json"):
            os.unlink(os.path.join(report, f".{name}.crc"))
            with open(os.path.join(report, name), "w") as file:
                file.write('{"naive_mape": 3')  # made-up damage: a file cut short
    with pytest.raises(Exception):
        planning.landing_page_figures(spark, quick).collect()


def test_best_model_of_a_store_does_not_depend_on_the_others(spark, quick):
    best = {r.store_id: r for r in models.best_model_per_store(spark, quick).collect()}
    held_out = models.split_rows(spark, quick)[1].groupBy("store_id").count()
    assert {k: r.rows for k, r in best.items()} == {r.store_id: r["count"] for r in held_out.collect()}
    for r in best.values():
        scores = {k[5:]: v for k, v in r.asDict().items() if k.startswith("mape_") and v is not None}
        assert r.best_model == min(scores, key=lambda k: (scores[k], k))
    store = max(best)
    alone = models.best_model_per_store(spark, quick, store).collect()
    assert len(alone) == 1 and alone[0][:6] == pytest.approx(best[store][:6]) and alone[0].best_model == best[store].best_model


def test_seasonal_baseline_scores_agree_with_the_comparison(spark, quick):
    scores = {r.store_id: r for r in models.seasonal_ar_holdout_scores(spark, quick).collect()}
    assert all(r.mae <= r.rmse + 1e-9 for r in scores.values())
    compared = models.model_comparison_and_selection(spark, quick).where("model = 'seasonal_ar' and scope = 'store'").first()
    own = scores[models.benchmark_store(spark, quick)]
    assert (own.rows, own.mae, own.rmse, own.mape) == pytest.approx((compared.rows, compared.mae, compared.rmse, compared.mape))


def test_item_bands_and_planning_sheet(spark, tmp_path, tiny):
    # Two pairs of the table, and a made-up one that never had its units recorded.
    rows = tables.read_item_units(spark, tiny)
    pairs = rows.select("store_id", "item_id").distinct().orderBy("store_id", "item_id").limit(2)
    some = rows.join(pairs, ["store_id", "item_id"], "left_semi").select(rows.columns)
    silent = some.where(F.col("sale_date") > "2000-01-01").withColumns({"store_id": F.lit(-5).cast("long"), "units": F.lit(None).cast(rows.schema["units"].dataType)})
    some.union(silent.select(rows.columns)).union(some).coalesce(1).write.parquet(f"{tmp_path}/item_daily_units.parquet")
    folder = str(tmp_path)
    items.configure_item_model(spark, folder, maxIter=8, maxDepth=4)
    keys = {tuple(r) for r in some.union(silent).select("store_id", "item_id").distinct().collect()}
    bands = items.item_forecast_bands(spark, folder).collect()
    assert len(bands) == 14 * len(keys) and {(r.store_id, r.item_id) for r in bands} == keys
    assert all(r.lower >= 0 and r.upper - r.predicted_units == pytest.approx(bands[0].upper - bands[0].predicted_units) for r in bands)
    sheet = items.item_planning_sheet(spark, folder).collect()
    assert len(sheet) == len(keys) and {(r.store_id, r.item_id) for r in sheet} == keys
    for r in sheet:
        assert r.forecasted_units == pytest.approx(sum(b.predicted_units for b in bands if (b.store_id, b.item_id) == (r.store_id, r.item_id)))
        if r.store_id == -5:
            assert (r.mean_units, r.safety_stock, r.reorder_point, r.is_seasonal, r.peak_month) == (None, 0.0, None, False, None)
