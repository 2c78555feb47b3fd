"""Model-dependent jobs on the smallest tables with small models: laws of the forecasts,
attributions, comparison and procurement tables."""

import pytest
from pyspark.sql import functions as F

from tillcast import session
from tillcast.plans import  items, models, reports


@pytest.fixture(scope="module")
def fitted(spark, tiny):
    models.configure_model(spark, tiny, "random_forest", numTrees=5, maxDepth=5)
    models.configure_model(spark, tiny, "boosted_trees", maxIter=8, maxDepth=4)
    items.configure_item_model(spark, tiny, maxIter=5, maxDepth=3)
    return models.model_comparison_and_selection(spark, tiny).collect()


def test_comparison_marks_one_best_global_model(fitted):
    best = [r for r in fitted if r.is_best]
    assert len(best) == 1 and best[0].scope == "global"
    globals_ = [r for r in fitted if r.scope == "global"]
    assert best[0].mape == min(r.mape for r in globals_)


def test_item_forecast_is_clipped(spark, tiny, fitted):
    fc = items.recursive_item_forecast(spark, tiny, 14)
    pairs = items.stored_item_features(spark, tiny).select("store_id", "item_id").distinct().count()
    assert fc.count() == 14 * pairs
    assert fc.where(F.col("predicted_units") < 0).count() == 0


def test_unknown_store_history_is_an_error(spark, tiny):
    with pytest.raises(ValueError, match="store -7"):
        reports.store_sales_history(spark, tiny, store=-7)


def test_a_broken_off_save_is_passed_over(spark, tmp_path):
    path = str(tmp_path / "model")
    assert session.model_folder(spark, path) == path
    spark.range(1).write.parquet(f"{path}/metadata")  # the data, written last, is missing
    assert session.model_folder(spark, path) == f"{path}-1"
    spark.range(1).write.parquet(f"{path}-1/data")
    assert session.model_folder(spark, path) == f"{path}-1"
