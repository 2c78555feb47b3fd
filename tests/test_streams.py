"""Streams over deliveries split into several files: results equal the batch answer, and a
stream stopped after some files and restarted on the same checkpoint neither loses nor
double counts rows."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tillcast.operators import reports as R
from tillcast.sources import tables
from tillcast.streaming import sales as SS
from tillcast.streaming import weather as SW


def _split_by_load_order(spark, odd, folder, parts=4):
    """Write the delivered rows as ``parts`` files in loaded_at order (the real rows, cut up)."""
    raw = tables.read_daily_sales(spark, odd)
    ranked = raw.withColumn("part", F.ntile(parts).over(Window.orderBy("loaded_at", "store_id", "sale_date")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _stage(src, inbox, name):
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(inbox, f"{name}-{f}"))


def test_stream_upsert_and_demand_survive_a_restart(spark, odd, tmp_path):
    parts = _split_by_load_order(spark, odd, str(tmp_path / "parts"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def stream():
        return spark.readStream.schema(tables.DAILY_SALES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(inbox))

    table, demand, ckpt = str(tmp_path / "table"), str(tmp_path / "demand"), str(tmp_path / "ckpt")
    for i, p in enumerate(parts[:2]):
        _stage(p, str(inbox), f"p{i}")
    SS.network_demand_stream(stream(), table, demand, ckpt)
    for i, p in enumerate(parts[2:], start=2):
        _stage(p, str(inbox), f"p{i}")
    SS.network_demand_stream(stream(), table, demand, ckpt)
    expected = R.network_daily_demand(tables.open_days(tables.latest_deliveries(tables.read_daily_sales(spark, odd))))
    got = SS.network_demand(spark, demand)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    store_days = SS.store_day_table(spark, table)
    full = tables.latest_deliveries(tables.read_daily_sales(spark, odd)).select(*tables.SALES_COLUMNS)
    assert store_days.exceptAll(full).count() == 0 and full.exceptAll(store_days).count() == 0
    assert spark.read.parquet(table).select("batch_id").distinct().count() == 4


def test_weather_windows_across_batches_match_one_batch(spark, odd, tmp_path):
    raw = tables.read_weather_feed(spark, odd)
    w = Window.orderBy("received_at", "message_id")
    ranked = raw.withColumn("part", F.ntile(3).over(w))
    inbox = tmp_path / "inbox"
    for p in range(1, 4):
        ranked.where(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(str(inbox))
    stream = spark.readStream.schema(tables.WEATHER_FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(inbox))
    SW.windows_stream(stream, str(tmp_path / "windows"), str(tmp_path / "ckpt"))
    many = SW.windows_table(spark, str(tmp_path / "windows"))
    one_src = spark.readStream.schema(tables.WEATHER_FEED_SCHEMA).parquet(str(inbox))
    SW.windows_stream(one_src, str(tmp_path / "windows1"), str(tmp_path / "ckpt1"))
    one = SW.windows_table(spark, str(tmp_path / "windows1"))
    cols = ["station", "window_start", "readings", F.round("avg_temperature", 9).alias("t"), "max_precipitation"]
    assert _rows(many.select(cols)) == _rows(one.select(cols))
