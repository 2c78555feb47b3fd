"""Weather feed read as a stream: the latest reading per station, and fifteen-minute windows
of readings that drop readings arriving after a one-hour watermark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import floor_minutes, utc_day
from tillcast.sources import tables
from tillcast.sources import weather as W
from tillcast.streaming import sinks
from tillcast.streaming.sinks import read_batches, run_available, write_batch_partition

LATEST_COLUMNS = ["station", "observed_at", "temperature", "precipitation", "wind_speed", "condition", "message_id"]


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        spark.readStream.schema(tables.WEATHER_FEED_SCHEMA)
        .option("maxBytesPerTrigger", sinks.BATCH_SIZE)
        .parquet(tables.stream_source(data_dir, "weather_feed"))
    )


def latest_per_station(readings: DataFrame) -> DataFrame:
    """Reading with the greatest observed_at per station (ties by greater message_id)."""
    pick = F.max_by(F.struct(*[F.col(c) for c in LATEST_COLUMNS if c != "station"]), F.struct("observed_at", "message_id"))
    return readings.groupBy("station").agg(pick.alias("r")).select("station", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS if c != "station"])


def latest_stream(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Streaming aggregation in complete mode (state: one row per station); each batch writes
    the full current table under its batch id, and readers take the newest batch. Repeats of a
    message do not change the greatest reading, so they need no removal and files may come in
    any order."""
    readings = W.readings(W.parse_messages(stream))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, table_path, batch_id)

    run_available(latest_per_station(readings).writeStream.outputMode("complete").foreachBatch(apply).option("checkpointLocation", checkpoint))


def latest_table(spark: SparkSession, table_path: str) -> DataFrame:
    stored = read_batches(spark, table_path)
    newest = stored.select(F.max("batch_id")).scalar()
    return stored.where(F.col("batch_id") == newest).select(*LATEST_COLUMNS)


def kept_readings(readings: DataFrame, delay_minutes: int = 60, bucket_minutes: int = 5, seen_before: dt.datetime | None = None) -> DataFrame:
    """Drop readings observed more than ``delay_minutes`` before the greatest observed_at of
    the readings received before them (received_at order, ties by message_id).
    ``seen_before`` is the greatest observed_at received before all of ``readings``.

    The running maximum is exact and distributed: readings are cut into buckets of receipt
    time; a bucket's running maximum is a window inside the bucket, combined with the prefix
    maximum of all earlier buckets (a table with one row per bucket).
    """
    step = bucket_minutes * 60 * 1_000_000
    b = readings.withColumn("bucket", F.floor(F.unix_micros("received_at") / step))
    per_bucket = b.groupBy("bucket").agg(F.max("observed_at").alias("bucket_max"))
    prefix = per_bucket.select(
        "bucket", F.max("bucket_max").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("before")
    )
    w = Window.partitionBy("bucket").orderBy("received_at", "message_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = b.join(prefix, "bucket").withColumn("inside", F.max("observed_at").over(w))
    seen = F.greatest(F.col("before"), F.col("inside"), F.lit(seen_before).cast("timestamp"))
    late = seen.isNotNull() & (F.col("observed_at") < seen - F.expr(f"interval {delay_minutes} minutes"))
    return ranked.where(~late).drop("bucket", "before", "inside")


def window_parts(kept: DataFrame, minutes: int = 15) -> DataFrame:
    """What the readings received on a day add to each window of a station."""
    return kept.groupBy("day", "station", floor_minutes(F.col("observed_at"), minutes).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("temperature").alias("temperatures"),
        F.count("temperature").alias("measured"),
        F.max("precipitation").alias("max_precipitation"),
    )


DAYS_SCHEMA = "day date, latest timestamp, batch_id int"
PARTS_SCHEMA = "station string, window_start timestamp, readings long, temperatures double, measured long, max_precipitation double, batch_id int, day date"


def _newest_days(spark: SparkSession, table_path: str, before_batch: int | None = None) -> DataFrame:
    """Per day of receipt the batch that worked it out last, and its greatest observed_at."""
    days = read_batches(spark, f"{table_path}/days", DAYS_SCHEMA)
    if before_batch is not None:
        days = days.where(F.col("batch_id") < before_batch)
    return days.groupBy("day").agg(F.max("batch_id").alias("batch_id"), F.max_by("latest", "batch_id").alias("latest"))


def windows_stream(stream: DataFrame, table_path: str, checkpoint: str, delay_minutes: int = 60) -> None:
    """Keep the windows of each day of receipt current.

    Whether a reading is late depends on all readings received before it, which may come in a
    later file. So a batch works out the windows again from the earliest day it touches; of earlier
    days it reads only the greatest observed_at."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        found = W.readings(W.parse_messages(W.distinct_messages(batch))).withColumn("day", utc_day(F.col("received_at")))
        write_batch_partition(found, f"{table_path}/readings", batch_id, "day")
        schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in found.schema)}, batch_id int"
        stored = read_batches(spark, f"{table_path}/readings", schema).where(F.col("batch_id") <= batch_id)
        first = stored.where(F.col("batch_id") == batch_id).agg(F.min("day")).first()[0]
        touched = W.distinct_messages(stored.where(F.col("day") >= F.lit(first).cast("date"))).drop("batch_id")
        earlier = None
        if batch_id > 0:
            earlier = _newest_days(spark, table_path, batch_id).where(F.col("day") < F.lit(first).cast("date")).agg(F.max("latest")).first()[0]
        parts = window_parts(kept_readings(touched, delay_minutes, seen_before=earlier))
        write_batch_partition(parts, f"{table_path}/parts", batch_id, "day")
        write_batch_partition(touched.groupBy("day").agg(F.max("observed_at").alias("latest")), f"{table_path}/days", batch_id)

    run_available(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def windows_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Number, mean temperature and greatest precipitation of the readings per station and window."""
    newest = _newest_days(spark, table_path).select("day", "batch_id")  # one row per day
    parts = read_batches(spark, f"{table_path}/parts", PARTS_SCHEMA).join(F.broadcast(newest), ["day", "batch_id"])
    return parts.groupBy("station", "window_start").agg(
        F.sum("readings").alias("readings"),
        F.try_divide(F.sum("temperatures"), F.sum("measured")).alias("avg_temperature"),
        F.max("max_precipitation").alias("max_precipitation"),
    )
