"""Daily sales read as a stream: a continuously upserted store-day table and the network
demand per day kept current as deliveries (and late corrections) arrive.

Upsert rule: per (store_id, sale_date) the row with the greatest ``loaded_at`` wins, so
applying a delivery twice, or in another batch cut, gives the same table. The upserted table
merges small batches into larger parts as it grows (see ``commits``). The network demand keeps
each micro-batch in its own partition and takes the latest row per key over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import tables
from tillcast.sources.commits import CommitLog
from tillcast.sources.store_days import merge_deliveries
from tillcast.streaming import sinks
from tillcast.streaming.sinks import read_batches, run_available, write_batch_partition


def sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """daily_sales as a file stream with the explicit schema."""
    return (
        spark.readStream.schema(tables.DAILY_SALES_SCHEMA)
        .option("maxBytesPerTrigger", sinks.BATCH_SIZE)
        .parquet(tables.stream_source(data_dir, "daily_sales"))
    )


def upsert_stream(stream: DataFrame, log: CommitLog, checkpoint: str) -> None:
    """Run the stream until the available input is consumed, merging each micro-batch into the
    stored table. Its commit records the batch, so one that is run again changes nothing."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = log.latest()
        if before.progress.get("batch", -1) < batch_id:
            merge_deliveries(log, before, batch, batch.count(), {"batch": batch_id})

    run_available(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def store_day_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The upserted store-day table: latest row per key over all committed batches."""
    stored = read_batches(spark, table_path).drop("batch_id")
    return tables.latest_deliveries(stored).select(*tables.SALES_COLUMNS)


def network_demand_stream(stream: DataFrame, table_path: str, demand_path: str, checkpoint: str) -> None:
    """Keep daily network demand current: after upserting a batch, recompute the totals of the
    days that batch touched from the store-day table and store them under the batch id; the
    newest batch's figure for a day wins."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        month = F.date_format("sale_date", "yyyy-MM").alias("sale_month")
        write_batch_partition(tables.latest_deliveries(batch).select("*", month), table_path, batch_id, "sale_month")
        touched = batch.select("sale_date", month).distinct()
        # The semi-join on the partition column prunes the stored deltas to the touched months.
        months = touched.select("sale_month").distinct()
        current = read_batches(spark, table_path).where(F.col("batch_id") <= batch_id).join(F.broadcast(months), "sale_month", "left_semi")
        current = current.join(F.broadcast(touched.select("sale_date")), "sale_date", "left_semi").drop("batch_id", "sale_month")
        latest = tables.latest_deliveries(current)
        totals = latest.groupBy("sale_date").agg(
            F.sum(F.when(F.col("open") == 1, F.col("sales"))).alias("total_sales"),
            F.count_if(F.col("open") == 1).alias("open_stores"),
        )
        write_batch_partition(totals, demand_path, batch_id)

    run_available(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def network_demand(spark: SparkSession, demand_path: str) -> DataFrame:
    stored = read_batches(spark, demand_path)
    latest = stored.groupBy("sale_date").agg(F.max_by(F.struct("total_sales", "open_stores"), "batch_id").alias("r"))
    return latest.select("sale_date", F.col("r.total_sales").alias("total_sales"), F.col("r.open_stores").alias("open_stores")).where(
        F.col("open_stores") > 0
    )
