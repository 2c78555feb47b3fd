"""Idempotent micro-batch sinks.

A ``foreachBatch`` function may run again for the same batch id after a failure. Every batch
therefore writes its output into its own ``batch_id=N`` partition with dynamic partition
overwrite: a rerun replaces exactly what the first attempt wrote, and the checkpoint
guarantees that each batch id covers the same input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Waiting files are taken in batches of about this size. A batch may read again what earlier ones
# stored, so a backlog of many files must not become as many batches.
BATCH_SIZE = 1 << 30  # bytes

def write_batch_partition(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write ``df`` as the partition(s) of ``batch_id`` (optionally split further by
    ``partition_by`` columns); a rerun of the batch replaces exactly these partitions."""
    out = df.withColumn("batch_id", F.lit(int(batch_id)))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def run_available(stream_writer) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
