"""The stored store-day table: the latest delivered row per store and day, kept by commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import tables
from tillcast.sources.commits import Commit, CommitLog, Part, split_parts


def read_store_days(spark: SparkSession, commit: Commit) -> DataFrame:
    """The store-day table of ``commit``: over all parts, the latest row per store and day."""
    if not commit.parts:
        return spark.createDataFrame([], tables.DAILY_SALES_SCHEMA)
    stored = spark.read.schema(tables.DAILY_SALES_SCHEMA).parquet(*[part.folder for part in commit.parts])
    # The rows of one part are distinct already.
    return stored if len(commit.parts) == 1 else tables.latest_deliveries(stored).select(*tables.SALES_COLUMNS)


def latest_rows(deliveries: DataFrame) -> DataFrame:
    """The latest whole row per store and day. Few rows repeat, so they are shuffled first and sorted
    only once, in the partitions where they end up."""
    return tables.latest_deliveries(deliveries.repartition("store_id", "sale_date")).select(*tables.SALES_COLUMNS)


def merge_deliveries(log: CommitLog, before: Commit, deliveries: DataFrame, rows: int, progress: dict) -> Commit:
    """Write the latest row per store-day of ``deliveries`` (about ``rows`` of them) as a part and commit it."""
    kept, taken_in = split_parts(before.parts, rows)
    if taken_in:
        deliveries = deliveries.select(*tables.SALES_COLUMNS).unionByName(read_store_days(log.spark, Commit(parts=taken_in)))
    folder = log.new_folder()
    latest_rows(deliveries).write.parquet(folder)
    return log.commit(before, [*kept, Part(folder, rows + sum(part.rows for part in taken_in))], progress)
