"""A training corpus from raw documents: filter, remove duplicates and leaks, mix, encode.

Every stage takes (spark, documents, data folder) and returns a table that is written as Parquet
and read back as the input of the next one. All but the last keep the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import jobs
from tillcast.llm.columns import stored
from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.quality_classifier import drop_low_quality
from tillcast.llm.source_mixing import mix_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier does not give the best grade."""
    model = jobs.fit_quality(docs, jobs.read_table(spark, data_dir, "labels"))
    return drop_low_quality(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, jobs.read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    return mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as coded token files and list what they hold."""
    return jobs.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the result of the last one."""
    docs = jobs.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
