"""The text operators applied to the tables of a data folder, one function per job.

Each takes the session and the folder and returns the result for every row of the table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.chat_format import format_conversations, masked_texts, read_turns
from tillcast.llm.columns import stored
from tillcast.llm.decontamination import find_benchmark_passages
from tillcast.llm.lexical_search import rank_documents
from tillcast.llm.near_duplicates import NearDuplicateSettings, find_near_duplicates
from tillcast.llm.personal_data import find_personal_data
from tillcast.llm.quality_classifier import OrdinalModel, rate_quality, train_quality_classifier
from tillcast.llm.quality_rules import apply_quality_rules
from tillcast.llm.secret_scan import find_secrets, label_samples, train_character_model
from tillcast.llm.source_mixing import plan_mix
from tillcast.llm.sequence_packing import pack_documents
from tillcast.llm.spans import count_kind, listed
from tillcast.llm.token_files import read_token_digests, write_token_files
from tillcast.llm.web_archives import read_web_archives, write_web_archives

# The id that ends each document in token files.
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The definition of a tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules per document."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as coded token files and list what the files hold."""
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    path = write_token_files(documents, read_tokenizer(tokenizer_dir), END_ID, by_word=True)
    return read_token_digests(documents.sparkSession, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources by target weight takes."""
    return plan_mix(read_table(spark, data_dir, "documents"))


def fit_quality(documents: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Grades from labels: 0 toxic, 1 low quality, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return train_quality_classifier(documents, labels.select("doc_id", grade.alias("grade")))


def classified_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, probability of the best grade and verdict per document."""
    documents = read_table(spark, data_dir, "documents")
    return rate_quality(documents, fit_quality(documents, read_table(spark, data_dir, "labels")))


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Rows of whole messages (conv_id, turn, role, text) as an event log.

    Each row has a message id of its own, so repeated rows stay messages of their own."""
    message_id = F.monotonically_increasing_id().cast("string").alias("message_id")
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("event"), message_id, "role", "text")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Write conversations in the chat format and list what the output holds: turns, the text to
    learn from, their digests and the length of the formatted text."""
    output = stored(format_conversations(conversation_events(conversations)), "chats")
    turns, learned = read_turns(F.col("formatted")), F.array_join(masked_texts(F.col("formatted"), F.col("loss_spans")), "")
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = output.select("conv_id", turns.alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and its place."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def _summary(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind and a digest of the base spans, and the list of all spans."""
    counts = [count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random strings per document."""
    documents = read_table(spark, data_dir, "documents")
    model = train_character_model(label_samples(documents))
    return _summary(find_secrets(documents, model), ("assign", "access", "hex"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    packages = write_web_archives(read_table(spark, data_dir, "pages"))
    return read_web_archives(spark, packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards, phone and account numbers per document."""
    return _summary(find_personal_data(read_table(spark, data_dir, "documents")), ("email", "ip", "card", "phone"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % or more of their four-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), settings=NearDuplicateSettings(shingle_words=4))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences and list where each piece of a document went."""
    sequences = pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer(tokenizer_dir), end_id=0, by_word=True)
    checksum = lambda p: F.crc32(F.substring("tokens", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int")))
    pieces = F.transform("pieces", lambda p: p.withField("ids_crc32", checksum(p)))
    found = sequences.select("sequence_id", F.explode(pieces).alias("p"))
    return found.select(F.col("p.id").alias("doc_id"), "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark text best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
