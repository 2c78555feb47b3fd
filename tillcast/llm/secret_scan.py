"""Secrets in texts: known credential forms, and strings that look random to a character model.

Two first-order Markov models over characters, one of random strings and one of ordinary
identifiers, are counted from labelled samples. A long run of identifier characters is a secret
when its mean log-likelihood ratio favours the random model. Counting and scoring are Spark
expressions; only the table of letter pairs, whose size is fixed, reaches the driver."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import let, words_of
from tillcast.llm.spans import Pattern, apart_from, find_all

ASSIGNMENT = "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"

BASE_PATTERNS = (
    Pattern("assign", ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 12),
    Pattern("access", "AKIA[A-Z0-9]{14,}+"),
    Pattern("hex", "[0-9a-f]{16,}+"),
)

# Characters a model knows, letters in either case; any other one counts as the first.
ALPHABET = "?abcdefghijklmnopqrstuvwxyz0123456789+/_="
CANDIDATE = "[A-Za-z0-9+/_=]{16,}+"


@dataclass(frozen=True)
class CharacterModel:
    """log P(b | a, random) - log P(b | a, ordinary) for each pair of characters, row by row."""

    ratios: tuple[float, ...]

    def score(self, match: Column) -> Column:
        """Mean log-likelihood ratio per pair of neighbouring characters; 0 below two."""
        places = F.transform(F.split(F.lower(match), ""), lambda c: F.greatest(F.instr(F.lit(ALPHABET), c) - 1, F.lit(0)))
        table = F.lit(list(self.ratios))

        def add(state: Column, place: Column) -> Column:
            ratio = F.when(state["last"] < 0, 0.0).otherwise(F.get(table, state["last"] * len(ALPHABET) + place))
            return F.struct((state["sum"] + ratio).alias("sum"), place.alias("last"))

        total = F.aggregate(places, F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last")), add)["sum"]
        return total / F.greatest(F.length(match) - 1, F.lit(1))


def train_character_model(samples: DataFrame, text: str = "text", label: str = "is_secret", smoothing: float = 0.5) -> CharacterModel:
    """Count pairs of neighbouring characters per label and return their smoothed log ratios.

    Null texts or labels are ignored. Without samples of a label its model is uniform."""
    size = len(ALPHABET)
    runs = samples.select(F.lower(F.col(text)).alias("t"), F.col(label).alias("secret")).where("length(t) > 1 and secret is not null")
    pairs = runs.select("secret", F.explode(F.transform(F.sequence(F.lit(1), F.length("t") - 1), lambda i: F.substring(F.col("t"), i, F.lit(2)))).alias("pair"))
    seen = {True: [0.0] * size**2, False: [0.0] * size**2}
    place = {c: i for i, c in enumerate(ALPHABET)}
    known = F.regexp_replace("pair", "[^a-z0-9+/_=]", "?")
    for row in pairs.groupBy("secret", known.alias("pair")).count().collect():
        seen[bool(row["secret"])][place[row["pair"][0]] * size + place[row["pair"][1]]] += row["count"]

    def logarithms(counts: list[float]) -> list[float]:
        """log P(b | a), drawn towards how common b is where few pairs begin with a."""
        common = [1.0 + sum(counts[b::size]) for b in range(size)]
        prior = [smoothing * size * c / sum(common) for c in common]
        starts = [sum(counts[a * size : (a + 1) * size]) + sum(prior) for a in range(size)]
        return [math.log((counts[a * size + b] + prior[b]) / starts[a]) for a in range(size) for b in range(size)]

    return CharacterModel(tuple(r - o for r, o in zip(logarithms(seen[True]), logarithms(seen[False]))))


def label_samples(documents: DataFrame, text: str = "text", key: str = "doc_id", max_documents: int = 4000, random_strings: int = 4000) -> DataFrame:
    """Labelled samples (text, is_secret) from a bounded sample of documents.

    Values that the known credential forms find are secrets, other words of eight or more
    characters ordinary identifiers; digests in three encodings add random strings of the
    alphabets that the sample may lack. The ``max_documents`` documents with the smallest hashed
    keys are the sample, so reruns agree."""
    spark = documents.sparkSession
    chosen = documents.select(key).orderBy(F.xxhash64(key), key).limit(max_documents)
    sample = documents.join(F.broadcast(chosen.distinct()), key, "left_semi").select(F.col(text).alias("t"))
    found = sample.select(F.explode(find_all(F.col("t"), BASE_PATTERNS)["text"]).alias("text"), F.lit(True).alias("is_secret"))
    values = found.withColumn("text", F.regexp_extract("text", "[A-Za-z0-9+/_=]*$", 0))
    words = sample.select(F.explode(words_of(F.regexp_replace("t", "[^A-Za-z0-9+/_]+", " "))).alias("text"), F.lit(False).alias("is_secret"))
    ordinary = words.where("length(text) >= 8 and not text rlike '[0-9]{4}|[0-9a-f]{16}'")
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = spark.range(random_strings).select(F.explode(F.array(F.substring(digest, 1, 40), F.translate(F.base64(F.unhex(digest)), "=", ""))).alias("text"), F.lit(True).alias("is_secret"))
    return values.unionByName(ordinary).unionByName(made)


def find_secrets(
    documents: DataFrame,
    model: CharacterModel,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    min_ratio: float = 0.5,
) -> DataFrame:
    """The ``keep`` columns with ``base`` and ``spans``: arrays of spans by start.

    ``base`` holds assigned credentials, access key ids and long hexadecimal strings; ``spans``
    adds runs of 16 or more identifier characters that overlap none of them and whose mean
    log-likelihood ratio under ``model`` is at least ``min_ratio``. Null and empty texts have
    none; repeated rows each give a row."""
    whole = F.coalesce(F.col(text), F.lit(""))
    random_run = Pattern("random", CANDIDATE, score=lambda match, before: model.score(match))
    base = documents.select(*keep, whole.alias("_text"), find_all(whole, BASE_PATTERNS).alias("base"))
    rated = F.filter(find_all(F.col("_text"), (random_run,), len(BASE_PATTERNS)), lambda s: s["score"] >= min_ratio)
    extra = let(rated, lambda spans: apart_from(spans, F.col("base")))
    return base.select(*keep, "base", F.sort_array(F.concat("base", extra)).alias("spans"))
