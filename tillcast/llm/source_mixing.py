"""Mix sources of documents to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, up to three times over. A copy's
virtual finish time is the size of its source up to and including it, divided by the source's
target. Sorted by that time, the copies of all sources interleave in proportion to the targets,
and the mix ends where the total size reaches the budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.columns import count_words, stored

ROWS_PER_BUCKET = 20_000


def fair_targets(sizes: list[int], weights: list[float], share: float, max_repeats: int) -> list[float]:
    """Divide ``share`` of the total size by weight; no source gets over ``max_repeats`` times its
    size, and what that frees goes to the others by weight."""
    targets = [0.0] * len(sizes)
    left, open_sources = share * sum(sizes), set(range(len(sizes)))
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if unit * weights[i] > max_repeats * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources -= full
    return targets


def _running_total(rows: DataFrame, group: str, order: list[str | Column], buckets: int) -> DataFrame:
    """``rows`` with ``total``: the sizes up to each row within its group, in shuffled order.

    A group is cut into ranges of the shuffle key, so that none is summed in one task: totals of
    the ranges before a row's own are added to the total within it."""
    bucket = F.floor(F.col("shuffle") / (2.0**63 / buckets)).cast("int")
    cut = rows.withColumn("bucket", F.least(F.greatest(bucket, F.lit(0)), F.lit(buckets - 1)))
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = cut.groupBy(group, "bucket").agg(F.sum("size").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    within = Window.partitionBy(group, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = cut.withColumn("within", F.sum("size").over(within))
    return summed.join(before, [group, "bucket"]).withColumn("total", F.col("before") + F.col("within")).drop("within", "before", "bucket")


def plan_mix(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 11,
) -> DataFrame:
    """Per document row: key, size (words), source_size, target, taken, copies and finish.

    Sources are ordered by code point, null last, and weigh ``weights`` in turn, repeating; the
    mix holds ``share`` of all words. ``copies`` is how often the mix takes the document and
    ``taken`` the words this gives; ``finish`` is the virtual time of its first copy, the order of
    the mix. The shuffle is a hash of the key, so reruns agree; rows that repeat a key and size are
    taken alike. Null and blank texts have size 0. The sources' totals, one row each, reach the
    driver."""
    rows = documents.select(F.col(key).alias("id"), F.col(source).cast("string").alias("source"), count_words(F.col(text)).alias("size"))
    rows = stored(rows, "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = fair_targets([r["n"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], share, max_repeats)
    budget = int(share * sum(r["n"] for r in totals))

    # Sources are numbered: a number joins null sources like any other.
    table = [(i, r["source"], r["n"], t) for i, (r, t) in enumerate(zip(totals, targets))]
    plan = documents.sparkSession.createDataFrame(table, "queue int, name string, source_size long, target double")
    queued = rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    shuffled = queued.withColumn("shuffle", F.xxhash64("id", F.lit(seed)).bitwiseAND(F.lit(2**63 - 1)))
    buckets = max(1, sum(r["rows"] for r in totals) // ROWS_PER_BUCKET)
    summed = stored(_running_total(shuffled, "queue", ["shuffle", "id", "size"], buckets), "queues")

    def finish(copy: Column | int) -> Column:
        return (copy * F.col("source_size") + F.col("total")) / F.when(F.col("target") > 0, F.col("target"))

    def place(copy: Column) -> Column:
        return F.struct(finish(copy).alias("finish"), F.col("shuffle"), F.col("id"))

    # The global order: ranges of finish times, then running totals within each range.
    copies = summed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).select(place(F.col("copy")).alias("place"), "size")
    ranged = copies.where("place.finish is not null").repartitionByRange("place").withColumn("range", F.spark_partition_id())
    ranged = stored(ranged, "order")
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("n"), F.max("place").alias("last")).orderBy("range").collect()
    done, cut = 0, None
    for r in ranges:
        if done + r["n"] > budget:
            within = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
            inside = ranged.where(F.col("range") == r["range"]).withColumn("total", F.sum("size").over(within))
            cut = inside.where(F.col("total") <= budget - done).agg(F.max("place")).first()[0] or cut
            break
        done, cut = done + r["n"], r["last"]

    copies = F.lit(0)
    if cut is not None:
        last = F.struct(*[F.lit(cut[name]).cast(kind).alias(name) for name, kind in ranged.select("place.*").dtypes])
        copies = sum((F.when(place(F.lit(c)) <= last, 1).otherwise(0) for c in range(max_repeats)), F.lit(0))
    mixed = summed.withColumn("copies", copies)
    taken = (F.col("size") * F.col("copies")).cast("long")
    return mixed.select(F.col("id").alias(key), "size", "source_size", "target", taken.alias("taken"), "copies", finish(0).alias("finish"))


def mix_documents(documents: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """``documents`` as the mix takes them: a row for each copy, none for documents left out."""
    copies = plan_mix(documents, key, **settings).where("copies > 0").groupBy(key).agg(F.max("copies").alias("_copies"))
    joined = documents.join(copies.withColumnRenamed(key, "_key"), F.col(key).eqNullSafe(F.col("_key")))
    repeated = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*[F.col(f"`{c}`") for c in documents.columns])
