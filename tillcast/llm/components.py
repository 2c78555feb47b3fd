"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of the undirected edges (a, b), both long.

    ``component`` is the smallest id that can be reached. Large-star and small-star steps
    alternate until the edges stay the same: the first links each greater neighbour of a node to
    the least node around it, the second each smaller one. Both are a grouped minimum and a join,
    so a node with very many neighbours is never gathered in one task. Loops and repeated edges
    do no harm; edges with a null end are ignored."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "edges")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        rest = large.join(root, "a").where("b <> m").select("b", "m")
        edges = stored(root.union(rest).toDF("a", "b").distinct(), "edges")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    stars = edges.groupBy("a").agg(F.min("b").alias("component"))
    return stars.select(F.col("a").alias("id"), "component").union(stars.select("component", "component").distinct())
