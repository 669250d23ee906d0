"""Connected components of a graph whose edges are a Spark table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """node and label, the smallest node it is connected to, for every node of ``edges`` (a, b).

    Each round merges every node into the first of its neighbours and itself,
    in an order drawn anew for the round, and keeps only the edges between
    different merged nodes.  The graph shrinks by a constant factor a round,
    so all rounds together cost little more than the first.  Each round is
    written to the shared folder.  Nodes without an edge to another node,
    and all nodes of an empty table, have no row.
    """
    merges = []
    edges = stored(between(edges, F.col("a"), F.col("b")), "edges")
    while not edges.isEmpty():
        order = F.xxhash64("node", F.lit(len(merges)))
        ends = edges.select("a", F.col("b").alias("node")).union(edges.select("b", F.col("a").alias("node")))
        first = ends.groupBy("a").agg(F.min(F.struct(order.alias("order"), "node")).alias("near"))
        own = F.struct(F.xxhash64("a", F.lit(len(merges))).alias("order"), F.col("a").alias("node"))
        merges.append(stored(first.select(F.col("a").alias("node"), F.least("near", own)["node"].alias("into")), "merges"))
        one, other = (merges[-1].toDF(side, f"into_{side}") for side in "ab")
        edges = stored(between(edges.join(one, "a").join(other, "b"), F.col("into_a"), F.col("into_b")), "edges")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    tops = merges.pop()
    while merges:
        later = tops.toDF("into", "top")
        tops = merges.pop().join(later, "into", "left").select("node", F.coalesce("top", "into").alias("into"))
    tops = stored(tops, "labels")
    least = tops.groupBy("into").agg(F.min("node").alias("label"))
    return tops.join(least, "into").select("node", "label")


def between(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    """Edges from a to b, once for either direction, without loops."""
    return edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a != b").distinct()
