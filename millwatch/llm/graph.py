"""Groups of linked rows: connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.expr("array(struct(a, b), struct(b as a, a as b))")))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either has one edge, to a smaller node, or only edges from larger ones."""
    ends = _both_ways(edges).groupBy("a").agg(F.count_if(F.col("b") < F.col("a")).alias("down"), F.count_if(F.col("b") > F.col("a")).alias("up"))
    return ends.filter("down > 1 or (down = 1 and up > 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (`a`, `b`), both long.

    Returns `node` and `component`, the smallest node reachable, for every node of an edge
    between two different nodes; self-links and edges with a null end join nothing. Each pass
    links all neighbours of a node to the smallest of them, first those above the node, then
    all, which halves the depth of long chains; it ends when every node is linked to the smallest
    of its component and to no other. The edges of each pass are checkpointed, so a lost
    executor costs one pass.
    """
    current = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _are_stars(current):
        both = _both_ways(current)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        upward = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        low = upward.groupBy("a").agg(F.min("b").alias("least"))
        across = upward.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
        current = across.unionByName(low.withColumnRenamed("least", "b")).distinct().checkpoint()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
