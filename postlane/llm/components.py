"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlane.llm.common import written


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Hangs the neighbours of each node `a` on the smallest node around it.

    Upward: only neighbours above the node move (any edge counts for the minimum).
    Otherwise: only neighbours below it count, and the node moves with them.
    """
    if upward:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = around.join(smallest, "a")
    if upward:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smallest.select("a", F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is its component's smallest node.

    Each turn writes its edges to the shared folder.  The number of turns grows with the
    logarithm of the longest path.  Edges with a null end and loops are left out.
    """
    mark = [F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))]
    edges = written(edges.select("a", "b").filter("a <> b").distinct(), "component-edges")
    before = None
    while (now := tuple(edges.agg(*mark).first())) != before:
        before = now
        edges = written(_star(_star(edges, True), False), "component-edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())
