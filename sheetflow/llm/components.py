"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetflow.llm.work import written


def _starred(edges: DataFrame, larger: bool) -> DataFrame:
    """Ties the neighbours of each node to its smallest: those above the node, or the node and those below it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    tied = both.join(least, "a")
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def _are_stars(pairs: DataFrame) -> bool:
    """Whether each node ``a`` is tied to one smaller node only, to which nothing smaller is tied."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(pairs.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node ``a`` or ``b`` of an edge; the root is the smallest node it connects to.

    Each round ties neighbours to smaller nodes, which keeps the components and soon leaves one star
    for each. Rounds are written to the shared folder. Edges from a node to itself don't count.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs = written(pairs, "edges")
    while not _are_stars(pairs):
        pairs = written(_starred(_starred(pairs, larger=True), larger=False), "edges")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
