"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage


def _toward_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of every node to the least id among them and the node.

    With `larger`, only neighbours above the node move; else those below it and itself.
    """
    around = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = around.join(least, "a")
    moved = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else \
        tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (a, b) with the least id that it is connected to.

    Returns id, component; nodes without edges to others are left out. Alternating the two
    steps above turns each component into a star around its least id, in a number of
    passes that grows with the logarithm of its size. A node with very many neighbours is
    aggregated before it is joined, so Spark can split it. Every pass is stored.
    """
    stars, before = stage(edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"), None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return stars.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        stars, before = stage(_toward_least(_toward_least(stars, True), False), "components"), now
