"""Connected components of a graph given as a table of edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").filter("b > a").select(
        F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the smallest of them; edges run from a down to b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.union(least.select("a", F.col("least").alias("b"))).distinct()


def smallest_reachable(edges: DataFrame, folder: str) -> DataFrame:
    """(a, b): every node that is not the smallest of its component, with the smallest.

    `edges` has long columns a and b, with a > b. Every pass is written below `folder`, so no
    pass runs twice and a lost executor costs at most the pass it worked on.
    """
    spark = edges.sparkSession
    last = None
    turn = 0
    while True:
        path = f"{folder}/pass-{turn}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == last:
            return edges
        last, turn = state, turn + 1
        edges = _small_star(_large_star(edges))
