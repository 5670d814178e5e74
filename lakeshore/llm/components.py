"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import stored


def star(edges: DataFrame) -> DataFrame:
    """Point every node ``a`` and its neighbours ``b`` at the smallest of them."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return (edges.join(least, edges["a"] == least["node"])
            .select("a", "b", F.least("a", "least").alias("least")))


def components(edges: DataFrame) -> DataFrame:
    """From edges (a long, b long) the columns node and component, the smallest node reachable.

    Large and small stars alternate until the edges stay the same; each round is written to the
    shared checkpoint folder. Nodes without an edge are absent. The rounds needed grow with the
    logarithm of the longest chain.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, seen = stored(edges.distinct(), "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = star(large.distinct())
        small = small.select("b", "least").union(small.select("a", "least")).toDF("a", "b")
        edges, seen = stored(small.where("a <> b").distinct(), "edges"), now
