"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamwatch.llm.columns import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest reachable node) for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Each step only keeps or lowers the number of edges, and the number of
    rounds grows with the logarithm of the graph.  Every round is written to
    the shared checkpoint folder.
    """
    edges = edges.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(edges.distinct(), "component-edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        every = _both_ways(edges)
        low = every.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = every.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a")
        tied = smaller.select("b", "low").union(smaller.select("a", "low")).toDF("a", "b")
        edges = stored(tied.where("a != b").distinct(), "component-edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
