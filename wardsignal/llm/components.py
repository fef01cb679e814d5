"""Connected components of a distributed graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of a link ``(a, b)``; a component is its smallest node.

    Alternates two steps until nothing changes: every node points its larger neighbours, then
    its smaller ones, at the smallest node next to it.  Each is an aggregate and a join, so the
    neighbours of a node with many links never meet in one task.  Long chains halve in each round.
    """
    edges = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen = mark
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        upward = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
        downward = upward.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))))
        edges = stored(downward.select("col.a", F.col("col.low").alias("b")).filter("a <> b").distinct(), "links")
