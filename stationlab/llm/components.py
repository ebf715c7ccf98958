"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.landing import land


def connected_components(edges: DataFrame) -> DataFrame:
    """`node`, `root` for each node of `edges` (`a`, `b`: long); the root is the smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. The edges shrink to one star for each component,
    in a number of rounds that grows with the logarithm of the longest path. Only counts reach
    the driver, and each round is a written table, so a lost executor repeats one round at most.
    """
    now = land(edges.where("a <> b").select(F.greatest("a", "b").alias("v"),
                                            F.least("a", "b").alias("u")).distinct(), "edges")
    seen = None
    while True:
        both = now.union(now.select("u", "v")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("v"), F.least("node", "low").alias("u")).distinct())
        low = large.groupBy("v").agg(F.min("u").alias("low"))
        small = large.join(low, "v")
        now = land(small.where("u <> low").select(F.col("u").alias("v"), F.col("low").alias("u"))
                   .union(low.select("v", F.col("low").alias("u"))).distinct(), "edges")
        sign = now.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if sign == seen:
            break
        seen = sign
    roots = now.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct()
    return now.select(F.col("v").alias("node"), F.col("u").alias("root")).union(roots)
