"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalytics.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """id and component (its smallest id) of every node in ``edges`` (a, b).

    Each round points every node's neighbours at the smallest node it knows,
    first to its larger neighbours, then to its smaller ones, which leaves a
    star per component after a number of rounds that grows with the logarithm
    of its size.  Every round is stored, so a lost executor repeats only one.
    The rounds end once only stars are left: every node has one edge at most to
    a smaller node, and none leads on from there.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = cut_lineage(large.distinct(), "components")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
        edges = cut_lineage(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "components")
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or up + down > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
