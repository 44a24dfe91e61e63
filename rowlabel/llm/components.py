"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowlabel.session import materialize


def _to_least(edges: DataFrame) -> DataFrame:
    """Each node's least neighbour; written, so that the join back on it can split hot nodes."""
    return materialize(edges.groupBy("u").agg(F.min("v").alias("least")), edges.sparkSession, "components")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node points to one other, which points to none."""
    more = edges.groupBy("u").agg(F.count("*").alias("n")).where("n > 1").select("u")
    return more.union(edges.select("u").join(edges.select(F.col("v").alias("u")), "u", "left_semi")).isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Give every node of an edge the smallest node it can reach.

    ``edges`` has two long columns, in any direction; loops and repeated edges
    do no harm. Returns node and component for all nodes except those that are
    the smallest of their component. Stars are redrawn around ever smaller
    nodes, larger neighbours first, then smaller ones, until only stars are left;
    the number of passes grows with the logarithm of the longest path.
    """
    spark = edges.sparkSession
    a, b = (F.col(c) for c in edges.columns)
    stars = materialize(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                        spark, "components")
    while not _are_stars(stars):
        both = stars.union(stars.select("v", "u"))
        large = (both.join(_to_least(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())
        large = materialize(large, spark, "components")
        least = _to_least(large)
        small = (large.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .union(least.select("u", "least")).distinct())
        stars = materialize(small, spark, "components")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
