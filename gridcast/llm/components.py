"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import materialize


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for every node of ``links`` (a, b), the smallest node it can reach.

    Each round hangs all larger neighbours of a node, then all its smaller
    ones, under the smallest neighbour. The number of rounds grows with the
    logarithm of the longest chain. Only a count and a checksum of the links
    reach the driver; each round's links are checkpointed.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        large = (both.where("b > a").join(_least_neighbour(both), "a")
                     .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _least_neighbour(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", "low")).where("a <> b").distinct()
        edges = materialize(small)
