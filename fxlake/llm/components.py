"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.sources.workspace import materialise


def _stars(links: DataFrame) -> DataFrame:
    """One round: joins every node to the least node that its neighbours know of."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    least = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), "low")
    return small.where("a <> low").select("a", F.col("low").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node: the least node that its links (a, b) reach.

    Alternates large and small stars until nothing changes; each round is a few joins and
    partial aggregates, so a node with very many links doesn't fill one task.
    """
    links = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        total = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(total) == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state, links = tuple(total), materialise(_stars(links), "links")
