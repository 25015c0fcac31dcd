"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landed_margin.llm.shared import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in edges (a, b): node, component (its smallest node).

    Each step links a node's neighbours to the smallest of them, so hubs only ever
    need a minimum; a component becomes a star in about as many steps as the
    logarithm of its size.
    """

    def relink(links: DataFrame, large: bool) -> DataFrame:
        least = links.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        further = links.where(F.col("v") > F.col("u")) if large else links
        linked = further.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        own = least.select("u", F.col("least").alias("v"))
        return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()

    stars = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(F.col("u") != F.col("v")).distinct()
    mark = lambda links: links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    stars = checkpointed(stars)
    before = mark(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = checkpointed(relink(relink(both, large=True), large=False))
        after = mark(stars)
        if after == before:
            break
        before = after
    nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
