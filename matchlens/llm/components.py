"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from matchlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``: long) to the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Links stay as many
    as they were, and chains shorten by half or more each time. Returns ``id`` and
    ``component`` for nodes that have a link to another node.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = up.unionByName(lowest.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(down.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
