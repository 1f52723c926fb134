"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (a, b): node, component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    components in MapReduce and beyond" (2014), until every node points to its smallest.
    Edges stay linear in number, and the driver sees a checksum per round only.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    pairs, before = stored(pairs, "edges"), None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        # Large star: larger neighbours move to the smallest node around.
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "edges")
        # Small star: smaller neighbours and the node itself do the same.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        pairs = stored(moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
