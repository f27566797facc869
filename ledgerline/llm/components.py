"""Connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import saved


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def smallest_reachable(nodes: DataFrame, edges: DataFrame, key: str, label: str) -> DataFrame:
    """``key``, ``hub`` and the smallest ``label`` in the component of each row of ``nodes``.

    ``hub`` is the smallest key of the component and names it, which a label may not: labels can
    be NULL or repeated.  ``edges`` (a, b) links keys.  Each round hangs all larger neighbours of a node on its smallest
    neighbour, then the smaller ones, until every component is a star; the number of rounds grows
    with the logarithm of the longest path.  Neighbourhoods are only ever summed and joined, so a
    node may have any number of them.
    """
    edges = saved(edges.where("a <> b"))
    before = None
    while True:
        around = _both_ways(edges)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
        large = around.join(least, "a").where("b > a and b <> hub").select(F.col("b").alias("a"), F.col("hub").alias("b")).distinct()
        large = saved(large)
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("hub"))
        moved = down.join(least, "a").where("b <> hub").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        edges = saved(moved.unionAll(least.select("a", F.col("hub").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    hubs = edges.select(F.col("a").alias(key), F.col("b").alias("hub"))
    placed = nodes.select(key, label).join(hubs, key, "left").withColumn("hub", F.coalesce("hub", key))
    labels = placed.groupBy("hub").agg(F.min(label).alias("label"))
    return placed.join(labels, "hub").select(key, "hub", "label")
