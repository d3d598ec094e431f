"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored_copy


def _hook_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), "least")
    return moved.union(least).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every linked node
    that is not itself the smallest.

    ``links`` has two numeric columns; loops and repeated links do no harm. Both
    hooking steps keep the components and pull them into stars, in a number of
    rounds that grows with the logarithm of the longest path. Each round is
    written to the shared checkpoint folder, so a lost executor costs one round.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        links = stored_copy(links, "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            return links.toDF("node", "component")
        seen = state
        links = _hook_smaller(_hook_larger(links))
