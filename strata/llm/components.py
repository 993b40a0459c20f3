"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import settled


def _least(links: DataFrame) -> DataFrame:
    """Every link (node, other) with the least node among ``node`` and all its others."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other") % 1000003)).first())


def connected(links: DataFrame) -> DataFrame:
    """Each node of the links (``a``, ``b``) with the least node of its component: (``node``, ``root``).

    Nodes without a link to another node are left out. Each round hangs larger neighbours, then
    smaller ones, on the least neighbour; the number of rounds grows with the logarithm of the
    component sizes. A hub's links are joined, not collected, so no component sits in one task.
    """
    stars = settled(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    )
    before = _state(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _least(large.distinct())
        small = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        stars = settled(small.where("node <> other").distinct())
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars.select("node", F.col("other").alias("root"))
