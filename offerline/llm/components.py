"""Connected components of a link table that is never gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.llm.common import stored


def _hang_on_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it.

    With ``both_ways`` the larger neighbours are moved, otherwise the smaller
    ones and the node itself; alternating the two makes every component a star.
    """
    arcs = links.select("a", "b")
    if both_ways:
        arcs = arcs.union(links.select(F.col("b"), F.col("a")))
    smallest = arcs.groupBy("a").agg(F.min("b").alias("least"))
    joined = arcs.join(smallest, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        own = smallest.select("a", F.col("least").alias("b"))
        moved = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return moved.distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b) that is not the smallest.

    Every round is written to the shared folder.  The number of rounds grows
    with the logarithm of the longest chain, not with the number of links.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs, before = stored(pairs, "components"), None
    while True:
        state = pairs.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("sum")).first()
        if state == before or not state["n"]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        pairs = stored(_hang_on_smallest(_hang_on_smallest(pairs, True), False), "components")
