"""Connected components of a link table, without gathering a group anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import materialize


def _to_smallest(edges: DataFrame, include_self: bool) -> DataFrame:
    """Point the neighbours ``v`` of each node ``u`` at the smallest node around ``u``.

    The minimum per node is an aggregate with map-side combining, and the join back
    can be split when one node has very many neighbours, so no task sees a whole hub.
    """
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    if include_self:
        moved = moved.unionByName(least.select("u", F.col("least").alias("v")))
    return moved.filter("u <> v").distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` (bigint; either order, repeats and
    self-links allowed). Returns ``node, component`` for every node with a link to
    another node. Alternates the large-star and small-star steps of Kiveris et al.
    (2014): each keeps the components, and the edges settle into stars around the
    smallest node after a number of rounds that grows with the logarithm of the
    longest chain. An empty table gives an empty table.
    """
    edges = materialize(
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # large star: only neighbours larger than the node move; smaller ones stay for the small star
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = (both.join(least, "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        edges = materialize(_to_smallest(large, include_self=True), "links")
        now = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
                        .alias("digest")).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
