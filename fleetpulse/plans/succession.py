"""Databases followed through their replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.smoothing import nearest_neighbour_trend
from fleetpulse.session import materialize


class SuccessionError(ValueError):
    """A list of successors in which databases replace each other in a circle, or one has two predecessors."""


def succession(links: DataFrame) -> DataFrame:
    """The chain of replacements that each database belongs to, and its position in it.

    ``links`` has ``dbid`` and ``successor`` (null for the newest). Returns ``dbid, first`` (the oldest
    database of its chain) and ``position`` (from 1). Every round doubles the distance that each
    database looks back, so a chain of n needs about log2(n) small joins.
    """
    known = links.select("dbid").union(links.select("successor")).filter("dbid is not null").distinct()
    before = links.filter("successor is not null").select(F.col("successor").alias("dbid"), F.col("dbid").alias("before")).distinct()
    state = materialize(known.join(before, "dbid", "left").select(
        "dbid", F.coalesce("before", "dbid").alias("first"), F.col("before").isNotNull().cast("long").alias("steps")), "succession")
    total, distinct = state.agg(F.count("*"), F.count_distinct("dbid")).first()
    if total != distinct:
        raise SuccessionError("a database has more than one predecessor")
    for _ in range(total.bit_length() + 1):
        further = state.select(F.col("dbid").alias("first"), F.col("first").alias("earlier"), F.col("steps").alias("more"))
        if not further.filter("more > 0").join(state.filter("steps > 0"), "first", "left_semi").limit(1).count():
            return state.select("dbid", "first", (F.col("steps") + 1).alias("position"))
        state = materialize(state.join(further, "first").select(
            "dbid", F.col("earlier").alias("first"), (F.col("steps") + F.col("more")).alias("steps")), "succession")
    raise SuccessionError("databases replace each other in a circle")


def chained_trend(series: DataFrame, links: DataFrame, k: int = 25) -> DataFrame:
    """Join the ``series`` of databases (``dbid, snap_id, end_interval_time, vcpu``) along their successors, and smooth it.

    One row per row of ``series`` whose database is in ``links``: ``first`` (the oldest database of
    the chain), ``position, snap_id, end_interval_time, vcpu, trend``.
    """
    joined = series.join(succession(links), "dbid")
    return (nearest_neighbour_trend(joined, ["first"], k)
            .select("first", F.col("position").cast("int").alias("position"), "snap_id", "end_interval_time", "vcpu", "trend"))
