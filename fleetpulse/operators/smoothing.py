"""Smoothing of irregular series by their nearest points."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timefn import epoch_micros
from fleetpulse.operators.ranking import bucketed_row_number

POINTS_PER_BLOCK = 4096
DAY_US = 86_400_000_000


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _bandwidth(near: Column, k: int) -> Column:
    """Distance of the ``k``-th nearest row in ``near`` (``d, n``), or of the farthest if there are fewer."""
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("h"))
    return F.aggregate(
        F.sort_array(F.transform(near, lambda p: F.struct(F.abs(p["x"]).alias("d"), p["n"].alias("n")))), start,
        lambda s, p: F.when(s["seen"] >= k, s).otherwise(F.struct((s["seen"] + p["n"]).alias("seen"), p["d"].alias("h"))))["h"]


def _fitted(near: Column, h: Column) -> Column:
    """Value at x = 0 of the weighted least-squares line through ``near`` (``x, n, y``: sums of ``n`` equal times)."""
    names = ("w", "wx", "wxx", "wy", "wxy")
    start = F.struct(*[F.lit(0.0).alias(c) for c in names])

    def weighted(p: Column) -> Column:
        share = p["share"]
        weight = F.when(share == 0, 1.0).when(F.abs(share) < 1, F.pow(1 - F.pow(F.abs(share), 3.0), 3.0)).otherwise(0.0)
        return F.struct(share.alias("share"), weight.alias("weight"), p["n"].alias("n"), p["y"].alias("y"))

    def add(s: Column, p: Column) -> Column:
        share, weight = p["share"], p["weight"]
        w = weight * p["n"]
        return F.struct((s["w"] + w).alias("w"), (s["wx"] + w * share).alias("wx"), (s["wxx"] + w * share * share).alias("wxx"),
                        (s["wy"] + weight * p["y"]).alias("wy"), (s["wxy"] + weight * share * p["y"]).alias("wxy"))

    def value(s: Column) -> Column:
        spread = s["w"] * s["wxx"] - s["wx"] * s["wx"]
        return F.when(s["wxx"] == 0, s["wy"] / s["w"]).otherwise((s["wxx"] * s["wy"] - s["wx"] * s["wxy"]) / spread)
    shares = F.transform(near, lambda p: F.struct((p["x"] / F.greatest(h, F.lit(1))).alias("share"), p["n"].alias("n"), p["y"].alias("y")))
    return F.aggregate(F.transform(shares, weighted), start, add, value)


def nearest_neighbour_trend(df: DataFrame, keys: Sequence[str], k: int = 25, time_col: str = "end_interval_time",
                            y: str = "vcpu", block: int = POINTS_PER_BLOCK) -> DataFrame:
    """Add ``trend``: a straight line fitted to the ``k`` rows nearest in time, at each row's time.

    A row at distance d weighs (1 - (d/h)^3)^3, where h is the distance of the k-th nearest row, the
    row itself counted first. Where all weighted rows share one time, the trend is their mean.
    Rows of one time are summed first, so a window of k - 1 times to either side always holds the
    k nearest rows, however many rows share a time. Long series are cut into blocks of ``block`` times;
    the k - 1 times beyond each border are copied as context, so no task holds more than a block.
    Rows need a time and a value.
    """
    keys, halo = list(keys), k - 1
    if block <= 2 * halo:
        raise ValueError("a block must hold more than two halos")
    rows = df.withColumn("_t", epoch_micros(time_col))
    times = rows.groupBy(*keys, "_t").agg(F.count("*").alias("_n"), F.sum(F.col(y).cast("double")).alias("_y"))
    at = F.floor(F.col("_t") / F.lit(7 * DAY_US))
    placed = bucketed_row_number(times, keys, "_t", at, "_place").withColumn("_b", F.floor((F.col("_place") - 1) / block))
    inside = F.pmod(F.col("_place") - 1, F.lit(block))
    copies = F.array(F.col("_b"), F.when(inside < halo, F.col("_b") - 1), F.when(inside >= block - halo, F.col("_b") + 1))
    window = Window.partitionBy(*keys, "_block").orderBy("_place").rowsBetween(-halo, halo)
    points = F.collect_list(F.struct(F.col("_t").alias("t"), F.col("_n").alias("n"), F.col("_y").alias("y"))).over(window)
    near = F.transform("_points", lambda p: F.struct((p["t"] - F.col("_t")).alias("x"), p["n"].alias("n"), p["y"].alias("y")))
    trend = _bound(near, lambda points: _bound(_bandwidth(points, k), lambda h: _fitted(points, h)))
    fitted = (placed.withColumn("_block", F.explode(F.filter(copies, lambda b: b.isNotNull())))
              .withColumn("_points", points).filter(F.col("_block") == F.col("_b"))
              .select(*keys, "_t", trend.alias("trend")))
    return rows.join(fitted, [*keys, "_t"]).drop("_t")
