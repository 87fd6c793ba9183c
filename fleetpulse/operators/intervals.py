"""Interval operators: elementary segments and per-segment maxima over covering periods.

A stay's periods may overlap. Its *elementary segments* run between consecutive
distinct boundary dates of its periods, so they tile the stay's span without
overlap. A period [f, t) covers exactly the segments numbered idx(f) .. idx(t)-1.

Per-column maxima over covering periods are found without pairing periods with
segments (which is quadratic inside a large group such as the shared id of
unmapped stays). Each period's index range is split into at most two maximal
aligned blocks per level (a dyadic decomposition, O(log n) blocks); blocks are
pre-aggregated with ``max``; each segment then reads the O(log n) blocks that
contain it. The work is O((periods + segments) x log n) and no group is ever
materialised whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def boundary_index(periods: DataFrame, key: str, from_col: str = "from_date",
                   to_col: str = "to_date") -> DataFrame:
    """Distinct boundary dates per key with their 0-based order ``idx`` and the count ``n``."""
    dates = (periods.select(key, F.explode(F.array(F.col(from_col), F.col(to_col))).alias("d"))
                    .distinct())
    w = Window.partitionBy(key).orderBy("d")
    return (dates.withColumn("idx", (F.row_number().over(w) - 1).cast("long"))
                 .withColumn("next_d", F.lead("d").over(w))
                 .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(key))))


def elementary_segments(periods: DataFrame, key: str, from_col: str = "from_date",
                        to_col: str = "to_date") -> DataFrame:
    """(key, seg_from, seg_to) between consecutive distinct boundary dates of each key."""
    idx = boundary_index(periods, key, from_col, to_col)
    return (idx.filter(F.col("next_d").isNotNull())
               .select(key, F.col("d").alias("seg_from"), F.col("next_d").alias("seg_to")))


def _levels(n: Column) -> Column:
    """Levels 0..ceil(log2(n)) of the dyadic decomposition for n boundary dates."""
    top = F.ceil(F.log2(F.greatest(n, F.lit(2)).cast("double"))).cast("int")
    return F.sequence(F.lit(0), top)


def _shl(x: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", x, bits)


def _shr(x: Column, bits: Column) -> Column:
    return F.call_function("shiftright", x, bits)


def _maximal_blocks(i: Column, j: Column, n: Column) -> Column:
    """Array of (level, block) of the maximal aligned blocks covering [i, j)."""
    def per_level(level):
        size = _shl(F.lit(1).cast("long"), level)
        lo = _shr(i + size - 1, level)
        hi = _shr(j, level) - 1
        plo = _shr(i + 2 * size - 1, level + 1)
        phi = _shr(j, level + 1) - 1

        def keep(b):
            parent = _shr(b, F.lit(1))
            return (b >= lo) & (b <= hi) & ~((parent >= plo) & (parent <= phi))
        cands = F.array_distinct(F.array(lo, hi))
        return F.transform(F.filter(cands, keep),
                           lambda b: F.struct(level.alias("level"), b.alias("block")))
    return F.flatten(F.transform(_levels(n), per_level))


def covering_max(segments: DataFrame, periods: DataFrame, key: str,
                 value_cols: Sequence[str], from_col: str = "from_date",
                 to_col: str = "to_date", boundaries: DataFrame | None = None) -> DataFrame:
    """Per segment (key, seg_from, seg_to), the maximum of each value column over the
    periods of its key with ``from <= seg_from`` and ``to >= seg_to``.

    Segments are numbered by the boundary dates of ``boundaries`` (default:
    ``periods``), of which ``segments`` must be the elementary segments; every
    period's bounds must be among those dates. Segments covered by no period
    get NULLs.
    """
    source = periods if boundaries is None else boundaries
    idx = boundary_index(source, key, from_col, to_col).select(key, "d", "idx", "n")
    # dealt by key and date, so that the periods of a large key don't all follow it into one task
    lo = idx.select(key, F.col("d").alias(from_col), F.col("idx").alias("_i"), "n").repartition(key, from_col)
    hi = idx.select(key, F.col("d").alias(to_col), F.col("idx").alias("_j")).repartition(key, to_col)
    ranged = (periods.filter(F.col(from_col) < F.col(to_col))
              .join(lo, [key, from_col]).join(hi, [key, to_col]))
    blocks = (ranged.select(key, *value_cols,
                            F.explode(_maximal_blocks(F.col("_i"), F.col("_j"), F.col("n")))
                            .alias("_b"))
                    .groupBy(key, F.col("_b.level").alias("level"), F.col("_b.block").alias("block"))
                    .agg(*[F.max(c).alias(c) for c in value_cols]))
    seg = (segments.join(idx.select(key, F.col("d").alias("seg_from"), "idx", "n"),
                         [key, "seg_from"])
           .select(key, "seg_from", "seg_to", "idx",
                   F.explode(_levels(F.col("n"))).alias("level"))
           .withColumn("block", _shr(F.col("idx"), F.col("level"))))
    joined = seg.join(blocks, [key, "level", "block"], "left")
    return (joined.groupBy(key, "seg_from", "seg_to")
                  .agg(*[F.max(c).alias(c) for c in value_cols]))


MINUTE_US = 60_000_000


def points_in_intervals(points: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str, low: str, high: str,
                        unit: int = MINUTE_US) -> DataFrame:
    """Every pair of a point and an interval of the same ``keys`` with ``low <= at < high``.

    ``at``, ``low`` and ``high`` are whole numbers, such as microseconds, and the tables share no
    other column names than ``keys``. Each interval is cut into O(log length) aligned blocks of
    ``unit`` times a power of two, and each point looks up the blocks around it, one per size
    in use. So both sides meet in an equality join, whatever the lengths of the intervals, and
    neither is broadcast unless Spark finds it small.
    """
    first, end = F.floor(F.col(low) / F.lit(unit)), F.floor((F.col(high) - 1) / F.lit(unit)) + 1
    blocks = (intervals.filter(F.col(low) < F.col(high))
              .withColumn("_b", F.explode(_maximal_blocks(first, end, end - first)))
              .withColumns({"_level": F.col("_b.level"), "_block": F.col("_b.block")}).drop("_b"))
    sizes = blocks.agg(F.collect_set("_level")).scalar()  # at most one number per power of two
    probes = (points.withColumn("_level", F.explode(sizes))
              .withColumn("_block", _shr(F.floor(F.col(at) / F.lit(unit)), F.col("_level"))))
    return (probes.join(blocks, [*keys, "_level", "_block"])
            .filter((F.col(low) <= F.col(at)) & (F.col(at) < F.col(high))).drop("_level", "_block"))
