"""Row positions within large groups, computed bucket by bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_row_number(df: DataFrame, keys: Sequence[str], order: str, bucket: Column,
                        name: str = "n") -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``keys`` ordered by ``order``.

    ``bucket`` must be non-decreasing in ``order`` (for example ``order div 4096``).
    Each bucket is numbered on its own and shifted by the row count of the earlier
    buckets of its group, taken from one summary row per bucket, so a group with a
    third of all rows is never numbered in a single task.
    """
    keys = list(keys)
    b = df.withColumn("_nb", bucket)
    counts = b.groupBy(*keys, "_nb").agg(F.count("*").alias("_cnt"))
    wb = Window.partitionBy(*keys).orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_nb", F.coalesce(F.sum("_cnt").over(wb), F.lit(0))
                            .alias("_off"))
    w = Window.partitionBy(*keys, "_nb").orderBy(order)
    return (b.join(offsets, [*keys, "_nb"])
             .withColumn(name, F.row_number().over(w) + F.col("_off"))
             .drop("_nb", "_off"))


def running_max(df: DataFrame, keys: Sequence[str], order: str, value: str, bucket: Column,
                name: str = "running_max") -> DataFrame:
    """Add ``name``: the maximum of ``value`` over the rows of ``keys`` up to and including
    the current one in ``order`` (ties in ``order`` share a frame, as a RANGE frame does).

    Computed per bucket (``bucket`` non-decreasing in ``order``) and combined with the
    maximum of the earlier buckets, so a large group is never scanned by one task.
    """
    keys = list(keys)
    b = df.withColumn("_mb", bucket)
    per_bucket = b.groupBy(*keys, "_mb").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy("_mb").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_mb", F.max("_bmax").over(wb).alias("_carry"))
    w = (Window.partitionBy(*keys, "_mb").orderBy(order)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    inside = F.max(value).over(w)
    return (b.join(carry, [*keys, "_mb"])
             .withColumn(name, F.when(F.col("_carry").isNull(), inside)
                         .otherwise(F.greatest(inside, F.col("_carry"))))
             .drop("_mb", "_carry"))


VALUE_STEPS = 4096


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Per group, ``q0``, ``q1``, ... : the exact quantiles of ``value``, interpolated linearly.

    Equal values are counted first, then values are counted in steps of a 4096th of their
    size. The counts tell which steps hold the wanted positions, and only the values of
    these steps are ordered, so a group with all rows is never sorted or held by one task.
    """
    keys = list(keys)
    step = F.floor(F.signum("_v") * F.log1p(F.abs("_v") * F.lit(1000.0)) * F.lit(VALUE_STEPS)).cast("long")
    counts = (df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v"))
              .agg(F.count("*").alias("_n")).withColumn("_step", step))
    w = Window.partitionBy(*keys).orderBy("_step")
    steps = (counts.groupBy(*keys, "_step").agg(F.sum("_n").alias("_in"))
             .withColumn("_before", F.sum("_in").over(w) - F.col("_in"))
             .withColumn("_all", F.sum("_in").over(Window.partitionBy(*keys))))
    wanted = []
    for i, share in enumerate(shares):
        at = F.lit(float(share)) * (F.col("_all") - 1)
        for rank, weight in ((F.floor(at), F.floor(at) + 1 - at), (F.floor(at) + 1, at - F.floor(at))):
            wanted.append(F.struct(F.lit(i).alias("i"), rank.cast("long").alias("rank"), weight.alias("weight")))
    wanted = F.filter(F.array(*wanted), lambda x: (x["weight"] > 0) & (x["rank"] >= F.col("_before"))
                      & (x["rank"] < F.col("_before") + F.col("_in")))
    places = steps.withColumn("_wanted", wanted).filter(F.size("_wanted") > 0).select(*keys, "_step", "_before", "_wanted")
    inside = Window.partitionBy(*keys, "_step").orderBy("_v")
    found = (counts.join(places, [*keys, "_step"])
             .withColumn("_upto", F.sum("_n").over(inside) + F.col("_before"))
             .withColumn("_w", F.explode("_wanted"))
             .filter((F.col("_w.rank") < F.col("_upto")) & (F.col("_w.rank") >= F.col("_upto") - F.col("_n"))))
    part = F.col("_v") * F.col("_w.weight")
    return found.groupBy(*keys).agg(*[F.sum(F.when(F.col("_w.i") == i, part)).alias(f"q{i}") for i in range(len(shares))])
