"""Runs of successive rows, found without holding a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.counters import BUCKET, previous_row


def first_rows_of_runs(df: DataFrame, keys: Sequence[str], order: str, bucket: Column, end: str,
                       fields: Sequence[str], starts: Callable[[], Column]) -> DataFrame:
    """The first row of each run within ``keys``, with ``run_end``: the last ``end`` of the run.

    ``starts()`` tells from a row and its predecessor (``prev_<field>``) whether a new run
    begins. ``order`` must be unique and ``end`` must not fall within ``keys``, and ``bucket``
    must not fall in ``order``. Predecessors are looked up bucket by bucket; only the first
    rows, of which there are few, meet in a window over the whole group.
    """
    keys = list(keys)
    rows = previous_row(df.withColumn(BUCKET, bucket), keys, list(dict.fromkeys([order, end, *fields])), order)
    first = rows.filter(F.col(f"prev_{order}").isNull() | starts())
    last = df.groupBy(*keys).agg(F.max(end).alias("_last"))
    following = F.lead(f"prev_{end}").over(Window.partitionBy(*keys).orderBy(order))
    return (first.join(last, keys).withColumn("run_end", F.coalesce(following, F.col("_last")))
            .drop("_last", BUCKET))
