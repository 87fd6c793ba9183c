"""Comparing the rows of a bucket with each other in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_cells(rows: DataFrame, key: list[str], item: Column, limit: int,
               order: list[str]) -> DataFrame:
    """Deal out each bucket of ``rows`` as cells in which every pair meets exactly once.

    Buckets are the groups of equal ``key``; those of one row are dropped. A bucket of
    more than about ``limit`` rows is cut by the hash of ``item`` into parts, and each
    pair of parts becomes a cell of its own (``low``, ``high``; ``part`` says where the
    row belongs). A cell then holds about two parts at most, whatever the bucket's size.
    Rows of a cell are neighbours in one partition, sorted by ``order``.
    """
    sizes = rows.groupBy(*key).agg(F.count("*").alias("bucket_rows")).filter("bucket_rows > 1")
    parts = F.ceil(F.col("bucket_rows") / F.lit(limit)).cast("int")
    dealt = (rows.join(sizes, key)
             .withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64(item), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other"))
             .withColumn("high", F.greatest("part", "other"))
             .drop("bucket_rows", "parts", "other"))
    cell = [*key, "low", "high"]
    return dealt.repartition(*cell).sortWithinPartitions(*cell, *order)


def whole_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no group of equal ``key`` is cut.

    Yields a table with the first row of each of its groups and, at the end, its length.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if not held.num_rows:
            continue
        starts = _starts(held, key)
        if len(starts) > 1:
            yield held.slice(0, starts[-1]).combine_chunks(), starts
            held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held.combine_chunks(), np.append(_starts(held, key), held.num_rows)


def _starts(table: pa.Table, key: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for name in key:
        values = table.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def merge_groups(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of positions ``a`` and ``b`` in ``labels`` (each group's smallest position), in place."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
