"""Removal of chosen snapshot ranges from all history tables at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.timefn import ntz
from fleetpulse.plans.history import FACT_TABLES
from fleetpulse.session import materialize
from fleetpulse.sources.versions import SNAPS_PER_PART, VersionedTables, new_version

PART_KEY = ["table_name", "version", "dbid", "part"]


def ranges_of_day(snapshots: DataFrame, day: str) -> DataFrame:
    """Per database, the lowest to the highest snapshot that ended on ``day``: ``dbid, low, high``."""
    end = F.col("end_interval_time")
    inside = (end >= ntz(f"{day} 00:00:00")) & (end < F.timestamp_add("DAY", F.lit(1), ntz(f"{day} 00:00:00")))
    return snapshots.filter(inside).groupBy("dbid").agg(F.min("snap_id").alias("low"), F.max("snap_id").alias("high"))


def purge_ranges(store: VersionedTables, ranges: DataFrame) -> DataFrame:
    """Remove all rows whose ``snap_id`` lies in a range (``dbid, low, high``, bounds included) of their database.

    Only partitions that lose rows are rewritten, or dropped when they lose all. Returns per table and
    database ``rows_before, rows_removed, rows_after``. Ranges may overlap; purging them again removes nothing.
    """
    number, _ = store.latest()
    partitions = materialize(store.partitions(), "partitions")
    touched = (partitions.join(ranges, "dbid")
               .filter((F.col("low") < (F.col("part") + 1) * SNAPS_PER_PART) & (F.col("high") >= F.col("part") * SNAPS_PER_PART))
               .groupBy(*PART_KEY, "rows").agg(F.collect_list(F.struct("low", "high")).alias("ranges")))
    gone = F.exists("ranges", lambda r: F.col("snap_id").between(r["low"], r["high"]))
    lost = [store.stored(t, touched).groupBy(*PART_KEY, "rows").agg(F.count_if(gone).alias("removed")) for t in FACT_TABLES]
    losses = materialize(reduce(DataFrame.unionByName, lost).filter("removed > 0"), "losses")
    if losses.limit(1).count():
        version = new_version()
        shrunk = touched.join(losses.filter("removed < rows").select(*PART_KEY), PART_KEY, "left_semi")
        kept = [store.write(t, store.stored(t, shrunk).filter(~gone).drop(*PART_KEY[:2], "part", "rows", "ranges"), version)
                for t in FACT_TABLES]
        untouched = partitions.join(losses, PART_KEY, "left_anti")
        store.publish(reduce(DataFrame.unionByName, kept, untouched), after=number)
    before = partitions.groupBy("table_name", "dbid").agg(F.sum("rows").alias("rows_before"))
    removed = losses.groupBy("table_name", "dbid").agg(F.sum("removed").alias("removed"))
    count = F.coalesce("removed", F.lit(0))
    return before.join(removed, ["table_name", "dbid"], "left").select(
        "table_name", "dbid", "rows_before", count.alias("rows_removed"), (F.col("rows_before") - count).alias("rows_after"))


def import_history(store: VersionedTables, tables: dict[str, DataFrame]) -> None:
    """Store the history tables as the first state of ``store``."""
    version = new_version()
    parts = [store.write(name, rows, version) for name, rows in tables.items()]
    store.publish(reduce(DataFrame.unionByName, parts), after=0)
