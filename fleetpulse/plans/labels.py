"""Attaching incarnation labels (host and instance names) to per-snapshot results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.sources.tables import INCARNATION, SERIES


def incarnations(instances: DataFrame) -> DataFrame:
    """One row per (dbid, instance_number, startup_time); copies collapse."""
    return (instances.select(*INCARNATION, "host_name", "instance_name", "db_name", "version")
                     .dropDuplicates(INCARNATION))


def with_instance(df: DataFrame, instances: DataFrame) -> DataFrame:
    """Inner join on the full incarnation key; rows without a matching incarnation drop.

    The incarnation table holds one row per instance start, orders of magnitude
    smaller than any fact table; Spark's size-checked auto-broadcast (static
    estimate, then adaptive runtime statistics) decides whether to broadcast it.
    """
    labels = incarnations(instances).select(*INCARNATION, "host_name", "instance_name")
    return df.join(labels, INCARNATION, "inner")


def latest_incarnation(instances: DataFrame) -> DataFrame:
    """Per (dbid, instance_number), the row of its latest startup."""
    latest = F.max(F.struct("startup_time", "db_name", "host_name", "instance_name",
                            "version")).alias("r")
    return (instances.groupBy(*SERIES).agg(latest)
                     .select(*SERIES, "r.startup_time", "r.db_name", "r.host_name",
                             "r.instance_name", "r.version"))
