"""What backups cost the instances of their database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.timefn import epoch_micros
from fleetpulse.operators.intervals import points_in_intervals
from fleetpulse.sources.tables import SNAP_KEY

SET_TYPES = ("D", "I", "L")
HOUR_US = 3_600_000_000


def backup_runs(backup_files: DataFrame) -> DataFrame:
    """Start and end of every run of a backup job that wrote backup sets: ``dbid, session_id, started_at, ended_at``."""
    return (backup_files.filter(F.col("file_type").isin(*SET_TYPES)).groupBy("dbid", "session_id")
            .agg(F.min("start_time").alias("started_at"), F.max("end_time").alias("ended_at"))
            .filter("started_at < ended_at"))


def backup_load_impact(backup_files: DataFrame, snapshots: DataFrame, vcpu: DataFrame, io: DataFrame,
                       hours_before: int = 6) -> DataFrame:
    """Mean vCPU and I/O of each instance during each backup run, and in the hours before it.

    ``vcpu`` and ``io`` are the rows of ``vcpu_usage`` and ``io_throughput``. A snapshot counts as
    during when its interval and the run overlap, and as before when it ends in the ``hours_before``
    hours up to the start. One row per run and instance with a snapshot during it; means
    are unweighted and leave out missing loads.
    """
    times = snapshots.groupBy(*SNAP_KEY).agg(F.min(epoch_micros("begin_interval_time")).alias("begun"),
                                             F.min(epoch_micros("end_interval_time")).alias("done"))
    loads = (vcpu.select(*SNAP_KEY, "vcpu").join(io.select(*SNAP_KEY, "total_bytes_per_sec"), SNAP_KEY, "full")
             .join(times, SNAP_KEY).withColumn("after_begun", F.col("begun") + 1).filter("begun < done"))
    start, end = epoch_micros("started_at"), epoch_micros("ended_at")
    runs = backup_runs(backup_files).select(
        "*", start.alias("start"), end.alias("end"), (start + 1).alias("after_start"),
        (start - hours_before * HOUR_US + 1).alias("hours_ago"))
    # two intervals overlap exactly when the later start lies inside the other one
    during = (points_in_intervals(loads, runs, ["dbid"], "begun", "start", "end")
              .unionByName(points_in_intervals(runs, loads, ["dbid"], "start", "after_begun", "done")))
    before = points_in_intervals(loads, runs, ["dbid"], "done", "hours_ago", "after_start")
    pairs = during.withColumn("during", F.lit(True)).unionByName(before.withColumn("during", F.lit(False)))

    def mean(load: str, when: str):
        return F.avg(F.when(F.expr(when), F.col(load)))
    return (pairs.groupBy("dbid", "session_id", "instance_number", "started_at", "ended_at")
            .agg(F.max("during").alias("any_during"),
                 mean("vcpu", "during").alias("vcpu_during"), mean("vcpu", "not during").alias("vcpu_before"),
                 mean("total_bytes_per_sec", "during").alias("io_during"),
                 mean("total_bytes_per_sec", "not during").alias("io_before"))
            .filter("any_during").drop("any_during"))
