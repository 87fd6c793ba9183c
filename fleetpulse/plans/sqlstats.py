"""Statement statistics jobs over the pre-differenced ``*_delta`` columns.

These need no lag: each row already holds one interval's work. Copies of a row
are removed on the natural key before summing. The monitoring statement that
holds a large share of all rows is only ever summed with partial (map-side)
aggregation, so its group never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.numeric import round_ratio
from fleetpulse.sources.tables import KEYS, SNAP_KEY, History

MONITOR_SQL_ID = "7gq2kzx0m4t9b"


def _snaps(h: History) -> DataFrame:
    return (h.snapshots.select(*SNAP_KEY, "begin_interval_time", "end_interval_time")
                       .dropDuplicates(SNAP_KEY))


def _stats(h: History, sql_id: str | None = None, instance_number: int | None = None) -> DataFrame:
    df = h.sqlstats
    if sql_id is not None:
        df = df.filter(F.col("sql_id") == sql_id)
    if instance_number is not None:
        df = df.filter(F.col("instance_number") == instance_number)
    return df


def _per_exec(total, executions, scale: int = 1, places: int = 2):
    """round(total / scale / g, places) with g = executions or 1 when 0."""
    g = F.when(executions == 0, F.lit(1)).otherwise(executions)
    return round_ratio(total, g, places, 1, scale)


def _per_exec_eps(total, executions, places: int = 2):
    """round(total / (executions + 0.0001), places), exactly."""
    return round_ratio(total, executions.cast("long") * F.lit(10_000) + F.lit(1), places, 10_000)


def sql_history(h: History, sql_id: str = MONITOR_SQL_ID, instance_number: int = 1) -> DataFrame:
    """Per snapshot with executions: plan, cost, work done and seconds per execution."""
    s = (_stats(h, sql_id, instance_number).filter(F.col("executions_delta") > 0)
         .dropDuplicates(KEYS["sqlstats"]).join(_snaps(h), SNAP_KEY))
    secs = round_ratio(F.col("elapsed_time_delta"), F.col("executions_delta"), 0, 1, 1_000_000)
    return s.select("dbid", "instance_number", "snap_id", "plan_hash_value", "optimizer_cost",
                    "begin_interval_time", "end_interval_time", "executions_delta",
                    "disk_reads_delta", "sorts_delta", "rows_processed_delta", "cpu_time_delta",
                    secs.alias("secs_per_exec"))


def sql_plan_efficiency(h: History, sql_id: str = MONITOR_SQL_ID) -> DataFrame:
    """Per snapshot, instance, plan and profile: executions and per-execution work."""
    s = (_stats(h, sql_id).dropDuplicates(KEYS["sqlstats"]).join(_snaps(h), SNAP_KEY))
    g = (s.groupBy(*SNAP_KEY, "begin_interval_time", "end_interval_time", "plan_hash_value",
                   "sql_profile")
          .agg(F.sum("executions_delta").alias("executions"),
               F.sum("rows_processed_delta").alias("_rows"),
               F.sum("disk_reads_delta").alias("_reads"),
               F.sum("buffer_gets_delta").alias("_gets"),
               F.sum("cpu_time_delta").alias("_cpu"),
               F.sum("elapsed_time_delta").alias("_ela")))
    e = F.col("executions")
    return g.select(
        *SNAP_KEY, "begin_interval_time", "end_interval_time", "plan_hash_value", "sql_profile",
        "executions",
        _per_exec(F.col("_rows"), e).alias("rows_per_exec"),
        _per_exec_eps(F.col("_reads"), e).alias("phys_reads_per_exec"),
        _per_exec_eps(F.col("_gets"), e).alias("gets_per_exec"),
        _per_exec(F.col("_cpu"), e, 1_000_000).alias("cpu_s_per_exec"),
        _per_exec(F.col("_ela"), e, 1_000_000).alias("elapsed_s_per_exec"))


def sql_io_profile(h: History, sql_id: str = MONITOR_SQL_ID, instance_number: int = 1) -> DataFrame:
    """Per snapshot, cost, plan and profile on one instance: I/O and time per execution."""
    s = (_stats(h, sql_id, instance_number).dropDuplicates(KEYS["sqlstats"])
         .join(_snaps(h), SNAP_KEY))
    g = (s.groupBy("dbid", "snap_id", "begin_interval_time", "end_interval_time",
                   "optimizer_cost", "plan_hash_value", "sql_profile")
          .agg(F.sum("executions_delta").alias("executions"),
               F.sum("physical_read_bytes_delta").alias("_prb"),
               F.sum("fetches_delta").alias("_fetch"),
               F.sum("cell_uncompressed_bytes_delta").alias("_cell"),
               F.sum("cpu_time_delta").alias("_cpu"),
               F.sum("elapsed_time_delta").alias("_ela")))
    e = F.col("executions")
    return g.select(
        "dbid", "snap_id", "begin_interval_time", "end_interval_time", "optimizer_cost",
        "plan_hash_value", "sql_profile", "executions",
        _per_exec(F.col("_prb"), e, 1_048_576).alias("mib_read_per_exec"),
        _per_exec_eps(F.col("_fetch"), e).alias("fetches_per_exec"),
        _per_exec_eps(F.col("_cell"), e).alias("cell_bytes_per_exec"),
        _per_exec(F.col("_cpu"), e, 1_000_000).alias("cpu_s_per_exec"),
        _per_exec(F.col("_ela"), e, 1_000_000).alias("elapsed_s_per_exec"))


def top_sql_by_elapsed(h: History, k: int = 10) -> DataFrame:
    """Per database, the k statements with the most total elapsed time."""
    s = h.sqlstats.dropDuplicates(KEYS["sqlstats"])
    per_sql = (s.groupBy("dbid", "sql_id")
                .agg(F.sum("elapsed_time_delta").alias("_ela"),
                     F.sum("cpu_time_delta").alias("_cpu"),
                     F.sum("executions_delta").alias("executions")))
    w = Window.partitionBy("dbid").orderBy(F.col("_ela").desc_nulls_last(), F.col("sql_id").asc())
    return (per_sql.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                   .select("dbid", F.col("rank").cast("int").alias("rank"), "sql_id", "executions",
                           round_ratio(F.col("_ela"), F.lit(1_000_000), 2).alias("elapsed_s"),
                           round_ratio(F.col("_cpu"), F.lit(1_000_000), 2).alias("cpu_s")))


def sql_plan_changes(h: History) -> DataFrame:
    """Statements with more than one plan in a database, with per-plan figures."""
    return plan_figures(h).withColumn(
        "elapsed_s_per_exec", _per_exec(F.col("elapsed_us"), F.col("executions"), 1_000_000)).drop("elapsed_us")


def plan_figures(h: History) -> DataFrame:
    """The rows of ``sql_plan_changes`` with unrounded seconds per execution, and ``elapsed_us``."""
    s = h.sqlstats.dropDuplicates(KEYS["sqlstats"]).join(_snaps(h), SNAP_KEY)
    per_plan = (s.groupBy("dbid", "sql_id", "plan_hash_value")
                 .agg(F.count("*").alias("n_snapshots"),
                      F.sum("executions_delta").alias("executions"),
                      F.sum("elapsed_time_delta").alias("_ela"),
                      F.min("end_interval_time").alias("first_seen"),
                      F.max("end_interval_time").alias("last_seen")))
    w = Window.partitionBy("dbid", "sql_id")
    return (per_plan.withColumn("_plans", F.count("*").over(w)).filter(F.col("_plans") >= 2)
                    .select("dbid", "sql_id", "plan_hash_value", "n_snapshots", "executions",
                            F.try_divide(F.col("_ela") / 1_000_000, F.col("executions"))
                            .alias("elapsed_s_per_exec"),
                            "first_seen", "last_seen", F.col("_ela").alias("elapsed_us")))


def sql_plan_regressions(changes: DataFrame, factor: float = 2.0) -> DataFrame:
    """Statements whose latest plan (the one seen last) runs at least ``factor`` times
    slower per execution than the best of their other plans. ``changes`` should hold
    unrounded figures, as many statements take less than a hundredth of a second.

    Built on ``plan_figures`` rows, which are already one per statement and plan,
    so every step is a small aggregate or join on (dbid, sql_id).
    """
    keys = ["dbid", "sql_id"]
    latest = (changes.groupBy(*keys)
              .agg(F.max_by("plan_hash_value", "last_seen").alias("latest_plan")))
    rows = changes.join(latest, keys)
    current = (rows.filter(F.col("plan_hash_value") == F.col("latest_plan"))
               .select(*keys, "latest_plan",
                       F.col("elapsed_s_per_exec").alias("latest_s_per_exec")))
    others = (rows.filter(F.col("plan_hash_value") != F.col("latest_plan"))
              .groupBy(*keys)
              .agg(F.min_by("plan_hash_value", "elapsed_s_per_exec").alias("best_plan"),
                   F.min("elapsed_s_per_exec").alias("best_s_per_exec")))
    ratio = F.try_divide(F.col("latest_s_per_exec"), F.col("best_s_per_exec"))
    return (current.join(others, keys)
                   .withColumn("slowdown", F.round(ratio, 2)).filter(ratio >= factor))
