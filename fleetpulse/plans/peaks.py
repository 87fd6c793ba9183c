"""What weighed most in each instance's busiest snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.sources.tables import KEYS, SERIES, SNAP_KEY

IO_RATES = ["small_read_bytes_per_sec", "small_write_bytes_per_sec", "large_read_bytes_per_sec", "large_write_bytes_per_sec"]


def busiest_snapshots(vcpu: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` snapshots of each instance with the highest vCPU, ``peak_no`` 1 first; equal ones by ``snap_id``."""
    order = Window.partitionBy(*SERIES).orderBy(F.desc("vcpu"), "snap_id")
    return (vcpu.filter("vcpu is not null").withColumn("peak_no", F.row_number().over(order)).filter(F.col("peak_no") <= k)
            .select(*SNAP_KEY, "peak_no", "end_interval_time", "vcpu"))


def _heaviest(rows: DataFrame, name: str, weight: str) -> DataFrame:
    """Per snapshot, the name with the largest weight (null ones don't compete, equal ones go to the least name)."""
    rows = rows.filter(F.col(weight).isNotNull())
    return (rows.groupBy(*SNAP_KEY).agg(F.min(F.struct((-F.col(weight)).alias("w"), F.col(name).alias("name"))).alias("top"),
                                        F.sum(weight).alias("total"))
            .select(*SNAP_KEY, F.col("top.name").alias(name), (-F.col("top.w")).alias(weight), "total"))


def peak_causes(peaks: DataFrame, sqlstats: DataFrame, events: DataFrame, io: DataFrame) -> DataFrame:
    """For each of ``peaks``, its heaviest statement, wait event and I/O function.

    ``events`` are rows of ``event_deltas``, ``io`` rows of ``io_by_function``. A peak without candidates keeps
    its row, with nulls.
    """
    wanted = peaks.select(*SNAP_KEY)
    statements = (sqlstats.join(wanted, SNAP_KEY, "left_semi").dropDuplicates(KEYS["sqlstats"])
                  .groupBy(*SNAP_KEY, "sql_id").agg(F.sum("elapsed_time_delta").alias("elapsed")))
    share = F.when(F.col("total") != 0, 100 * F.col("elapsed") / F.col("total"))
    sql = _heaviest(statements, "sql_id", "elapsed").select(*SNAP_KEY, "sql_id", share.alias("sql_pct"))
    waits = _heaviest(events.join(wanted, SNAP_KEY, "left_semi"), "event_name", "delta_time_waited_micro").select(
        *SNAP_KEY, "event_name", (F.col("delta_time_waited_micro") / 1_000_000).alias("event_s"))
    rate = sum((F.col(c) for c in IO_RATES[1:]), F.col(IO_RATES[0])).cast("double")
    functions = _heaviest(io.join(wanted, SNAP_KEY, "left_semi").withColumn("io_bytes_per_sec", rate), "function_name",
                          "io_bytes_per_sec").drop("total")
    return (peaks.join(sql, SNAP_KEY, "left").join(waits, SNAP_KEY, "left").join(functions, SNAP_KEY, "left")
            .select(*SERIES, "peak_no", "snap_id", "end_interval_time", "vcpu", "sql_id", "sql_pct", "event_name", "event_s",
                    "function_name", "io_bytes_per_sec"))
