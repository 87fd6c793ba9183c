"""Declared result layouts of vCPU and redo rates, and the tagged-line rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numeric import round_ratio
from fleetpulse.functions.timefn import format_minute, text_part
from fleetpulse.plans import cpu
from fleetpulse.sources.sinks import (KeyedLayout, plain_decimal, tagged_line, violations,
                                      write_keyed)
from fleetpulse.sources.tables import History

# Result table of vCPU rates: strings hold at most 25 characters, every column
# but the doubles is required, and a host, instance and snapshot pair is unique.
VCPU_RESULT = KeyedLayout(
    key=["hostname", "instance", "begin_snap", "end_snap"],
    not_null=["hostname", "instance", "begin_snap", "end_snap", "snap_interval_ms", "snap_date"],
    max_length={"hostname": 25, "instance": 25, "snap_date": 25})

# Result table of redo rates, keyed by host, instance and ending snapshot.
REDO_RESULT = KeyedLayout(
    key=["hostname", "instance", "end_snap"],
    not_null=["hostname", "instance", "dbid", "end_snap", "snap_date", "snap_interval_s"],
    max_length={"hostname": 25, "instance": 25, "snap_date": 14})


def vcpu_result_rows(h: History, as_of: str = "2026-03-31 00:00:00",
                     days: float = 90) -> DataFrame:
    """vcpu_usage rows in the declared result layout."""
    v = cpu.vcpu_with_pairs(h, as_of, days)
    return v.select(
        F.substring_index(F.col("host_name"), ".", 1).alias("hostname"),
        F.col("instance_name").alias("instance"),
        "begin_snap", F.col("snap_id").alias("end_snap"),
        round_ratio(F.col("interval_us"), F.lit(1000), 0).cast("int").alias("snap_interval_ms"),
        format_minute("end_interval_time").alias("snap_date"),
        "vcpu",
        round_ratio(F.col("db_time_delta"), F.lit(60_000_000), 2).alias("dbtime_min"))


def store_vcpu_results(h: History, as_of: str = "2026-03-31 00:00:00", days: float = 90,
                       result_path: str | None = None,
                       violations_path: str | None = None) -> DataFrame:
    """Rows that break none of the result table's rules; when paths are given, the
    accepted rows and the violations (with the broken rule) are written there."""
    rows = vcpu_result_rows(h, as_of, days)
    if result_path and violations_path:
        return write_keyed(rows, VCPU_RESULT, result_path, violations_path)
    return violations(rows, VCPU_RESULT).filter(F.col("broken_rule").isNull()).drop("broken_rule")


def redo_result_rows(redo: DataFrame) -> DataFrame:
    """redo_rate rows in the declared redo result layout (rate in MiB per second)."""
    return redo.select(
        F.substring_index(F.col("host_name"), ".", 1).alias("hostname"),
        F.col("instance_name").alias("instance"), "dbid",
        F.col("snap_id").alias("end_snap"),
        F.regexp_replace(text_part("end_interval_time", 19), "[^0-9]", "").alias("snap_date"),
        "snap_interval_s",
        (F.col("redo_bytes_per_sec") / F.lit(1_048_576.0)).alias("redo_mo_s"))


def vcpu_tagged_lines(vcpu: DataFrame, tag: str = "krn") -> DataFrame:
    """One marker-tagged comma-separated line per vCPU row."""
    fields = [F.col("host_name"), F.col("instance_number"), F.col("snap_id"),
              F.col("instance_name"), format_minute("end_interval_time"),
              plain_decimal(F.col("vcpu"))]
    return vcpu.select(tagged_line(tag, fields).alias("line"))
