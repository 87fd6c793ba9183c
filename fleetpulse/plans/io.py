"""I/O and redo jobs: throughput per snapshot, per function and file type,
weekly profiles, redo rates and daily volumes, and peak logical reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.numeric import round_ratio, to_cents
from fleetpulse.functions.timefn import (boundary_seconds, days_before, elapsed_micros,
                                         weekday_name, weekday_number)
from fleetpulse.operators.counters import (counter_rows, join_kept, kept_snapshots,
                                           long_deltas, pivot_present, previous_row,
                                           snapshot_counter_deltas)
from fleetpulse.plans.labels import with_instance
from fleetpulse.sources.tables import INCARNATION, SERIES, SNAP_KEY, History

READ_BYTES = "physical read total bytes"
WRITE_BYTES = "physical write total bytes"
REDO = "redo size"
LOGICAL_READS = "logical read bytes from cache"
LABELLED = ["dbid", "instance_number", "host_name", "instance_name", "snap_id",
            "end_interval_time"]
IO_COUNTERS = ["small_read_megabytes", "small_write_megabytes", "large_read_megabytes",
               "large_write_megabytes", "small_read_reqs", "small_write_reqs",
               "large_read_reqs", "large_write_reqs"]
_DEC = "decimal(38,0)"
_MICROS = 1_000_000


def _t_us():
    return elapsed_micros("begin_interval_time", "end_interval_time")


def _per_second(delta_col, places: int, factor: int = 1):
    """delta x factor / t rounded, with t in seconds with fractions."""
    return round_ratio(delta_col, _t_us(), places, _MICROS * factor)


def io_throughput(h: History, as_of: str = "2026-03-31 00:00:00", days: float = 30) -> DataFrame:
    """Physical read, write and total bytes per second per instance and snapshot."""
    snaps = kept_snapshots(h.snapshots, since=days_before(as_of, days))
    d = snapshot_counter_deltas(h.stat_values, snaps, [READ_BYTES, WRITE_BYTES])
    d = d.filter(F.col("c0").isNotNull() & F.col("c1").isNotNull())
    out = d.select(
        "*",
        _per_second(F.col("d0"), 0).alias("read_bytes_per_sec"),
        _per_second(F.col("d1"), 0).alias("write_bytes_per_sec"),
        _per_second(F.col("d0") + F.col("d1"), 2).alias("total_bytes_per_sec"))
    return (with_instance(out, h.instances)
            .select(*LABELLED, "read_bytes_per_sec", "write_bytes_per_sec", "total_bytes_per_sec"))


def _io_by(h: History, category: str, as_of: str, days: float) -> DataFrame:
    snaps = kept_snapshots(h.snapshots, since=days_before(as_of, days))
    facts = join_kept(h.iostat.filter(F.col(category).isNotNull())
                      .select(*SNAP_KEY, category, *IO_COUNTERS), snaps)
    # Sum each counter over the other category; NULL if any summand is NULL.
    sums = [F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).alias(c) for c in IO_COUNTERS]
    per_cat = (facts
               .groupBy(*SNAP_KEY, "startup_time", "begin_interval_time", "end_interval_time",
                        category, "_bucket")
               .agg(*sums))
    d = long_deltas(per_cat, IO_COUNTERS, extra_keys=[category])
    deltas = [F.col(f"delta_{c}") for c in IO_COUNTERS]
    all_present = deltas[0].isNotNull()
    for c in deltas[1:]:
        all_present = all_present & c.isNotNull()
    d = d.filter(all_present)
    rates = []
    for c in IO_COUNTERS:
        unit = c.rsplit("_", 1)[1]
        op = c.rsplit("_", 1)[0]
        if unit == "megabytes":
            rates.append(_per_second(F.col(f"delta_{c}"), 0, 1_048_576)
                         .alias(f"{op}_bytes_per_sec"))
    for c in IO_COUNTERS:
        unit = c.rsplit("_", 1)[1]
        op = c.rsplit("_", 1)[0]
        if unit == "reqs":
            rates.append(_per_second(F.col(f"delta_{c}"), 2).alias(f"{op}_reqs_per_sec"))
    out = d.select(*SNAP_KEY, "startup_time", "end_interval_time", category, *rates)
    return with_instance(out, h.instances).select(
        *LABELLED, category,
        "small_read_bytes_per_sec", "small_write_bytes_per_sec",
        "large_read_bytes_per_sec", "large_write_bytes_per_sec",
        "small_read_reqs_per_sec", "small_write_reqs_per_sec",
        "large_read_reqs_per_sec", "large_write_reqs_per_sec")


def io_by_function(h: History, as_of: str = "2026-03-31 00:00:00", days: float = 30) -> DataFrame:
    """Small/large read/write throughput and request rates per I/O function."""
    return _io_by(h, "function_name", as_of, days)


def io_by_filetype(h: History, as_of: str = "2026-03-31 00:00:00", days: float = 1) -> DataFrame:
    """Small/large read/write throughput and request rates per file type."""
    return _io_by(h, "filetype_name", as_of, days)


def weekly_profile(h: History, names: list[str]) -> DataFrame:
    """Summed per-second rates by weekday and hour of interval start, clean snapshots.

    Each non-NULL delta contributes delta / s, where s is the whole seconds of the
    interval after truncating both ends to the second (intervals with s <= 0 are
    skipped). Deltas of intervals of equal length are summed as integers and divided
    once, so neither the order nor the number of rows changes the rounded result.
    """
    snaps = kept_snapshots(h.snapshots, clean=True)
    d = snapshot_counter_deltas(h.stat_values, snaps, names)
    s = boundary_seconds("begin_interval_time", "end_interval_time")
    deltas = F.array(*[F.col(f"d{i}") for i in range(len(names))])
    contrib = (d.select("begin_interval_time", s.alias("s"), F.explode(deltas).alias("delta"))
                .filter(F.col("delta").isNotNull() & (F.col("s") > 0)))
    slot = ["weekday", "weekday_no", "hour"]
    lengths = (contrib.groupBy(weekday_name("begin_interval_time").alias("weekday"),
                               weekday_number("begin_interval_time").alias("weekday_no"),
                               F.hour("begin_interval_time").alias("hour"), "s")
               .agg(F.sum(F.col("delta").cast("decimal(28,0)")).alias("delta"), F.count("*").alias("n")))
    rate = F.col("delta").cast(_DEC) / F.col("s").cast(_DEC)
    grouped = lengths.groupBy(*slot).agg(F.sum(rate).alias("total"), F.sum("n").alias("n"))
    return grouped.select("weekday", "weekday_no", F.col("hour").cast("int").alias("hour"),
                          F.round(F.col("total"), 0).cast("double").alias("bytes_per_sec"), "n")


def io_weekly_profile(h: History) -> DataFrame:
    """Weekly profile of read plus write bytes per second."""
    return weekly_profile(h, [READ_BYTES, WRITE_BYTES])


def write_weekly_profile(h: History) -> DataFrame:
    """Weekly profile of write bytes per second."""
    return weekly_profile(h, [WRITE_BYTES])


def redo_weekly_profile(h: History) -> DataFrame:
    """Weekly profile of redo bytes per second."""
    return weekly_profile(h, [REDO])


def _one_counter(h: History, snaps: DataFrame, name: str) -> DataFrame:
    facts = join_kept(counter_rows(h.stat_values, [name]), snaps)
    return pivot_present(facts, [name]).withColumn("value", F.col("c0.v")).drop("c0")


def redo_rate(h: History) -> DataFrame:
    """Redo bytes per second on each pair of consecutive snapshots of one incarnation."""
    rows = _one_counter(h, kept_snapshots(h.snapshots), REDO)
    rows = (previous_row(rows, INCARNATION, ["snap_id", "value"])
            .filter(F.col("prev_snap_id") == F.col("snap_id") - 1))
    out = rows.select(
        "*",
        round_ratio(_t_us(), F.lit(_MICROS), 0).cast("int").alias("snap_interval_s"),
        _per_second(F.col("value") - F.col("prev_value"), 2).alias("redo_bytes_per_sec"))
    return (with_instance(out, h.instances)
            .select(*LABELLED, "snap_interval_s", "redo_bytes_per_sec"))


def redo_daily(h: History, as_of: str = "2026-03-31 00:00:00", days: float = 90) -> DataFrame:
    """Redo bytes generated per instance and calendar day of interval start."""
    snaps = kept_snapshots(h.snapshots, since=days_before(as_of, days))
    d = snapshot_counter_deltas(h.stat_values, snaps, [REDO])
    return (d.groupBy(*SERIES, F.to_date("begin_interval_time").alias("day"))
             .agg(F.sum("d0").alias("redo_bytes")))


def peak_logical_reads(h: History, as_of: str = "2026-03-31 00:00:00", days: float = 90,
                       instance_number: int = 1, k: int = 1,
                       descending: bool = True) -> DataFrame:
    """Per database, the k snapshots of one instance with the largest (or smallest)
    increase in logical read bytes from cache.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so a database with many snapshots sends only k rows per task.
    """
    snaps = kept_snapshots(h.snapshots.filter(F.col("instance_number") == instance_number),
                           since=days_before(as_of, days))
    d = snapshot_counter_deltas(h.stat_values, snaps, [LOGICAL_READS])
    order = F.col("d0").desc_nulls_last() if descending else F.col("d0").asc_nulls_last()
    w = Window.partitionBy("dbid").orderBy(order, F.col("snap_id").asc())
    return (d.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
             .select("dbid", "instance_number", "snap_id", "begin_interval_time",
                     "end_interval_time", F.col("d0").alias("delta_bytes")))


def io_series(throughput: DataFrame) -> DataFrame:
    """Daily per-instance total bytes per second, leaving out intervals without a read rate."""
    t = throughput.dropDuplicates(SNAP_KEY).filter(F.col("read_bytes_per_sec").isNotNull())
    cents = F.sum(to_cents(F.col("total_bytes_per_sec")))
    return (t.groupBy(F.to_date("end_interval_time").alias("day"), *SERIES)
             .agg(F.max_by("instance_name", "end_interval_time").alias("instance_name"),
                  (cents / F.lit(100.0)).alias("total_bytes_per_sec"),
                  F.count("*").alias("n")))
