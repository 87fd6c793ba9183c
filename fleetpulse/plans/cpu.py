"""CPU usage jobs: vCPU per snapshot, CPU minutes, foreground CPU rates, host CPU.

All rates come from restart-aware counter deltas (see
:mod:`fleetpulse.operators.counters`) divided by the exact interval length and
rounded half away from zero on the exact quotient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.numeric import as_fraction, round_ratio, to_cents
from fleetpulse.functions.timefn import days_before, elapsed_micros, epoch_micros, hours_since
from fleetpulse.operators.counters import (counter_rows, join_kept, kept_snapshots,
                                           pivot_present, previous_present, previous_row,
                                           snapshot_counter_deltas)
from fleetpulse.plans.labels import with_instance
from fleetpulse.sources.tables import INCARNATION, SERIES, SNAP_KEY, History

DB_CPU = "DB CPU"
BG_CPU = "background cpu time"
DB_TIME = "DB time"
LABELLED = ["dbid", "instance_number", "host_name", "instance_name", "snap_id",
            "end_interval_time"]


def _t_us():
    return elapsed_micros("begin_interval_time", "end_interval_time")


GAP_POLICIES = ("keep", "span", "drop")


def _cpu_pair(h: History, as_of: str | None, days: float | None, clean: bool,
              gap_policy: str = "keep") -> DataFrame:
    """Per kept snapshot, the deltas ``d0`` (DB CPU) and ``d1`` (background CPU) and the
    divisor ``t_us``.

    ``gap_policy`` decides what a removed snapshot does to the next row: 'keep' divides
    the delta (which then spans both intervals) by the row's own interval; 'span'
    divides it by the time since the previous kept snapshot ended; 'drop' leaves out
    rows whose previous kept snapshot is not the directly preceding snapshot id.
    """
    if gap_policy not in GAP_POLICIES:
        raise ValueError(f"gap_policy must be one of {GAP_POLICIES}")
    since = days_before(as_of, days) if as_of is not None and days is not None else None
    snaps = kept_snapshots(h.snapshots, since=since, clean=clean)
    if gap_policy == "keep":
        d = snapshot_counter_deltas(h.stat_values, snaps, [DB_CPU, BG_CPU])
        return (d.filter(F.col("d0").isNotNull() & F.col("d1").isNotNull())
                 .withColumn("t_us", _t_us()))
    facts = join_kept(counter_rows(h.stat_values, [DB_CPU, BG_CPU]), snaps)
    wide = pivot_present(facts, [DB_CPU, BG_CPU])
    # the DB CPU struct also carries its snapshot id and end, to see where the pair starts
    wide = wide.withColumn("c0", F.when(F.col("c0").isNotNull(), F.struct(
        F.col("c0.v").alias("v"), F.col("snap_id").alias("s"),
        F.col("end_interval_time").alias("e"))))
    d = previous_present(wide, INCARNATION, ["c0", "c1"])
    d = (d.withColumn("d0", F.col("c0.v") - F.col("p_c0.v"))
          .withColumn("d1", F.col("c1.v") - F.col("p_c1.v"))
          .filter(F.col("d0").isNotNull() & F.col("d1").isNotNull()))
    if gap_policy == "drop":
        return (d.filter(F.col("p_c0.s") == F.col("snap_id") - 1)
                 .withColumn("t_us", _t_us()))
    return d.withColumn("t_us", elapsed_micros(F.col("p_c0.e"), F.col("end_interval_time")))


def vcpu_usage(h: History, as_of: str = "2026-03-31 00:00:00", days: float = 90,
               uplift: float = 1.1, clean: bool = True, gap_policy: str = "keep") -> DataFrame:
    """Virtual CPUs used per instance and snapshot.

    vcpu = (delta 'DB CPU' + delta 'background cpu time') x uplift / elapsed microseconds,
    over snapshots that begin after ``as_of - days`` (and, when ``clean``, have no
    errors). A row needs both deltas; a zero-length interval gives NULL. See
    ``_cpu_pair`` for ``gap_policy``.
    """
    num, den = as_fraction(uplift)
    d = _cpu_pair(h, as_of, days, clean, gap_policy)
    vcpu = round_ratio(F.col("d0") + F.col("d1"), F.col("t_us"), 2, num, den)
    return with_instance(d.withColumn("vcpu", vcpu), h.instances).select(*LABELLED, "vcpu")


def cpu_minutes_per_hour(h: History, as_of: str = "2026-03-31 00:00:00",
                         days: float = 7) -> DataFrame:
    """CPU minutes used per hour of interval (foreground plus background), clean snapshots."""
    d = _cpu_pair(h, as_of, days, clean=True)
    value = round_ratio(F.col("d0") + F.col("d1"), _t_us(), 2, 60)
    return (with_instance(d.withColumn("cpu_minutes_per_hour", value), h.instances)
            .select(*LABELLED, "cpu_minutes_per_hour"))


def _single_counter(stat_values: DataFrame, snaps: DataFrame, name: str,
                    stat_class: str | None = None) -> DataFrame:
    """One row per kept snapshot having the counter: snapshot columns plus ``value``."""
    facts = join_kept(counter_rows(stat_values, [name], stat_class), snaps)
    return pivot_present(facts, [name]).withColumn("value", F.col("c0.v")).drop("c0")


def db_cpu_adjacent(h: History) -> DataFrame:
    """Foreground CPU seconds per second on pairs of consecutive clean snapshots.

    A pair never spans a restart or a missing snapshot id; a NULL value on either
    side makes the difference -1 (which rounds to 0).
    """
    snaps = kept_snapshots(h.snapshots, clean=True)
    rows = _single_counter(h.stat_values, snaps, DB_CPU)
    rows = (previous_row(rows, INCARNATION, ["snap_id", "value"])
            .filter(F.col("prev_snap_id") == F.col("snap_id") - 1))
    diff = F.coalesce(F.col("value") - F.col("prev_value"), F.lit(-1))
    rate = round_ratio(diff, _t_us(), 2)
    return (with_instance(rows.withColumn("db_cpu_per_sec", rate), h.instances)
            .select(*LABELLED, "db_cpu_per_sec"))


def db_cpu_rate(h: History) -> DataFrame:
    """Foreground CPU seconds per second for every snapshot; first of an incarnation is NULL."""
    snaps = kept_snapshots(h.snapshots)
    d = snapshot_counter_deltas(h.stat_values, snaps, [DB_CPU])
    rate = round_ratio(F.col("d0"), _t_us(), 2)
    return (with_instance(d.withColumn("db_cpu_per_sec", rate), h.instances)
            .select(*LABELLED, "db_cpu_per_sec"))


def os_cpu_counters(h: History) -> DataFrame:
    """Raw cumulative BUSY_TIME and IDLE_TIME per host, instance and snapshot."""
    snaps = kept_snapshots(h.snapshots)
    facts = (counter_rows(h.stat_values, ["BUSY_TIME", "IDLE_TIME"], "osstat")
             .join(snaps, SNAP_KEY)
             .dropDuplicates(SNAP_KEY + ["stat_name"]))
    return (with_instance(facts, h.instances)
            .select(*LABELLED, "stat_name", "value"))


def os_cpu_busy_pct(h: History) -> DataFrame:
    """Host CPU busy percentage from busy and idle counter deltas, clean snapshots."""
    snaps = kept_snapshots(h.snapshots, clean=True)
    d = snapshot_counter_deltas(h.stat_values, snaps, ["BUSY_TIME", "IDLE_TIME"], "osstat")
    total = F.col("d0") + F.col("d1")
    d = d.filter(F.col("d0").isNotNull() & F.col("d1").isNotNull() & (total > 0))
    pct = round_ratio(F.col("d0"), total, 2, 100)
    return (with_instance(d.withColumn("busy_pct", pct), h.instances)
            .select(*LABELLED, "busy_pct"))


def cluster_cpu_series(vcpu: DataFrame) -> DataFrame:
    """Per database and snapshot, vCPU summed over its instances where all of them report.

    A database's members are the instance numbers it has anywhere in ``vcpu``.
    The member count comes from a two-level aggregate (distinct pairs, then a
    count per database), so no task ever holds one database's full series.
    """
    v = vcpu.dropDuplicates(SNAP_KEY)
    members = (v.select("dbid", "instance_number").distinct()
                .groupBy("dbid").agg(F.count("*").cast("int").alias("n_instances")))
    per_snap = (v.groupBy("dbid", "snap_id")
                 .agg(F.count("*").alias("n_rows"),
                      F.sum(to_cents(F.col("vcpu"))).alias("cents"),
                      F.min_by("end_interval_time", "instance_number").alias("end_interval_time")))
    return (per_snap.join(members, "dbid")
            .filter(F.col("n_rows") == F.col("n_instances"))
            .select("dbid", "snap_id", "end_interval_time",
                    (F.col("cents") / F.lit(100.0)).alias("vcpu"), "n_instances"))


TREND_ORIGIN = "2026-01-01 00:00:00"


def local_linear_trend(df: DataFrame, keys: list[str], half_width_hours: float = 6,
                       origin: str = TREND_ORIGIN, time_col: str = "end_interval_time",
                       y: str = "vcpu", bucket_days: float = 7) -> DataFrame:
    """Add ``trend``: the least-squares line of ``y`` on time, fitted to the points within
    ``half_width_hours`` either side (bounds included) and evaluated at the row's time.

    If every time in the window is equal, the trend is the window mean of ``y``.
    A long series is split into time buckets of ``bucket_days``; rows within the
    half-width of a bucket edge are copied into the neighbouring bucket as
    context only, so every window is complete inside one bucket and no task holds
    more than a bucket of one series.
    """
    half_us = int(round(half_width_hours * 3_600_000_000))
    span = int(round(bucket_days * 86_400_000_000))
    if span <= 2 * half_us:
        raise ValueError("bucket_days must exceed twice the half width")
    t = epoch_micros(time_col)
    b = F.floor(t / F.lit(span)).cast("long")
    copies = F.array(
        F.struct(b.alias("b"), F.lit(True).alias("own")),
        F.when(t - b * F.lit(span) <= F.lit(half_us),
               F.struct((b - 1).alias("b"), F.lit(False).alias("own"))),
        F.when((b + 1) * F.lit(span) - t <= F.lit(half_us),
               F.struct((b + 1).alias("b"), F.lit(False).alias("own"))))
    out = (df.withColumn("_t", t).withColumn("_x", hours_since(time_col, origin))
             .withColumn("_c", F.explode(F.filter(copies, lambda c: c.isNotNull()))))
    w = (Window.partitionBy(*keys, F.col("_c.b")).orderBy("_t")
         .rangeBetween(-half_us, half_us))
    slope = F.regr_slope(F.col(y), F.col("_x")).over(w)
    intercept = F.regr_intercept(F.col(y), F.col("_x")).over(w)
    mean = F.avg(F.col(y)).over(w)
    out = (out.withColumn("_b", slope).withColumn("_a", intercept).withColumn("_m", mean)
              .filter(F.col("_c.own"))
              .withColumn("trend", F.when(F.col("_b").isNull(), F.col("_m"))
                          .otherwise(F.col("_a") + F.col("_b") * F.col("_x"))))
    return out.drop("_t", "_x", "_c", "_b", "_a", "_m")


def cpu_trend(vcpu: DataFrame) -> DataFrame:
    """Smoothed vCPU per instance: local straight-line fit within six hours either side."""
    v = vcpu.dropDuplicates(SNAP_KEY)
    return (local_linear_trend(v, SERIES)
            .select("dbid", "instance_number", "snap_id", "end_interval_time", "vcpu", "trend"))


def cluster_cpu_trend(cluster: DataFrame) -> DataFrame:
    """Smoothed cluster vCPU per database."""
    c = cluster.dropDuplicates(["dbid", "snap_id"])
    return (local_linear_trend(c, ["dbid"])
            .select("dbid", "snap_id", "end_interval_time", "vcpu", "trend"))


def vcpu_daily_peak(vcpu: DataFrame, h: History) -> DataFrame:
    """Per instance and day: peak and mean vCPU, and the peak as a share of host CPUs."""
    v = (vcpu.dropDuplicates(SNAP_KEY).filter(F.col("vcpu").isNotNull())
             .withColumn("day", F.to_date("end_interval_time")))
    daily = (v.groupBy(*SERIES, "day")
              .agg(F.count("*").alias("n"), F.max("vcpu").alias("peak_vcpu"),
                   F.sum(to_cents(F.col("vcpu"))).alias("cents")))
    snaps = h.snapshots.select(*SNAP_KEY, "end_interval_time").dropDuplicates(SNAP_KEY)
    cpus = (counter_rows(h.stat_values, ["NUM_CPUS"]).join(snaps, SNAP_KEY)
            .groupBy(*SERIES, F.to_date("end_interval_time").alias("day"))
            .agg(F.max("value").alias("cpus")))
    out = daily.join(cpus, [*SERIES, "day"], "left")
    peak_cents = to_cents(F.col("peak_vcpu"))
    return out.select(
        *SERIES, "day", "n", "peak_vcpu",
        round_ratio(F.col("cents"), F.col("n") * F.lit(100), 2).alias("mean_vcpu"),
        "cpus",
        round_ratio(peak_cents, F.col("cpus"), 2).alias("peak_pct"))


def five_number_summary(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Min, quartiles (linear interpolation), mean, max and missing count per group."""
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (df.groupBy(*keys)
              .agg(F.min(value).cast("double").alias("min"), q.alias("_q"),
                   F.avg(value).alias("mean"), F.max(value).cast("double").alias("max"),
                   F.count_if(F.col(value).isNull()).alias("n_missing"))
              .select(*keys, "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      "mean", F.col("_q")[2].alias("q3"), "max", "n_missing"))


def vcpu_summary(rates: DataFrame) -> DataFrame:
    """Five-number summary, mean and missing count of the foreground CPU rate per instance."""
    r = rates.dropDuplicates(SNAP_KEY)
    return five_number_summary(r, SERIES, "db_cpu_per_sec")


def vcpu_quantiles_approx(vcpu: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate vCPU quartiles per instance (rank error about n / accuracy)."""
    v = vcpu.dropDuplicates(SNAP_KEY).filter(F.col("vcpu").isNotNull())
    q = F.percentile_approx("vcpu", [0.25, 0.5, 0.75], accuracy)
    return (v.groupBy(*SERIES).agg(F.count("*").alias("n"), q.alias("_q"))
             .select(*SERIES, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3")))


def vcpu_with_pairs(h: History, as_of: str = "2026-03-31 00:00:00", days: float = 90,
                    uplift: float = 1.1, clean: bool = True) -> DataFrame:
    """vcpu_usage rows plus the snapshot the deltas start from, the interval in
    microseconds and the 'DB time' delta over the same pair (NULL if unavailable)."""
    num, den = as_fraction(uplift)
    since = days_before(as_of, days) if as_of is not None and days is not None else None
    snaps = kept_snapshots(h.snapshots, since=since, clean=clean)
    facts = join_kept(counter_rows(h.stat_values, [DB_CPU, BG_CPU, DB_TIME]), snaps)
    wide = pivot_present(facts, [DB_CPU, BG_CPU, DB_TIME])
    # The DB CPU struct also carries its snapshot id and the DB time value of that
    # snapshot, so the previous present DB CPU row tells where the pair starts.
    wide = wide.withColumn("c0", F.when(F.col("c0").isNotNull(), F.struct(
        F.col("c0.v").alias("v"), F.col("snap_id").alias("s"), F.col("c2.v").alias("t"))))
    d = previous_present(wide, INCARNATION, ["c0", "c1"])
    d = (d.withColumn("d0", F.col("c0.v") - F.col("p_c0.v"))
          .withColumn("d1", F.col("c1.v") - F.col("p_c1.v"))
          .withColumnRenamed("p_c0", "_p")
          .filter(F.col("d0").isNotNull() & F.col("d1").isNotNull()))
    t_us = _t_us()
    vcpu = round_ratio(F.col("d0") + F.col("d1"), t_us, 2, num, den)
    return (with_instance(d, h.instances)
            .select(*LABELLED, vcpu.alias("vcpu"), F.col("_p.s").alias("begin_snap"),
                    t_us.alias("interval_us"),
                    (F.col("c2.v") - F.col("_p.t")).alias("db_time_delta")))
