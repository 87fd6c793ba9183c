"""Wait-event jobs over cumulative ``total_waits`` and ``time_waited_micro``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numeric import round_ratio
from fleetpulse.functions.timefn import days_before, elapsed_seconds
from fleetpulse.operators.counters import join_kept, kept_snapshots, long_deltas
from fleetpulse.sources.tables import SNAP_KEY, History

WAIT_COUNTERS = ["total_waits", "time_waited_micro"]


def _event_rows(h: History, snaps: DataFrame, events: DataFrame) -> DataFrame:
    """Event rows joined to kept snapshots, one row per key.

    Copies agree in every column, so all columns but the counters can be keys.
    """
    rows = join_kept(events.filter(F.col("event_id").isNotNull()), snaps)
    keys = [c for c in rows.columns if c not in WAIT_COUNTERS]
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in WAIT_COUNTERS])


def wait_event_deltas(h: History, event_name: str = "direct path read",
                      as_of: str = "2026-03-31 00:00:00", days: float = 3) -> DataFrame:
    """Per instance and snapshot, the change in waits and time waited for one event."""
    snaps = kept_snapshots(h.snapshots, since=days_before(as_of, days))
    ev = h.system_events.filter(F.col("event_name") == event_name).select(
        *SNAP_KEY, "event_id", *WAIT_COUNTERS)
    d = long_deltas(_event_rows(h, snaps, ev), WAIT_COUNTERS, extra_keys=["event_id"])
    return d.select(*SNAP_KEY, "startup_time", "begin_interval_time", "end_interval_time",
                    F.col("delta_total_waits").alias("delta_waits"),
                    F.col("delta_time_waited_micro"),
                    elapsed_seconds("begin_interval_time", "end_interval_time").alias("elapsed_s"))


def event_deltas(h: History, as_of: str = "2026-03-31 00:00:00", days: float = 90) -> DataFrame:
    """Change in time waited per snapshot for every event that isn't idle: ``event_name, delta_time_waited_micro``."""
    snaps = kept_snapshots(h.snapshots, since=days_before(as_of, days))
    busy = h.system_events.filter(F.col("wait_class") != "Idle").select(*SNAP_KEY, "event_id", "event_name", *WAIT_COUNTERS)
    d = long_deltas(_event_rows(h, snaps, busy), WAIT_COUNTERS, extra_keys=["event_id"])
    return d.select(*SNAP_KEY, "event_name", "delta_time_waited_micro")


def wait_class_breakdown(h: History) -> DataFrame:
    """Per instance, day and wait class: waits and seconds waited (non-idle, clean snapshots)."""
    snaps = kept_snapshots(h.snapshots, clean=True)
    ev = (h.system_events.filter(F.col("wait_class") != "Idle")
          .select(*SNAP_KEY, "event_id", "wait_class", *WAIT_COUNTERS))
    d = long_deltas(_event_rows(h, snaps, ev), WAIT_COUNTERS, extra_keys=["event_id"])
    d = d.filter(F.col("delta_total_waits").isNotNull()
                 | F.col("delta_time_waited_micro").isNotNull())
    return (d.groupBy("dbid", "instance_number", F.to_date("end_interval_time").alias("day"),
                      "wait_class")
             .agg(F.sum("delta_total_waits").alias("waits"),
                  F.sum("delta_time_waited_micro").alias("_t"),
                  F.count_distinct("event_id").alias("n_events"))
             .select("dbid", "instance_number", "day", "wait_class", "waits",
                     round_ratio(F.col("_t"), F.lit(1_000_000), 2).alias("seconds_waited"),
                     "n_events"))
