"""Response times per application schema, answered for any period from stored daily summaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.sources.tables import KEYS, SNAP_KEY

GROUP = ["dbid", "parsing_schema_name"]
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
SKETCH_SIZE = 1000  # the rank error stays within about 0.4% of the values


def weeks(first: str, count: int) -> list[tuple[date, date]]:
    """``count`` periods of seven days, the first beginning on ``first``."""
    start = date.fromisoformat(first)
    return [(start + timedelta(7 * n), start + timedelta(7 * n + 6)) for n in range(count)]


def daily_response_times(sqlstats: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One summary per database, schema and day: ``n`` values and a ``sketch`` of their distribution.

    A value is the mean milliseconds per execution of a statement and plan in one snapshot;
    rows without an execution or a snapshot have none. Sketches are combined within each task first
    and stay small, however many statements a schema runs.
    """
    ends = snapshots.groupBy(*SNAP_KEY).agg(F.max("end_interval_time").alias("at"))
    rows = (sqlstats.filter("executions_delta >= 1").select(*KEYS["sqlstats"], "parsing_schema_name", (
        F.col("elapsed_time_delta") / F.col("executions_delta") / 1000).alias("ms")).dropDuplicates(KEYS["sqlstats"]))
    return (rows.join(ends, SNAP_KEY).groupBy(*GROUP, F.to_date("at").alias("day"))
            .agg(F.count("ms").alias("n"), F.kll_sketch_agg_double("ms", SKETCH_SIZE).alias("sketch")))


def response_time_levels(daily: DataFrame, periods: Sequence[tuple[date, date]]) -> DataFrame:
    """Number of values and their approximate median, 95th and 99th percentile per schema and period.

    ``periods`` are first and last days, both included; they may overlap. Only the stored
    summaries of ``daily_response_times`` are read.
    """
    wanted = daily.sparkSession.createDataFrame(list(dict.fromkeys(periods)), "period_from date, period_to date")
    days = wanted.withColumn("day", F.explode(F.sequence("period_from", "period_to")))
    merged = (daily.join(days, "day").groupBy(*GROUP, "period_from", "period_to")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")).filter("n > 0"))
    return merged.select(*GROUP, "period_from", "period_to", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
