"""Forecast of each instance's CPU use from its own history and the daily rhythm of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.timefn import ntz, text_part, weekday_number
from fleetpulse.sources.tables import SERIES

SLOT = ["weekend", "hour"]
OWN_ROWS = 5  # an instance's own rows of a slot count in full against so many of the fleet's rhythm
LEAST_LEVEL = 0.01


def _with_slot(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumns({"weekend": weekday_number(time) >= 6, "hour": text_part(time, 2, 12).cast("int")})


def cpu_forecast(vcpu: DataFrame, cut: str = "2026-03-29 00:00:00", days: int = 7) -> DataFrame:
    """Expected vCPU of each instance for every hour of the ``days`` days from ``cut`` on.

    ``vcpu`` are rows of ``vcpu_usage``; only those that end before ``cut`` are used. An instance's
    level (its median) times the fleet's rhythm (the median share of its level that an instance uses in
    an hour of a working day or weekend) is mixed with the instance's own median of that hour, which
    counts more the more rows it rests on. So an instance with one day of history gets a full week.
    """
    history = _with_slot(vcpu.filter(F.col("vcpu").isNotNull() & (F.col("end_interval_time") < ntz(cut))), "end_interval_time")
    levels = history.groupBy(*SERIES).agg(F.greatest(F.median("vcpu"), F.lit(LEAST_LEVEL)).alias("level"))
    # shares are rounded, so that the exact median of the whole fleet keeps few different values
    share = F.round(F.col("vcpu") / F.col("level"), 2)
    rhythm = history.join(levels, SERIES).groupBy(*SLOT).agg(F.greatest(F.median(share), F.lit(LEAST_LEVEL)).alias("rhythm"))
    adjusted = (history.join(levels, SERIES).join(rhythm, SLOT).groupBy(*SERIES, "level")
                .agg(F.median(F.col("vcpu") / F.col("rhythm")).alias("usual")))
    own = history.groupBy(*SERIES, *SLOT).agg(F.median("vcpu").alias("own"), F.count("*").alias("n"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(24 * days - 1)))
    grid = _with_slot(adjusted.withColumn("ahead", hours).withColumn(
        "hour_start", F.timestamp_add("HOUR", F.col("ahead"), ntz(cut))), "hour_start")
    n = F.coalesce("n", F.lit(0))
    expected = (n * F.coalesce("own", F.lit(0.0)) + OWN_ROWS * F.col("usual") * F.coalesce("rhythm", F.lit(1.0))) / (n + OWN_ROWS)
    return (grid.join(rhythm, SLOT, "left").join(own, [*SERIES, *SLOT], "left")
            .select(*SERIES, "hour_start", expected.alias("expected_vcpu")))
