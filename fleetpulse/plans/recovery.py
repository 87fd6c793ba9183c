"""To which moments each database can be restored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timefn import epoch_micros
from fleetpulse.operators.ranking import running_max
from fleetpulse.operators.runs import first_rows_of_runs

WEEK_MICROS = 7 * 86_400_000_000
THREAD = ["dbid", "thread"]


def logged_ranges(files: DataFrame) -> DataFrame:
    """Per redo thread, the unbroken ranges its archived logs cover: (dbid, thread, start, end)."""
    logs = (files.filter((F.col("file_type") == "R") & (F.col("start_time") < F.col("end_time")))
            .groupBy(*THREAD, "start_time").agg(F.max("end_time").alias("end_time"))
            .withColumn("start_us", epoch_micros("start_time")))
    week = F.floor(F.col("start_us") / F.lit(WEEK_MICROS)).cast("long")
    reached = running_max(logs, THREAD, "start_us", "end_time", week, "reached")
    first = first_rows_of_runs(reached, THREAD, "start_us", week, "reached", [],
                               lambda: F.col("start_time") > F.col("prev_reached"))
    return first.select(*THREAD, F.col("start_time").alias("start"), F.col("run_end").alias("end"))


def recoverable_ranges(files: DataFrame) -> DataFrame:
    """Per database, the time ranges it can be restored to.

    A moment can be reached from a complete full backup that ended before it, when every redo
    thread has logs without a break since the start of that backup. The logs of a thread are
    first joined to unbroken ranges, one per lost log, so what is compared across threads and
    with the backups stays small however many logs there are.
    """
    threads = files.filter(F.col("file_type") == "R").groupBy("dbid").agg(F.count_distinct("thread").alias("threads"))
    ranges = logged_ranges(files)
    steps = (ranges.select("dbid", F.col("start").alias("at"), F.lit(1).alias("step"))
             .unionByName(ranges.select("dbid", F.col("end").alias("at"), F.lit(-1).alias("step")))
             .groupBy("dbid", "at").agg(F.sum("step").alias("step")))
    by_time = Window.partitionBy("dbid").orderBy("at")
    logged = (steps.withColumn("running", F.sum("step").over(by_time)).withColumn("until", F.lead("at").over(by_time))
              .join(threads, "dbid").filter(F.col("running") == F.col("threads")))

    usable = F.min((F.col("status") == "A") & F.col("end_time").isNotNull())
    backups = (files.filter(F.col("file_type") == "D").groupBy("dbid", "session_id")
               .agg(usable.alias("usable"), F.min("start_time").alias("at"), F.max("end_time").alias("ended"))
               .filter("usable"))
    # each backup falls into the latest range that began at or before its start, or into none
    both = (logged.select("dbid", "at", "until", F.lit(None).cast("timestamp_ntz").alias("ended"))
            .unionByName(backups.select("dbid", "at", F.lit(None).cast("timestamp_ntz").alias("until"), "ended")))
    upto = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("until", F.max("until").over(upto))
            .filter(F.col("ended") < F.col("until"))
            .groupBy("dbid", F.col("until").alias("recoverable_to")).agg(F.min("ended").alias("recoverable_from"))
            .select("dbid", "recoverable_from", "recoverable_to"))
