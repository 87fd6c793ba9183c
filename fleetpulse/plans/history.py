"""Snapshot bookkeeping and history maintenance: coverage, ranges, gaps,
counter deltas and resets, quality classification, retention and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.timefn import (boundary_seconds, days_before, epoch_seconds_floor, ntz,
                                         truncate_hour)
from fleetpulse.operators.counters import (join_kept, kept_snapshots, long_deltas,
                                           previous_row, with_bucket)
from fleetpulse.plans.labels import incarnations
from fleetpulse.sources.tables import (INCARNATION, KEYS, SCHEMAS, SERIES, SNAP_KEY, History,
                                       path_exists, read_labelled)

COUNTER_CLASSES = ["time_model", "sysstat", "osstat"]
GAUGES = ["NUM_CPUS"]
FACT_TABLES = ["snapshots", "stat_values", "system_events", "iostat_detail", "sqlstats"]
COPY_CHUNK = 10_000


def snapshot_coverage(h: History) -> DataFrame:
    """Per host and instance name, the longest span of good snapshots in one incarnation."""
    good = h.snapshots.filter((F.col("error_count") == 0) & (F.col("status") == 0))
    spans = (good.groupBy(*INCARNATION)
                 .agg(F.min("begin_interval_time").alias("_first"),
                      F.max("end_interval_time").alias("_last"))
                 .withColumn("span", boundary_seconds("_first", "_last")))
    labels = incarnations(h.instances).select(*INCARNATION, "host_name", "instance_name")
    return (spans.join(labels, INCARNATION)
                 .groupBy("host_name", "instance_name")
                 .agg(F.max("span").alias("max_span_s")))


def snapshot_range(h: History, start: str = "2026-03-30 08:00:00",
                   end: str = "2026-03-30 18:00:00") -> DataFrame:
    """Per instance, the lowest and highest snapshot ids inside a wall-clock window."""
    lo = truncate_hour(F.timestamp_add("HOUR", F.lit(-1), ntz(start)))
    hi = truncate_hour(ntz(end))
    q = h.snapshots.filter((F.col("begin_interval_time") >= lo)
                           & (F.col("end_interval_time") < F.timestamp_add("HOUR", F.lit(1), hi)))
    return q.groupBy(*SERIES).agg(F.min("snap_id").alias("begin_snap"),
                                  F.max("snap_id").alias("end_snap"))


def snapshot_gaps(h: History) -> DataFrame:
    """Every run of missing snapshot ids between two recorded snapshots of an instance.

    Each snapshot looks back to its predecessor with the bucketed lookup of
    :func:`previous_row`, so a long series is never held whole by one task.
    """
    s = h.snapshots.select(*SNAP_KEY, "end_interval_time").dropDuplicates(SNAP_KEY)
    s = previous_row(s, SERIES, ["snap_id", "end_interval_time"])
    s = s.filter(F.col("snap_id") - F.col("prev_snap_id") > 1)
    return s.select(*SERIES, F.col("prev_snap_id"), F.col("snap_id").alias("next_snap_id"),
                    (F.col("snap_id") - F.col("prev_snap_id") - 1).alias("missing"),
                    boundary_seconds("prev_end_interval_time", "end_interval_time").alias("gap_s"))


def restart_timeline(h: History) -> DataFrame:
    """Per instance restart: the previous incarnation's start and last snapshot end,
    the new start, the downtime in whole seconds, and whether the host or the
    software version changed. Incarnations are ordered by start with the bucketed
    predecessor lookup, so no task holds a whole series."""
    inc = incarnations(h.instances)
    last = h.snapshots.groupBy(*INCARNATION).agg(F.max("end_interval_time").alias("last_end"))
    rows = (inc.join(last, INCARNATION, "left")
               .withColumn("_start_s", epoch_seconds_floor("startup_time")))
    rows = previous_row(rows, SERIES, ["startup_time", "last_end", "host_name", "version"],
                        order="_start_s")
    return (rows.filter(F.col("prev_startup_time").isNotNull())
                .select(*SERIES, "instance_name", "host_name",
                        F.col("prev_startup_time"), F.col("prev_last_end").alias("prev_last_snapshot_end"),
                        "startup_time",
                        boundary_seconds("prev_last_end", "startup_time").alias("downtime_s"),
                        (F.col("host_name") != F.col("prev_host_name")).alias("host_changed"),
                        (F.col("version") != F.col("prev_version")).alias("version_changed")))


def _counter_delta_rows(h: History) -> DataFrame:
    counters = (h.stat_values.filter(F.col("stat_class").isin(COUNTER_CLASSES)
                                     & ~F.col("stat_name").isin(GAUGES) & F.col("stat_id").isNotNull())
                .select(*SNAP_KEY, "stat_id", "stat_name", "value"))
    snaps = kept_snapshots(h.snapshots).select(*SNAP_KEY, "startup_time")
    # copies agree in every column, so names can be keys and the aggregate stays a hash aggregate
    rows = (join_kept(counters, snaps)
            .groupBy(*KEYS["stat_values"], "_bucket", "startup_time", "stat_name")
            .agg(F.max("value").alias("value")))
    return long_deltas(rows, ["value"], extra_keys=["stat_id"], keep_previous=True)


def counter_deltas(h: History) -> DataFrame:
    """Restart-aware delta of every cumulative counter between successive snapshots."""
    return _counter_delta_rows(h).select(*SNAP_KEY, "startup_time", "stat_id", "stat_name",
                                         F.col("delta_value").alias("delta"))


def counter_resets(h: History) -> DataFrame:
    """Counter deltas that go negative inside one incarnation."""
    return (_counter_delta_rows(h).filter(F.col("delta_value") < 0)
            .select(*SNAP_KEY, "startup_time", "stat_id", "stat_name",
                    F.col("prev_value").alias("prev_value"), "value",
                    F.col("delta_value").alias("delta")))


def classify_counter_rows(h: History) -> DataFrame:
    """Every stored stat_values row with one issue: duplicate, orphan, null_value,
    bad_snapshot or ok (first match wins).

    Copies are found by counting identical rows with an aggregate (no sort), and
    re-expanded so that every stored row appears once in the output.
    """
    cols = SCHEMAS["stat_values"].fieldNames()
    counted = h.stat_values.groupBy(*cols).agg(F.count("*").alias("_copies"))
    snaps = (h.snapshots.groupBy(*SNAP_KEY)
             .agg(F.max(F.col("error_count") > 0).alias("_bad")))
    j = counted.join(snaps, SNAP_KEY, "left")
    first_issue = (F.when(F.col("_bad").isNull(), "orphan")
                   .when(F.col("value").isNull(), "null_value")
                   .when(F.col("_bad"), "bad_snapshot")
                   .otherwise("ok"))
    # Copies are re-expanded in two steps: first into chunks of COPY_CHUNK, which are
    # redistributed, then each chunk into its copies, so a row stored very many
    # times is expanded by many tasks.
    chunk_ids = F.sequence(F.lit(0), ((F.col("_copies") - 1) / F.lit(COPY_CHUNK)).cast("long"))
    chunks = (j.withColumn("issue1", first_issue)
               .withColumn("_chunk", F.explode(chunk_ids))
               .repartition(F.xxhash64(*cols, "_chunk")))
    lo = F.col("_chunk") * F.lit(COPY_CHUNK) + 1
    hi = F.least(F.col("_copies"), (F.col("_chunk") + 1) * F.lit(COPY_CHUNK))
    expanded = chunks.withColumn("_copy", F.explode(F.sequence(lo, hi)))
    return expanded.select(*cols, F.when(F.col("_copy") > 1, "duplicate")
                           .otherwise(F.col("issue1")).alias("issue"))


def history_quality_check(h: History) -> DataFrame:
    """Counts of each issue class per database.

    Counted from the distinct rows and their number of copies, so a row stored
    many times is never expanded back into one task.
    """
    cols = SCHEMAS["stat_values"].fieldNames()
    counted = h.stat_values.groupBy(*cols).agg(F.count("*").alias("_copies"))
    snaps = h.snapshots.groupBy(*SNAP_KEY).agg(F.max(F.col("error_count") > 0).alias("_bad"))
    j = counted.join(snaps, SNAP_KEY, "left")
    first_issue = (F.when(F.col("_bad").isNull(), "orphan")
                   .when(F.col("value").isNull(), "null_value")
                   .when(F.col("_bad"), "bad_snapshot")
                   .otherwise("ok"))
    firsts = j.select("dbid", first_issue.alias("issue"), F.lit(1).cast("long").alias("_n"))
    copies = j.filter(F.col("_copies") > 1).select(
        "dbid", F.lit("duplicate").alias("issue"), (F.col("_copies") - 1).alias("_n"))
    return (firsts.unionByName(copies).groupBy("dbid", "issue")
                  .agg(F.sum("_n").alias("rows")))


def write_quality_split(classified: DataFrame, folder: str) -> DataFrame:
    """Write classified rows to a new ``folder`` in one pass, and count each issue per database from it.

    ``folder/table=quarantine`` holds the rows with an issue, with that issue, and
    ``folder/table=clean/issue=ok`` the clean table; both are partitioned by database. The counts read no column
    of the written rows, as issue and database are folder names.
    """
    kind = F.when(F.col("issue") == "ok", "clean").otherwise("quarantine")
    rows = classified.withColumn("table", kind)
    rows.write.partitionBy("table", "issue", "dbid").parquet(folder)
    return (classified.sparkSession.read.schema(rows.schema).parquet(folder)
            .groupBy("dbid", "issue").agg(F.count("*").alias("rows")))


def expired_snapshots(snapshots: DataFrame, as_of: str, retention_days: float) -> DataFrame:
    """Keys of snapshots that ended before ``as_of - retention_days``."""
    return (snapshots.filter(F.col("end_interval_time") < days_before(as_of, retention_days))
                     .select(*SNAP_KEY).distinct())


def tables(h: History) -> dict[str, DataFrame]:
    return {"snapshots": h.snapshots, "stat_values": h.stat_values,
            "system_events": h.system_events, "iostat_detail": h.iostat,
            "sqlstats": h.sqlstats}


def purge_snapshots(h: History, as_of: str = "2026-03-31 00:00:00",
                    retention_days: float = 8) -> DataFrame:
    """Rows before and after removing expired snapshots, per table (one pass per table)."""
    expired = expired_snapshots(h.snapshots, as_of, retention_days).withColumn("_x", F.lit(1))
    parts = []
    for name, df in tables(h).items():
        flagged = df.select(*SNAP_KEY).join(expired, SNAP_KEY, "left")
        parts.append(flagged.agg(F.count("*").alias("rows_before"),
                                 F.count("_x").alias("rows_removed"))
                     .select(F.lit(name).alias("table_name"), "rows_before", "rows_removed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rows_after", F.col("rows_before") - F.col("rows_removed"))


def rewrite_without_expired(h: History, out_root: str, as_of: str,
                            retention_days: float) -> None:
    """Write every history table to ``out_root`` without its expired rows."""
    expired = expired_snapshots(h.snapshots, as_of, retention_days)
    for name, df in tables(h).items():
        (_by_database(df.join(expired, SNAP_KEY, "left_anti"))
           .write.mode("overwrite").partitionBy("dbid").parquet(f"{out_root.rstrip('/')}/{name}"))


class MixedExportError(ValueError):
    """An export holds rows of more than one database."""


def merge_export(spark: SparkSession, export: dict[str, DataFrame], repo_root: str,
                 export_col: str | None = None) -> None:
    """Merge staged history exports into the central repository at ``repo_root``.

    ``export`` maps table names (``snapshots``, ``stat_values``, ...) to staged
    rows. Every export must hold exactly one dbid: with ``export_col`` the rows
    are grouped into exports by that column and each is checked; without it the
    whole input is one export. Only keys not yet stored are appended, so merging
    the same export twice changes nothing and the order of merges does not
    matter. Tables are stored partitioned by dbid; a merge reads only the
    partitions between the lowest and highest dbid it brings.
    """
    bounds = {}
    for name, df in export.items():
        per_export = df.groupBy(*([export_col] if export_col else [])).agg(
            F.count_distinct("dbid").alias("n"), F.min("dbid").alias("lo"), F.max("dbid").alias("hi"))
        found = per_export.agg(F.min("n").alias("fewest"), F.max("n").alias("most"),
                               F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
        if (found.fewest, found.most) != (1, 1):
            raise MixedExportError(f"{name}: each export must hold exactly one dbid")
        bounds[name] = found.lo, found.hi
    for name, df in export.items():
        key = KEYS[name]
        staged = df.select(*SCHEMAS[name].fieldNames()).dropDuplicates(key)
        path = f"{repo_root.rstrip('/')}/{name}"
        if path_exists(spark, path):
            stored = (spark.read.schema(SCHEMAS[name]).parquet(path)
                      .filter(F.col("dbid").between(*bounds[name])).select(*key))
            staged = staged.join(stored, key, "left_anti")
        _by_database(staged).write.mode("append").partitionBy("dbid").parquet(path)


def _by_database(df: DataFrame) -> DataFrame:
    """Lay rows out for a table partitioned by dbid: a few tasks write each database."""
    return with_bucket(df).repartition("dbid", "_bucket").drop("_bucket")


EXPORTED = ("snapshots", "stat_values")


def write_exports(h: History, exports_root: str, stat_class: str | None = None) -> None:
    """Write one history export per database below ``exports_root``, labelled by its origin.

    With ``stat_class``, only the values of that class are exported, and the label alone names the database."""
    stats = h.stat_values if stat_class is None else h.stat_values.filter(F.col("stat_class") == stat_class)
    for name, df in (("snapshots", h.snapshots), ("stat_values", stats)):
        (with_bucket(df).withColumn("origin", F.col("dbid").cast("string"))
         .repartition("origin", "_bucket").drop("_bucket", *(["dbid"] if stat_class else []))
         .write.partitionBy("origin").parquet(f"{exports_root.rstrip('/')}/{name}"))


def load_exports(spark: SparkSession, exports_root: str, repo_root: str) -> None:
    """Merge all exports below ``exports_root`` (``<table>/origin=<label>``) into the repository.

    The origin says which rows belong to one export, whatever they hold, so an
    export that mixes databases is refused before anything is stored.
    """
    exports = {name: read_labelled(spark, exports_root, name) for name in EXPORTED}
    merge_export(spark, exports, repo_root, export_col="origin")
