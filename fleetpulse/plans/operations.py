"""Capacity, backup, replication and retention reports, and fleet text extracts.

Retention jobs return plans (which rows or files to keep, compress or remove);
none of them deletes anything or contacts a database. Inputs are catalog
extracts gathered from every database of the fleet, one table per kind, with a
``db_name`` column naming the source database.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.numeric import round_ratio
from fleetpulse.functions.timefn import elapsed_seconds, ntz, text_part
from fleetpulse.operators.ranking import bucketed_row_number, exact_quantiles

MIB = 1_048_576
GIB = 1_073_741_824


# Storage
def tablespace_alerts(data_file: DataFrame, free_space: DataFrame, pct: float = 85) -> DataFrame:
    """Per database, host and tablespace, the share of allocated space in use, kept when
    strictly above ``pct``. A tablespace without a free extent counts as full, so it is
    joined with free space 0 rather than dropped. A tablespace belongs to the whole
    database, so both sides are summed over it and every host that holds its files is told."""
    alloc = (data_file.groupBy("db_name", "tablespace_name")
             .agg(F.sum("bytes").alias("allocated")))
    hosts = data_file.select("db_name", "tablespace_name", "host_name").distinct()
    free = free_space.groupBy("db_name", "tablespace_name").agg(F.sum("bytes").alias("free"))
    j = alloc.join(free, ["db_name", "tablespace_name"], "left").fillna(0, ["free"])
    used = round_ratio((F.col("allocated") - F.col("free")) * F.lit(100), F.col("allocated"), 2)
    return (j.withColumn("pct_used", used).filter(F.col("pct_used") > pct)
             .join(hosts, ["db_name", "tablespace_name"])
             .select("db_name", "host_name", "tablespace_name", "allocated", "free", "pct_used"))


def tablespace_headroom(data_file: DataFrame, segment: DataFrame) -> DataFrame:
    """Allocated MiB, occupied MiB, and allocated MiB minus whole occupied MiB."""
    alloc = data_file.groupBy("db_name", "tablespace_name").agg(F.sum("bytes").alias("_a"))
    occ = segment.groupBy("db_name", "tablespace_name").agg(F.sum("bytes").alias("_o"))
    j = alloc.join(occ, ["db_name", "tablespace_name"], "left").fillna(0, ["_o"])
    return j.select("db_name", "tablespace_name",
                    (F.col("_a") / F.lit(MIB)).alias("allocated_mib"),
                    (F.col("_o") / F.lit(MIB)).alias("occupied_mib"),
                    (F.col("_a") / F.lit(MIB) - F.floor(F.col("_o") / F.lit(MIB)))
                    .alias("headroom_mib"))


def audit_purge_plan(settings: DataFrame, headroom: DataFrame, min_mb: float = 50) -> DataFrame:
    """Per database with database auditing (setting contains DB or TRUE): truncate the
    audit trail when its tablespace has under ``min_mb`` MiB free, else delete by rule
    (the system rule for the SYSTEM tablespace, the regular rule otherwise). Where the
    space is unknown nothing is removed before someone has looked."""
    audited = settings.filter(F.upper("audit_trail").contains("DB")
                              | F.upper("audit_trail").contains("TRUE"))
    j = audited.join(headroom.withColumnRenamed("tablespace_name", "audit_tablespace"),
                     ["db_name", "audit_tablespace"], "left")
    action = (F.when(F.col("headroom_mib").isNull(), "check_space")
              .when(F.col("headroom_mib") < min_mb, "truncate")
              .when(F.col("audit_tablespace") == "SYSTEM", "delete_system_rule")
              .otherwise("delete_rule"))
    return j.select("db_name", "audit_trail", "audit_tablespace", "headroom_mib",
                    action.alias("action"))


# Backups
def backup_sessions(backup_set: DataFrame) -> DataFrame:
    """Per backup session, type and level (archive-log sets excluded): input and output
    GiB, first start and last completion."""
    b = backup_set.filter(F.col("backup_type") != "L")
    g = (b.groupBy("db_name", "session_id", "backup_type", "incremental_level")
          .agg(F.sum("original_input_bytes").alias("_in"), F.sum("output_bytes").alias("_out"),
               F.min("start_time").alias("start_time"),
               F.max("completion_time").alias("completion_time")))
    return g.select("db_name", "session_id", "backup_type", "incremental_level",
                    round_ratio(F.col("_in"), F.lit(GIB), 2).alias("input_gib"),
                    round_ratio(F.col("_out"), F.lit(GIB), 2).alias("output_gib"),
                    "start_time", "completion_time")


def _is_full(c_type: Column, c_level: Column) -> Column:
    return (c_type == "D") & (F.coalesce(c_level, F.lit(0)) == 0)


def obsolete_backups(backup_set: DataFrame, as_of: str, window_days: int = 7,
                     redundancy: int = 2) -> DataFrame:
    """Mark each backup obsolete when it completed before the newest full backup at or
    before the recovery-window start, or before the ``redundancy``-th newest full backup.

    Both bounds are per-database aggregates, so no task holds a database's listing.
    """
    window_start = F.timestamp_add("DAY", F.lit(-window_days), F.lit(as_of).cast("timestamp_ntz"))
    full = backup_set.filter(_is_full(F.col("backup_type"), F.col("incremental_level")))
    by_window = (full.filter(F.col("completion_time") <= window_start)
                 .groupBy("db_name").agg(F.max("completion_time").alias("_window_full")))
    w = Window.partitionBy("db_name").orderBy(F.col("completion_time").desc())
    by_count = (full.select("db_name", "completion_time").distinct()
                .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= redundancy)
                .filter(F.col("_rn") == redundancy)
                .select("db_name", F.col("completion_time").alias("_nth_full")))
    j = backup_set.join(by_window, "db_name", "left").join(by_count, "db_name", "left")
    obsolete = ((F.col("completion_time") < F.col("_window_full"))
                | (F.col("completion_time") < F.col("_nth_full")))
    return j.withColumn("obsolete", F.coalesce(obsolete, F.lit(False))).drop("_window_full",
                                                                           "_nth_full")


def overdue_backups(listing: DataFrame, as_of: str, days: int, extra: int = 15) -> DataFrame:
    """Backup pieces older than ``days + extra``, one row each with its base name, plus the
    database's overdue count and latest level-0 backup date (per-database aggregates
    joined back, so no database's listing is ever gathered into one row)."""
    cutoff = F.timestamp_add("DAY", F.lit(-(days + extra)), F.lit(as_of).cast("timestamp_ntz"))
    old = (listing.filter(F.col("backup_time") < cutoff)
           .withColumn("base_name", F.substring_index("path", "/", -1)))
    counts = old.groupBy("db_name").agg(F.count("*").alias("n_overdue"))
    latest_full = (listing.filter(F.col("kind") == "level0").groupBy("db_name")
                   .agg(F.max("backup_time").alias("latest_level0")))
    return (old.join(counts, "db_name").join(latest_full, "db_name", "left")
               .select("db_name", "path", "base_name", "kind", "backup_time", "n_overdue",
                       "latest_level0"))


def backup_policy_findings(settings: DataFrame, days: int, extra: int = 15) -> DataFrame:
    """Per database, one row per policy check with whether it passes: record keep time
    (no catalog) or recovery window (catalog) of at least ``days + extra``, exactly one
    file space, change tracking enabled, archive disk use under its limit."""
    need = days + extra
    checks = settings.select(
        "db_name",
        F.when(F.col("uses_catalog"), F.col("window_days") >= need)
         .otherwise(F.col("keep_days") >= need).alias("retention"),
        (F.col("filespaces") == 1).alias("one_filespace"),
        (F.upper("change_tracking") == "ENABLED").alias("change_tracking"),
        (F.col("archive_pct") < F.col("archive_limit")).alias("archive_space"))
    return (checks.unpivot("db_name", ["retention", "one_filespace", "change_tracking",
                                       "archive_space"], "check", "passed")
                  .withColumn("passed", F.coalesce(F.col("passed"), F.lit(False))))


def offline_window_violations(runs: DataFrame, start: str = "07:00",
                              end: str = "21:00") -> DataFrame:
    """Offline backups that started within business hours: start < HH:mm <= end."""
    hhmm = text_part("started", 5, start=12)
    return runs.filter(F.col("offline") & (hhmm > start) & (hhmm <= end))


def log_retention_plan(files: DataFrame, keep: int = 20, archive_keep: int = 200) -> DataFrame:
    """Keep the newest ``keep`` logs per database and job type (``archive_keep`` for
    archive-log jobs); mark the rest for removal.

    Only the newest ``archive_keep`` logs of each group are ranked (Spark limits each
    group per task before the shuffle); the oldest kept log of each group is the
    cutoff, and every log is compared with its group's cutoff through a join, so a
    group with millions of logs is never ranked whole in one task.
    """
    limit = F.when(F.lower("job_type").contains("arch"), archive_keep).otherwise(keep)
    order = [F.col("modified").desc(), F.col("path").desc()]
    w = Window.partitionBy("db_name", "job_type").orderBy(*order)
    top = (files.withColumn("rank", F.row_number().over(w))
                .filter(F.col("rank") <= max(keep, archive_keep))
                .filter(F.col("rank") <= limit))
    cutoff = (top.groupBy("db_name", "job_type")
                 .agg(F.min(F.struct("modified", "path")).alias("_cut")))
    kept = (F.struct("modified", "path") >= F.col("_cut"))
    return (files.join(cutoff, ["db_name", "job_type"], "left")
                 .withColumn("action", F.when(kept, "keep").otherwise("remove"))
                 .drop("_cut"))


def file_retention_plan(files: DataFrame, rules: list[tuple[str, int, str]],
                        as_of: str) -> DataFrame:
    """Mark each listed file by the first rule whose name pattern matches and whose age
    limit it exceeds (age in whole days, ``> N`` like ``find -mtime +N``); files no
    rule matches are kept.

    ``rules`` is an ordered list of (pattern, min_age_days, action) with action
    'keep', 'compress' or 'delete'. It is configuration, so it becomes one CASE
    expression evaluated per file, with no join.
    """
    age = F.floor(elapsed_seconds("modified", ntz(as_of)) / F.lit(86_400))
    action = None
    for pattern, min_age, act in rules:
        cond = F.col("path").rlike(pattern) & (age > F.lit(min_age))
        action = F.when(cond, F.lit(act)) if action is None else action.when(cond, F.lit(act))
    action = F.lit("keep") if action is None else action.otherwise(F.lit("keep"))
    return files.select("*", age.cast("long").alias("age_days"), action.alias("action"))


def retention_counts(plan: DataFrame) -> DataFrame:
    """Files per class before (by extension) and after (by planned action)."""
    ext = F.when(F.col("path").endswith(".gz"), "compressed").otherwise("plain")
    before = plan.groupBy(ext.alias("class")).count().withColumn("phase", F.lit("before"))
    after_class = (F.when(F.col("action") == "delete", "deleted")
                   .when((F.col("action") == "compress") | F.col("path").endswith(".gz"),
                         "compressed").otherwise("plain"))
    after = plan.groupBy(after_class.alias("class")).count().withColumn("phase", F.lit("after"))
    return before.unionByName(after).select("phase", "class", F.col("count").alias("files"))


def store_retention_plan(plan: DataFrame, plan_path: str, counts_path: str) -> DataFrame:
    """Store a ``file_retention_plan`` and beside it the ``retention_counts``; returns the stored plan."""
    plan.write.mode("overwrite").parquet(plan_path)
    stored = plan.sparkSession.read.schema(plan.schema).parquet(plan_path)
    retention_counts(stored).write.mode("overwrite").parquet(counts_path)
    return stored


# Replication and retention of logs and audit
def standby_events(events: DataFrame) -> DataFrame:
    """Apply events of a logical standby ordered by time, commit and current change number."""
    return events.orderBy("event_time", "commit_scn", "current_scn")


def standby_status(progress: DataFrame, stats: DataFrame) -> DataFrame:
    """Applied, read and newest change numbers and times, with one row per
    (name, value, unit) metric of the standby."""
    p = progress.select("db_name", *[F.col(f"{k}_scn") for k in ("applied", "read", "newest")],
                        *[text_part(f"{k}_time", 19).alias(f"{k}_time") for k in
                          ("applied", "read", "newest")])
    return p.join(stats.select("db_name", "name", "value", "unit"), "db_name", "left")


def archive_purge_bounds(archived_log: DataFrame, database: DataFrame, keep: int = 50) -> DataFrame:
    """Per database and redo thread: the highest applied sequence since the current log
    reset, minus ``keep``, as the bound below which archived logs may be purged."""
    current = database.select("db_name", F.col("resetlogs_time").alias("_reset"))
    applied = (archived_log.filter(F.upper("applied") == "YES")
               .join(current, (archived_log.db_name == current.db_name)
                     & (archived_log.resetlogs_time == current._reset), "left_semi"))
    return (applied.groupBy("db_name", "thread")
                   .agg((F.max("sequence") - F.lit(keep)).alias("purge_up_to_sequence")))


def expire_rows(audit: DataFrame, as_of: str, days: int) -> DataFrame:
    """Audit records kept by the retention cutoff: a record expires only when one of its
    timestamps is known and before the cutoff; a NULL timestamp expires nothing."""
    cutoff = F.timestamp_add("DAY", F.lit(-days), F.lit(as_of).cast("timestamp_ntz"))
    expired = (F.col("legacy_time") < cutoff) | (F.col("event_time") < cutoff)
    return audit.filter(~F.coalesce(expired, F.lit(False)))


def monthly_log_archive(lines: DataFrame, out: str) -> None:
    """Consolidate daily log lines into one gzip-compressed set per host and month."""
    (lines.withColumn("month", text_part("day", 7))
          .repartition("host", "month").sortWithinPartitions("host", "month", "day")
          .select("host", "month", F.col("line").alias("value"))
          .write.mode("overwrite").partitionBy("host", "month")
          .option("compression", "gzip").text(out))


# Text extracts gathered from the fleet
def error_lines(lines: DataFrame, marker: str = "ORA-") -> DataFrame:
    """Lines containing the error marker, with their source's error-line count."""
    hits = lines.filter(F.col("line").contains(marker))
    counts = hits.groupBy("source").agg(F.count("*").alias("n_errors"))
    return hits.join(counts, "source").select("source", "line", "n_errors")


def clean_spool(lines: DataFrame, headings: list[str], keep_prefix: str | None = None) -> DataFrame:
    """Drop header, blank and quoted lines from spooled output; optionally keep only
    lines starting with ``keep_prefix``. A header is a line of column ``headings`` and
    nothing else, a rule, or a banner between dashes."""
    body = F.trim(F.col("line"))
    out = lines.filter((body != "") & ~body.startswith("'") & ~body.startswith('"')
                       & (F.size(F.array_except(F.split(body, r"\s+"), F.array(*map(F.lit, headings)))) > 0)
                       & ~body.rlike(r"^-+(.*\s-+)?$") & ~F.upper(body).startswith("SQL>"))
    if keep_prefix is not None:
        out = out.filter(body.startswith(keep_prefix))
    return out


TAGGED_CPU_SCHEMA = ("marker string, host_name string, instance_number int, snap_id bigint, "
                     "instance_name string, snap_time string, vcpu double")


def read_tagged_lines(lines: DataFrame, marker: str = "krn") -> DataFrame:
    """Typed rows from marker-tagged CPU lines mixed with terminal noise. Numbers that
    lost their leading zero (``,.6``) are repaired before parsing."""
    kept = lines.filter(F.col("line").contains(marker + ","))
    text = F.substr(F.col("line"), F.locate(marker + ",", F.col("line")))
    text = F.regexp_replace(F.regexp_replace(text, ",-\\.", ",-0."), ",\\.", ",0.")
    parsed = kept.select(F.from_csv(text, TAGGED_CPU_SCHEMA).alias("r"))
    return parsed.select("r.*").drop("marker")


def read_registry(lines: DataFrame) -> DataFrame:
    """Instance registry lines ``sid:home:Y|N`` from all hosts: comments and ``*``
    entries skipped, the release taken from the home path."""
    body = F.trim(F.col("line"))
    kept = lines.filter((body != "") & ~body.startswith("#") & ~body.startswith("*"))
    parts = F.split(body, ":")
    return kept.select(
        "host", parts[0].alias("sid"), parts[1].alias("home"),
        (F.upper(parts[2]) == "Y").alias("autostart"),
        F.nullif(F.regexp_extract(parts[1], r"/([0-9]+(\.[0-9]+)+)(/|$)", 1), F.lit(""))
        .alias("release")).distinct()


def inventory_lines(inventory: DataFrame, sep: str = ";") -> DataFrame:
    """Sorted delimited lines: instance, migration flag, version, application, an empty
    field, SGA and PGA sizes (NULL written as empty)."""
    fields = ["instance", "migrate", "version", "application"]
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields]
    cols += [F.lit("")] + [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("sga_gb",
                                                                                  "pga_gb")]
    return inventory.orderBy(*fields).select(F.concat_ws(sep, *cols).alias("line"))


# File-system samples
def _summary(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count of ``value``, however large a group is."""
    q = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75])
    return (df.groupBy(*keys).agg(F.min(value).alias("min"), F.avg(value).alias("mean"), F.max(value).alias("max"),
                                  F.count_if(F.col(value).isNull()).alias("n_missing"))
            .join(q, keys, "left")
            .select(*keys, "min", F.col("q0").alias("q1"), F.col("q1").alias("median"), "mean", F.col("q2").alias("q3"),
                    "max", "n_missing"))


def nfs_summary(samples: DataFrame) -> DataFrame:
    """Min, quartiles, mean, max and missing count of read and write latency (ms) and of
    read throughput (kB/s)."""
    latency = _summary(samples, ["type"], "avg_exe_ms").withColumn("measure", F.lit("avg_exe_ms"))
    throughput = _summary(samples.filter(F.col("type") == "read"), ["type"], "kb_s").withColumn("measure", F.lit("kb_s"))
    return latency.unionByName(throughput)


def nfs_total_throughput(samples: DataFrame) -> DataFrame:
    """Pair the n-th read and write samples of each source (by sample order), add their
    op/s x kB/op, and summarise the totals per source. Positions are computed per
    bucket of sample numbers, so a source with most of the samples is still spread."""
    n = bucketed_row_number(samples, ["source", "type"], "seq",
                            F.floor(F.col("seq") / F.lit(4096)).cast("long"))
    throughput = F.col("op_s") * F.col("kb_op")
    rd = n.filter(F.col("type") == "read").select("source", "n", throughput.alias("r"))
    wr = n.filter(F.col("type") == "write").select("source", "n", throughput.alias("w"))
    total = rd.join(wr, ["source", "n"]).select("source", (F.col("r") + F.col("w")).alias("total"))
    return _summary(total, ["source"], "total")


# Remote history
def read_remote_history(spark: SparkSession, url: str, query: str, lower: int, upper: int,
                        partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Load a history query's result over JDBC, split into ``partitions`` parallel reads
    on ``snap_id`` between ``lower`` and ``upper``."""
    return spark.read.jdbc(url, f"({query}) q", column="snap_id", lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})
