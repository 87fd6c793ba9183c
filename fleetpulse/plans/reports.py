"""Typed rows from HTML workload reports, with native Spark expressions only.

Each report is one row ``(path, html)``. It is split into tables (from one
``<table `` to the next), rows (``<tr>`` elements) and cell texts (tags and
commas removed, trimmed) with ``split``, ``regexp_extract_all`` and
higher-order functions. Tables are labelled by the section they hold, and
every field is found by its label rather than by position. All of this is a
narrow, per-row transformation: reports are never shuffled or grouped, so
extraction scales linearly with the number of files.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.timefn import elapsed_seconds

ROW_PATTERN = r"(?s)<tr[^>]*>(.*?)</tr>"
CELL_PATTERN = r"(?s)<t[hd][^>]*>(.*?)</t[hd]>"
END_MARKER = "Tablespace IO Stats"
ACTIVITY_MARKERS = ["This table displays Instance activity statistics",
                    "This table displays non-key Instance activity statistics"]
DATABASE_HEADERS = ["DB Name", "Inst num", "Startup Time"]
HOST_HEADERS = ["Host Name", "Platform", "CPUs", "Cores", "Sockets"]
SNAPSHOT_HEADERS = ["Snap Id", "Snap Time", "Sessions", "Cursors/Session"]
MEMORY_ROWS = ["Host Mem (MB):", "SGA use (MB):", "PGA use (MB):"]
SECTIONS = ["database", "host", "snapshot", "memory", "activity"]
ACTIVITY_NAMES = {"phys_read_total_bytes": "physical read total bytes",
                  "phys_write_total_bytes": "physical write total bytes",
                  "bytes_sent_to_client": "bytes sent via SQL*Net to client"}
OFFLOAD_NAMES = {"offload_eligible_bytes": "cell physical IO bytes eligible for predicate offload",
                 "storage_index_saved_bytes": "cell physical IO bytes saved by storage index",
                 "partial_flash_writes": "cell partial writes in flash cache"}


def read_reports(spark: SparkSession, folder: str, suffix: str = ".html",
                 recursive: bool = True) -> DataFrame:
    """One row per report file of ``folder`` whose name ends in ``suffix``: (path, html).

    Each file is read whole, as one value, by the executor that owns it.
    """
    return (spark.read.option("recursiveFileLookup", str(recursive).lower())
            .text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("html"))
            .filter(F.col("path").endswith(suffix)))


def write_reports(reports: DataFrame, folder: str) -> None:
    """Write each report (``path, html``) to a file of its own, in a subfolder labelled with its path."""
    (reports.select("path", F.col("html").alias("value")).repartition("path")
     .write.partitionBy("path").text(folder))


def read_labelled_reports(spark: SparkSession, folder: str, suffix: str = ".html") -> DataFrame:
    """One row per report file that ``write_reports`` left under ``folder``, each read whole: (path, html).

    Files whose path does not end in ``suffix`` are not opened."""
    return (spark.read.schema("value string, path string").text(folder, wholetext=True)
            .filter(F.col("path").endswith(suffix)).select("path", F.col("value").alias("html")))


def html_reports(reports: DataFrame) -> DataFrame:
    """Rows whose path ends in '.html' (case-sensitive)."""
    return reports.filter(F.col("path").endswith(".html")).select("path", "html")


def _cells(row_html: Column) -> Column:
    raw = F.regexp_extract_all(row_html, F.lit(CELL_PATTERN), 1)
    return F.transform(raw, lambda c: F.trim(F.regexp_replace(
        F.regexp_replace(c, "<[^>]*>", ""), ",", "")))


def _rows(table_html: Column) -> Column:
    return F.transform(F.regexp_extract_all(table_html, F.lit(ROW_PATTERN), 1), _cells)


def _contains_all(arr: Column, values: list[str]) -> Column:
    cond = F.array_contains(arr, values[0])
    for v in values[1:]:
        cond = cond & F.array_contains(arr, v)
    return F.coalesce(cond, F.lit(False))


def _label(t: Column) -> Column:
    header = F.coalesce(F.try_element_at(t["rows"], F.lit(1)), F.array().cast("array<string>"))
    first_cells = F.transform(t["rows"], lambda r: F.try_element_at(r, F.lit(1)))
    activity = t["html"].contains(ACTIVITY_MARKERS[0]) | t["html"].contains(ACTIVITY_MARKERS[1])
    return (F.when(t["html"].contains(END_MARKER), F.lit("end"))
            .when(_contains_all(header, DATABASE_HEADERS), F.lit("database"))
            .when(_contains_all(header, HOST_HEADERS), F.lit("host"))
            .when(_contains_all(header, SNAPSHOT_HEADERS), F.lit("snapshot"))
            .when(_contains_all(first_cells, MEMORY_ROWS), F.lit("memory"))
            .when(activity, F.lit("activity")))


def report_tables(reports: DataFrame) -> DataFrame:
    """Per report: ``tables``, an array of (table_no, html, rows, label) structs."""
    parts = F.split(F.col("html"), "<table ")
    bodies = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    tables = F.transform(bodies, lambda t, i: F.struct(
        (i + 1).cast("int").alias("table_no"), t.alias("html"), _rows(t).alias("rows")))
    labelled = F.transform(F.col("_t"), lambda t: F.struct(
        t["table_no"].alias("table_no"), t["html"].alias("html"), t["rows"].alias("rows"),
        _label(t).alias("label")))
    return (html_reports(reports).withColumn("_t", tables)
            .select("path", "html", labelled.alias("tables")))


def _first_no(tables: Column, label: str) -> Column:
    return F.array_min(F.transform(F.filter(tables, lambda t: t["label"] == label),
                                   lambda t: t["table_no"]))


def classified(reports: DataFrame) -> DataFrame:
    """Per report: ``sections``, the labelled tables that count, in document order.

    A table counts when it is labelled (but not as the end marker), lies before
    the first end-marker table and not after the first full activity table.
    """
    t = report_tables(reports)
    first_end = _first_no(F.col("tables"), "end")
    first_act = _first_no(F.col("tables"), "activity")
    t = t.withColumn("_end", first_end).withColumn("_act", first_act)
    def keep(x):
        return (x["label"].isNotNull() & (x["label"] != "end")
                & (F.col("_end").isNull() | (x["table_no"] < F.col("_end")))
                & (F.col("_act").isNull() | (x["table_no"] <= F.col("_act"))))
    return t.select("path", "html", F.filter(F.col("tables"), keep).alias("sections"))


def _section(label: str) -> Column:
    return F.try_element_at(F.filter(F.col("sections"), lambda s: s["label"] == label), F.lit(1))


def _under(header: Column, data: Column, name: str) -> Column:
    pos = F.array_position(header, name).cast("int")
    return F.when(pos > 0, F.try_element_at(data, pos))


def _row_starting(rows: Column, prefix: str, exact: bool = True) -> Column:
    def match(r):
        first = F.try_element_at(r, F.lit(1))
        return first == prefix if exact else first.startswith(prefix)
    return F.try_element_at(F.filter(rows, match), F.lit(1))


def _try_cast(text: Column, dtype: str) -> Column:
    return text.try_cast(dtype)


def _activity_total(rows: Column, name: str) -> Column:
    """Total of the first candidate row named exactly ``name`` (name, integer, decimal, decimal)."""
    def candidate(r):
        return ((F.size(r) == 4) & (F.try_element_at(r, F.lit(1)) == name)
                & F.try_element_at(r, F.lit(2)).rlike(r"^-?[0-9]+$")
                & F.try_element_at(r, F.lit(3)).rlike(r"^-?[0-9]*\.[0-9]+$")
                & F.try_element_at(r, F.lit(4)).rlike(r"^-?[0-9]*\.[0-9]+$"))
    row = F.try_element_at(F.filter(rows, candidate), F.lit(1))
    return _try_cast(F.try_element_at(row, F.lit(2)), "bigint")


def extract_fields(reports: DataFrame) -> DataFrame:
    """Per report: key, database, host, snapshot, memory, activity and offload fields,
    plus presence flags of each section."""
    c = classified(reports)
    first_line = F.substring_index(F.col("html"), "\n", 1)
    title = F.regexp_extract(first_line, r"<title>(.*?)</title>", 1)
    pieces = F.split(title, ":")
    key = F.when((F.size(pieces) >= 4) & first_line.contains("<title>"), F.concat_ws(
        "_", *[F.trim(F.substring_index(F.try_element_at(pieces, F.lit(i)), ",", 1))
               for i in (2, 3, 4)]))
    db, host, snap, mem, act = (_section(s) for s in SECTIONS)
    db_h, db_d = F.try_element_at(db["rows"], F.lit(1)), F.try_element_at(db["rows"], F.lit(2))
    host_h = F.try_element_at(host["rows"], F.lit(1))
    host_d = F.try_element_at(host["rows"], F.lit(2))

    def host_field(name):
        return F.regexp_replace(_under(host_h, host_d, name), " ", "")

    def snap_cell(label, idx):
        return F.try_element_at(_row_starting(snap["rows"], label), F.lit(idx))

    def minutes(label):
        text = F.replace(F.replace(snap_cell(label, 3), F.lit(","), F.lit("")),
                         F.lit(" (mins)"), F.lit(""))
        return _try_cast(text, "double")

    mem_h = F.try_element_at(mem["rows"], F.lit(1))

    def mem_use(prefix):
        row = _row_starting(mem["rows"], prefix, exact=False)
        begin = _try_cast(F.replace(_under(mem_h, row, "Begin"), F.lit(","), F.lit("")), "double")
        end = _try_cast(F.replace(_under(mem_h, row, "End"), F.lit(","), F.lit("")), "double")
        return F.when(begin.isNotNull() & end.isNotNull(), F.greatest(begin, end))

    cols = [
        F.col("path"), key.alias("report_key"),
        _under(db_h, db_d, "DB Name").alias("db_name"),
        _try_cast(_under(db_h, db_d, "DB Id"), "bigint").alias("dbid"),
        _try_cast(_under(db_h, db_d, "Inst num"), "int").alias("inst_num"),
        _under(db_h, db_d, "Startup Time").alias("startup_time"),
        host_field("Host Name").alias("host_name"), host_field("Platform").alias("platform"),
        _try_cast(host_field("CPUs"), "int").alias("cpus"),
        _try_cast(host_field("Cores"), "int").alias("cores"),
        _try_cast(host_field("Sockets"), "int").alias("sockets"),
        _try_cast(snap_cell("Begin Snap:", 2), "bigint").alias("begin_snap"),
        snap_cell("Begin Snap:", 3).alias("begin_time"),
        _try_cast(snap_cell("End Snap:", 2), "bigint").alias("end_snap"),
        snap_cell("End Snap:", 3).alias("end_time"),
        minutes("Elapsed:").alias("elapsed_min"), minutes("DB Time:").alias("db_time_min"),
        mem_use("SGA use").alias("sga_use_mb"), mem_use("PGA use").alias("pga_use_mb"),
        *[_activity_total(act["rows"], n).alias(k) for k, n in ACTIVITY_NAMES.items()],
        *[_activity_total(act["rows"], n).alias(k) for k, n in OFFLOAD_NAMES.items()],
        *[s.isNotNull().alias(f"has_{n}") for s, n in zip((db, host, snap, mem, act), SECTIONS)],
    ]
    return c.select(*cols)


def report_keys(reports: DataFrame) -> DataFrame:
    """Per report, ``db_instance_snaps`` from its title (NULL without a full title)."""
    return extract_fields(reports).select("path", "report_key")


def report_cells(reports: DataFrame) -> DataFrame:
    """Every cell of every table of every report: (path, table_no, row_no, cells)."""
    t = report_tables(reports)
    tables = t.select("path", F.explode("tables").alias("t"))
    return (tables.select("path", F.col("t.table_no").alias("table_no"),
                          F.posexplode("t.rows").alias("_pos", "cells"))
                  .select("path", "table_no", (F.col("_pos") + 1).cast("int").alias("row_no"),
                          "cells"))


def classify_sections(reports: DataFrame) -> DataFrame:
    """The labelled tables that count, per report: (path, table_no, section)."""
    c = classified(reports)
    return (c.select("path", F.explode("sections").alias("s"))
             .select("path", F.col("s.table_no").alias("table_no"),
                     F.col("s.label").alias("section")))


def _with_section(reports: DataFrame, section: str, *columns: str) -> DataFrame:
    """Fields of the reports that have a section. The row is unfolded from an array, as a
    filter would move below the parser and make it run twice."""
    row = F.when(F.col(f"has_{section}"), F.array(F.struct(*columns)))
    return extract_fields(reports).select("path", F.explode(row).alias("r")).select("path", "r.*")


def report_database(reports: DataFrame) -> DataFrame:
    return _with_section(reports, "database", "db_name", "inst_num", "startup_time")


def report_host(reports: DataFrame) -> DataFrame:
    return _with_section(reports, "host", "host_name", "platform", "cpus", "cores", "sockets")


def report_snapshots(reports: DataFrame) -> DataFrame:
    return _with_section(reports, "snapshot", "begin_snap", "begin_time", "end_snap", "end_time", "elapsed_min",
                         "db_time_min")


def report_memory(reports: DataFrame) -> DataFrame:
    return _with_section(reports, "memory", "sga_use_mb", "pga_use_mb")


def report_activity(reports: DataFrame) -> DataFrame:
    return _with_section(reports, "activity", *ACTIVITY_NAMES)


def report_storage_offload(reports: DataFrame) -> DataFrame:
    return _with_section(reports, "activity", *OFFLOAD_NAMES)


SUMMARY_COLUMNS = ["path", "report_key", "db_name", "inst_num", "startup_time", "host_name",
                   "platform", "cpus", "cores", "sockets", "begin_snap", "begin_time",
                   "end_snap", "end_time", "elapsed_min", "db_time_min", "sga_use_mb",
                   "pga_use_mb", "phys_read_total_bytes", "phys_write_total_bytes",
                   "bytes_sent_to_client", "offload_eligible_bytes",
                   "storage_index_saved_bytes", "partial_flash_writes"]


def report_summary(reports: DataFrame) -> DataFrame:
    """One typed row per report with every extracted field and the missing sections."""
    f = extract_fields(reports)
    missing = F.concat_ws(",", *[F.when(~F.col(f"has_{s}"), F.lit(s)) for s in SECTIONS])
    return f.select(*SUMMARY_COLUMNS, missing.alias("missing_sections"))


def checked_reports(reports: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each report held against the snapshot history: its status, and of which report it is a copy.

    Copies are found by a digest of the whole page. A report is fit for loading when
    its status is 'match' and it is no copy.
    """
    pages = html_reports(reports).select("path", F.sha2("html", 256).alias("digest"))
    firsts = pages.groupBy("digest").agg(F.min("path").alias("first"))
    copies = pages.join(firsts, "digest").select("path", F.when(F.col("first") != F.col("path"), F.col("first")).alias("copy_of"))
    f = extract_fields(reports).select("path", "dbid", "inst_num", "begin_snap", "end_snap", "elapsed_min")
    series = [F.col("dbid"), F.col("instance_number").alias("inst_num")]
    ends = snapshots.groupBy("dbid", "instance_number", "snap_id").agg(F.max("end_interval_time").alias("at"))
    known = snapshots.select(*series).distinct().withColumn("known", F.lit(True))

    def at(snap: str, name: str) -> DataFrame:
        return ends.select(*series, F.col("snap_id").alias(snap), F.col("at").alias(name))
    held = (f.join(known, ["dbid", "inst_num"], "left")
            .join(at("begin_snap", "began"), ["dbid", "inst_num", "begin_snap"], "left")
            .join(at("end_snap", "ended"), ["dbid", "inst_num", "end_snap"], "left")
            .withColumn("history_min", elapsed_seconds("began", "ended") / F.lit(60.0)))
    missing = [F.col(c).isNull() for c in ("dbid", "inst_num", "begin_snap", "end_snap", "elapsed_min")]
    status = (F.when(reduce(or_, missing), "incomplete").when(F.col("known").isNull(), "unknown_instance")
              .when(F.col("history_min").isNull(), "unknown_snapshot")
              .when(F.abs(F.col("elapsed_min") - F.col("history_min")) > 0.01, "differs").otherwise("match"))
    return held.join(copies, "path").select("path", "dbid", "inst_num", "begin_snap", "end_snap", "elapsed_min",
                                            "history_min", "copy_of", status.alias("status"))
