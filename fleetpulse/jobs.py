"""Runnable jobs: one function per report, taking ``(spark, root)``.

``root`` is the warehouse folder holding the tables (``snapshots``,
``stat_values``, ``workload_reports``, ``stays`` ...). Each function loads what
it needs with declared schemas and returns a lazy DataFrame; parameters default
to the values the reports are normally run with and can be overridden.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.plans import (backup_load, billing, cpu, forecast, history, io, logs, memory, operations, peaks, planning,
                              range_purge, recovery, reports, service_levels, sqlstats, waits)
from fleetpulse.plans.catalog import Catalog
from fleetpulse.session import materialize, shared_dir
from fleetpulse.sources.files import read_metrics_csv
from fleetpulse.sources.sinks import write_delimited, write_keyed, write_lines
from fleetpulse.sources.tables import SCHEMAS, Billing, History, read_labelled, read_table
from fleetpulse.sources.versions import VersionedTables

AS_OF = "2026-03-31 00:00:00"


def _h(spark: SparkSession, root: str) -> History:
    return History.load(spark, root)


def _reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workload_reports")


# CPU
def vcpu_usage(spark, root, as_of=AS_OF, days=90, uplift=1.1, clean=True, gap_policy="keep",
               extract_path=None):
    """vCPUs used per instance and snapshot; also written as a pipe-delimited extract."""
    rows = materialize(cpu.vcpu_usage(_h(spark, root), as_of, days, uplift, clean, gap_policy), "vcpu")
    write_delimited(rows, extract_path or shared_dir(spark, "vcpu_extract"))
    return rows


def cpu_minutes_per_hour(spark, root, as_of=AS_OF, days=7):
    return cpu.cpu_minutes_per_hour(_h(spark, root), as_of, days)


def db_cpu_adjacent(spark, root):
    return cpu.db_cpu_adjacent(_h(spark, root))


def db_cpu_rate(spark, root):
    return cpu.db_cpu_rate(_h(spark, root))


def os_cpu_counters(spark, root):
    return cpu.os_cpu_counters(_h(spark, root))


def os_cpu_busy_pct(spark, root):
    return cpu.os_cpu_busy_pct(_h(spark, root))


def cluster_cpu_series(spark, root, as_of=AS_OF, days=90):
    h = _h(spark, root)
    return cpu.cluster_cpu_series(cpu.vcpu_usage(h, as_of, days, uplift=1.0, clean=False))


def cpu_trend(spark, root, as_of=AS_OF, days=90):
    return cpu.cpu_trend(cpu.vcpu_usage(_h(spark, root), as_of, days))


def cluster_cpu_trend(spark, root, as_of=AS_OF, days=90, repo_root=None):
    """Merge the fleet's exports into the central repository, then trend cluster vCPU
    computed from the repository (unclean, unscaled)."""
    repo, exports = repo_root or shared_dir(spark, "repository"), shared_dir(spark, "exports")
    h = _h(spark, root)
    history.write_exports(h, exports)
    history.load_exports(spark, exports, repo)
    central = History(snapshots=read_table(spark, repo, "snapshots"), instances=h.instances,
                      stat_values=read_table(spark, repo, "stat_values"),
                      system_events=h.system_events, iostat=h.iostat, sqlstats=h.sqlstats)
    series = cpu.cluster_cpu_series(cpu.vcpu_usage(central, as_of, days, uplift=1.0, clean=False))
    return cpu.cluster_cpu_trend(series)


def vcpu_daily_peak(spark, root, as_of=AS_OF, days=90):
    h = _h(spark, root)
    return cpu.vcpu_daily_peak(cpu.vcpu_usage(h, as_of, days), h)


def cpu_forecast(spark, root, cut="2026-03-29 00:00:00", days=7):
    return forecast.cpu_forecast(cpu.vcpu_usage(_h(spark, root)), cut, days)


def peak_causes(spark, root, k=5, as_of=AS_OF):
    """The heaviest statement, wait event and I/O function in each instance's busiest snapshots."""
    h = _h(spark, root)
    found = materialize(peaks.busiest_snapshots(cpu.vcpu_usage(h, as_of), k), "peaks")
    return peaks.peak_causes(found, h.sqlstats, waits.event_deltas(h, as_of), io.io_by_function(h, as_of))


def vcpu_summary(spark, root):
    return cpu.vcpu_summary(cpu.db_cpu_rate(_h(spark, root)))


def vcpu_quantiles_approx(spark, root, as_of=AS_OF, days=90):
    return cpu.vcpu_quantiles_approx(cpu.vcpu_usage(_h(spark, root), as_of, days))


def store_vcpu_results(spark, root, as_of=AS_OF, days=90, result_path=None,
                       violations_path=None):
    """Write vCPU rates to the keyed result table, and rows that break its rules beside it."""
    from fleetpulse.plans.results import store_vcpu_results as store
    return store(_h(spark, root), as_of, days, result_path or shared_dir(spark, "vcpu_results"),
                 violations_path or shared_dir(spark, "vcpu_violations"))


def vcpu_tagged_lines(spark, root, as_of=AS_OF, days=90, out_path=None):
    """vCPU rates as marker-tagged lines, written as text and read back."""
    from fleetpulse.plans.results import vcpu_tagged_lines as lines
    path = out_path or shared_dir(spark, "vcpu_lines")
    write_lines(lines(cpu.vcpu_usage(_h(spark, root), as_of, days)), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


# I/O and redo
def io_throughput(spark, root, as_of=AS_OF, days=30):
    return io.io_throughput(_h(spark, root), as_of, days)


def io_by_function(spark, root, as_of=AS_OF, days=30):
    return io.io_by_function(_h(spark, root), as_of, days)


def io_by_filetype(spark, root, as_of=AS_OF, days=1):
    return io.io_by_filetype(_h(spark, root), as_of, days)


def io_weekly_profile(spark, root):
    return io.io_weekly_profile(_h(spark, root))


def write_weekly_profile(spark, root):
    return io.write_weekly_profile(_h(spark, root))


def redo_weekly_profile(spark, root):
    return io.redo_weekly_profile(_h(spark, root))


def redo_rate(spark, root, result_path=None, violations_path=None):
    """Redo rates per snapshot; also stored in the keyed redo result table."""
    from fleetpulse.plans.results import REDO_RESULT, redo_result_rows
    rows = materialize(io.redo_rate(_h(spark, root)), "redo")
    write_keyed(redo_result_rows(rows), REDO_RESULT, result_path or shared_dir(spark, "redo_results"),
                violations_path or shared_dir(spark, "redo_violations"))
    return rows


def store_redo_results(spark, root, result_path=None, violations_path=None):
    """Write redo rates to the keyed redo result table, and rows that break its rules
    beside it; returns the stored results."""
    from fleetpulse.plans.results import REDO_RESULT, redo_result_rows
    return write_keyed(redo_result_rows(io.redo_rate(_h(spark, root))), REDO_RESULT,
                       result_path or shared_dir(spark, "redo_results"),
                       violations_path or shared_dir(spark, "redo_violations"))


def vcpu_extract(spark, root, out_path, as_of=AS_OF, days=90):
    """Write vcpu_usage for the whole fleet as a pipe-delimited extract at ``out_path``."""
    vcpu_usage(spark, root, as_of, days, extract_path=out_path)


def report_extract(spark, folder, out_path):
    """Read every ``.html`` report under ``folder`` whole and write one pipe-delimited
    line per report, key first, replacing earlier output."""
    summary = reports.report_summary(reports.read_reports(spark, folder))
    cols = ["report_key"] + [c for c in summary.columns if c != "report_key"]
    write_delimited(summary.select(*cols), out_path, sep="|")


def redo_daily(spark, root, as_of=AS_OF, days=90):
    return io.redo_daily(_h(spark, root), as_of, days)


def peak_logical_reads(spark, root, as_of=AS_OF, days=90, instance_number=1, k=1):
    return io.peak_logical_reads(_h(spark, root), as_of, days, instance_number, k)


def io_series(spark, root, as_of=AS_OF, days=30):
    return io.io_series(io.io_throughput(_h(spark, root), as_of, days))


# Waits and statements
def wait_event_deltas(spark, root, event_name="direct path read", as_of=AS_OF, days=3):
    return waits.wait_event_deltas(_h(spark, root), event_name, as_of, days)


def wait_class_breakdown(spark, root):
    return waits.wait_class_breakdown(_h(spark, root))


def sql_history(spark, root, sql_id=sqlstats.MONITOR_SQL_ID, instance_number=1):
    return sqlstats.sql_history(_h(spark, root), sql_id, instance_number)


def sql_plan_efficiency(spark, root, sql_id=sqlstats.MONITOR_SQL_ID):
    return sqlstats.sql_plan_efficiency(_h(spark, root), sql_id)


def sql_io_profile(spark, root, sql_id=sqlstats.MONITOR_SQL_ID, instance_number=1):
    return sqlstats.sql_io_profile(_h(spark, root), sql_id, instance_number)


def top_sql_by_elapsed(spark, root, k=10):
    return sqlstats.top_sql_by_elapsed(_h(spark, root), k)


def sql_plan_changes(spark, root):
    return sqlstats.sql_plan_changes(_h(spark, root))


def sql_plan_regressions(spark, root, factor=2.0):
    return sqlstats.sql_plan_regressions(sqlstats.plan_figures(_h(spark, root)), factor)


def response_time_levels(spark, root, periods=None, summaries_path=None):
    """Statement response times per schema and period. The daily summaries are stored first, and every
    period is answered from them; by default six weeks and the month of March 2026."""
    path = summaries_path or shared_dir(spark, "response_times")
    h = _h(spark, root)
    service_levels.daily_response_times(h.sqlstats, h.snapshots).write.mode("overwrite").parquet(path)
    march = [(date(2026, 3, 1), date(2026, 3, 31))]
    return service_levels.response_time_levels(spark.read.parquet(path), periods or service_levels.weeks("2026-02-23", 6) + march)


# Memory, inventory, capacity
def peak_pga(spark, root):
    return memory.peak_pga(_h(spark, root))


def memory_settings(spark, root):
    return memory.memory_settings(_h(spark, root))


def memory_parameters(spark, root):
    return memory.memory_parameters(_h(spark, root))


def version_inventory(spark, root):
    return memory.version_inventory(_h(spark, root))


def fleet_capacity_report(spark, root, as_of=AS_OF):
    h = _h(spark, root)
    h = replace(h, stat_values=materialize(memory.capacity_counters(h.stat_values), "capacity-counters"))
    return memory.fleet_capacity_report(cpu.vcpu_usage(h, as_of, 90), io.io_throughput(h, as_of, 30),
                                        memory.peak_pga(h), memory.memory_settings(h))


# Snapshots and history maintenance
def snapshot_coverage(spark, root):
    return history.snapshot_coverage(_h(spark, root))


def snapshot_range(spark, root, start="2026-03-30 08:00:00", end="2026-03-30 18:00:00"):
    return history.snapshot_range(_h(spark, root), start, end)


def snapshot_gaps(spark, root):
    return history.snapshot_gaps(_h(spark, root))


def restart_timeline(spark, root):
    return history.restart_timeline(_h(spark, root))


def counter_deltas(spark, root):
    return history.counter_deltas(_h(spark, root))


def counter_resets(spark, root):
    return history.counter_resets(_h(spark, root))


def history_quality_check(spark, root, folder=None):
    """Count issues per database; also write the rows with an issue and the clean table to a new ``folder``."""
    return history.write_quality_split(history.classify_counter_rows(_h(spark, root)), folder or shared_dir(spark, "quality"))


def purge_snapshots(spark, root, as_of=AS_OF, retention_days=8, out_root=None):
    """Rewrite every history table without expired rows, and count what went."""
    h = _h(spark, root)
    history.rewrite_without_expired(h, out_root or shared_dir(spark, "purged"), as_of, retention_days)
    return history.purge_snapshots(h, as_of, retention_days)


def purge_snapshot_range(spark, root, ranges=None, store_root=None):
    """Remove snapshot ranges (``dbid, low, high``) from all history tables at once, and count what went.

    ``store_root`` names a store made by an earlier run; without it, the tables of ``root`` are stored
    anew first. By default the snapshots of 2026-03-30 go."""
    store = VersionedTables(spark, store_root or shared_dir(spark, "versioned_history"))
    if store.latest()[1] is None:
        range_purge.import_history(store, history.tables(_h(spark, root)))
    return range_purge.purge_ranges(store, ranges or range_purge.ranges_of_day(store.read("snapshots"), "2026-03-30"))


def load_history(spark, root, repo_root=None, exports_root=None):
    """Merge the exports of all databases into a central repository, and once more, which
    adds nothing; returns the repository's counter rows. ``exports_root`` names a folder of
    exports (``<table>/origin=<label>``); without it, each database of ``root`` is exported first."""
    repo, exports = repo_root or shared_dir(spark, "repository"), exports_root
    if exports is None:
        exports = shared_dir(spark, "exports")
        history.write_exports(_h(spark, root), exports)
    for _ in range(2):
        history.load_exports(spark, exports, repo)
    stored = read_table(spark, repo, "stat_values")
    return stored.select(*SCHEMAS["stat_values"].fieldNames())


# Reports
def _report_files(spark, root, folder):
    """The report files of ``folder``; without it, the stored reports are written out as files first."""
    if folder:
        return reports.read_reports(spark, folder)
    folder = shared_dir(spark, "reports")
    reports.write_reports(_reports(spark, root), folder)
    return reports.read_labelled_reports(spark, folder)


def report_summary(spark, root, extract_path=None, folder=None):
    """One row per report file; also written as a pipe-delimited extract."""
    rows = materialize(reports.report_summary(_report_files(spark, root, folder)), "report_summary")
    write_delimited(rows, extract_path or shared_dir(spark, "report_extract"))
    return rows


def load_reports(spark, root, folder=None, extract_path=None, quarantine_path=None):
    """Hold every report against the snapshot history. Those that agree go to a pipe-delimited
    extract; copies and all others to a quarantine table, with the reason. ``folder`` names a
    folder of report files; without it, the stored reports are written out as files first."""
    pages = _report_files(spark, root, folder)
    checked = materialize(reports.checked_reports(pages, read_table(spark, root, "snapshots")), "checked_reports")
    fit = (F.col("status") == "match") & F.col("copy_of").isNull()
    loaded = reports.report_summary(pages.join(checked.filter(fit), "path", "left_semi"))
    write_delimited(loaded, extract_path or shared_dir(spark, "report_extract"))
    reason = F.when(F.col("status") == "match", "copy").otherwise(F.col("status"))
    (checked.filter(~fit).select("path", reason.alias("reason"), "copy_of")
     .write.mode("overwrite").parquet(quarantine_path or shared_dir(spark, "report_quarantine")))
    return checked


def report_keys(spark, root):
    return reports.report_keys(_reports(spark, root))


def report_cells(spark, root):
    return reports.report_cells(_reports(spark, root))


def classify_sections(spark, root):
    return reports.classify_sections(_reports(spark, root))


def report_database(spark, root):
    return reports.report_database(_reports(spark, root))


def report_host(spark, root):
    return reports.report_host(_reports(spark, root))


def report_snapshots(spark, root):
    return reports.report_snapshots(_reports(spark, root))


def report_memory(spark, root):
    return reports.report_memory(_reports(spark, root))


def report_activity(spark, root):
    return reports.report_activity(_reports(spark, root))


def report_storage_offload(spark, root):
    return reports.report_storage_offload(_reports(spark, root))


# Billing
def _b(spark, root):
    return Billing.load(spark, root)


def priced_periods(spark, root):
    return billing.priced_periods(_b(spark, root))


def elementary_intervals(spark, root):
    return billing.elementary_intervals(billing.priced_periods(_b(spark, root)))


def assign_attributes(spark, root):
    return billing.assign_attributes(billing.priced_periods(_b(spark, root)))


def flatten_history(spark, root, as_of=AS_OF, out_path=None):
    """Build the type-2 history, replace the stored table, and return the stored rows."""
    b = _b(spark, root)
    hist = billing.flatten_history(billing.assign_attributes(billing.priced_periods(b)), as_of)
    path = out_path or shared_dir(spark, "price_history")
    billing.write_history(hist, path)
    return spark.read.parquet(path)


def billing_line_validation(spark, root, quarantine_path=None):
    """Count service lines per problem; also write the lines with a problem."""
    billing.write_line_quarantine(_b(spark, root), quarantine_path or shared_dir(spark, "line_quarantine"))
    return billing.billing_line_validation(_b(spark, root))


def billing_coverage_findings(spark, root, as_of="2026-03-31"):
    return billing.billing_coverage_findings(_b(spark, root), as_of)


# Planning
def consolidation_profile(spark, root, chosen=None):
    """Load by weekday and hour of instances that would share a server. ``chosen`` holds
    (site, instance_name in lower case); by default a site's hosts share a domain."""
    h = _h(spark, root)
    loads = {"vcpu": cpu.vcpu_usage(h), "io_bytes_per_sec": io.io_throughput(h), "redo_bytes_per_sec": io.redo_rate(h)}
    return planning.consolidation_profile(chosen or planning.site_instances(h.instances), loads)


def period_comparison(spark, root, as_of=AS_OF, days=7):
    return planning.period_comparison(_h(spark, root), as_of, days)


def parameter_history(spark, root, exports_root=None):
    """Settings over time, gathered from one extract per database; see :func:`load_history`."""
    exports = exports_root or shared_dir(spark, "exports")
    if exports_root is None:
        history.write_exports(_h(spark, root), exports, stat_class="parameter")
    return planning.parameter_history(*[read_labelled(spark, exports, t) for t in ("stat_values", "snapshots")])


def tablespace_runway(spark, root):
    return planning.tablespace_runway(read_table(spark, root, "data_file_usage"))


def storage_wait_comparison(spark, root, samples_path=None):
    """Waits beside file-system latency. The samples are CSV files with a header, where NA
    means missing; without ``samples_path``, the stored samples are exported so first."""
    path = samples_path or shared_dir(spark, "nfs_samples")
    if samples_path is None:
        read_table(spark, root, "nfs_samples").write.csv(path, header=True, nullValue="NA")
    return planning.storage_wait_comparison(_h(spark, root), read_metrics_csv(spark, path, SCHEMAS["nfs_samples"]))


def recoverable_ranges(spark, root):
    return recovery.recoverable_ranges(read_table(spark, root, "backup_files"))


# Collected lines
def fleet_error_digest(spark, root):
    return logs.fleet_error_digest(read_table(spark, root, "collected_lines"))


def message_patterns(spark, root):
    return logs.message_patterns(read_table(spark, root, "collected_lines"))


def client_inventory(spark, root):
    return logs.client_inventory(read_table(spark, root, "collected_lines"))


def error_lines(spark, root):
    return operations.error_lines(Catalog(spark, root).script_lines())


def clean_spool(spark, root):
    return operations.clean_spool(Catalog(spark, root).script_lines(), ["INSTANCE_NAME", "NAME", "TYPE", "VALUE", "VERSION"])


def monthly_log_archive(spark, root, out_path=None):
    """Listener logs as one compressed set per host and month; returns the lines of each set."""
    out = out_path or shared_dir(spark, "listener_archive")
    operations.monthly_log_archive(Catalog(spark, root).listener_lines(), out)
    return spark.read.text(out).groupBy("host", "month").count()


# Storage and backups
def tablespace_alerts(spark, root, pct=85):
    c = Catalog(spark, root)
    return operations.tablespace_alerts(c.data_files(), c.free_space(), pct)


def tablespace_headroom(spark, root):
    c = Catalog(spark, root)
    return operations.tablespace_headroom(c.data_files(), c.segments())


def backup_sessions(spark, root):
    return operations.backup_sessions(Catalog(spark, root).backup_sets())


def obsolete_backups(spark, root, as_of=AS_OF, window_days=7, redundancy=2):
    return operations.obsolete_backups(Catalog(spark, root).backup_sets(), as_of, window_days, redundancy)


def overdue_backups(spark, root, as_of=AS_OF, days=7):
    return operations.overdue_backups(Catalog(spark, root).backup_listing(), as_of, days)


def backup_load_impact(spark, root, hours_before=6):
    """What each backup run cost the instances of its database, against the hours before."""
    h = _h(spark, root)
    return backup_load.backup_load_impact(read_table(spark, root, "backup_files"), h.snapshots, cpu.vcpu_usage(h),
                                          io.io_throughput(h), hours_before)


def archive_purge_bounds(spark, root, keep=50):
    c = Catalog(spark, root)
    return operations.archive_purge_bounds(c.archived_logs(), c.log_resets(), keep)


def nfs_summary(spark, root):
    return operations.nfs_summary(Catalog(spark, root).file_system_samples())


def nfs_total_throughput(spark, root):
    return operations.nfs_total_throughput(Catalog(spark, root).file_system_samples())


# Streaming
def report_intake(spark, root, work_dir=None):
    """Take in all report files that have arrived, and return the extract: one row per distinct report."""
    from fleetpulse.sources.tables import table_path
    from fleetpulse.streaming.report_intake import read_intake, start_report_intake
    work = work_dir or shared_dir(spark, "report_intake")
    start_report_intake(spark, table_path(spark, root, "workload_reports"), work).awaitTermination()
    return read_intake(spark, work)


def vcpu_usage_incremental(spark, root, as_of=AS_OF, days=90, work_dir=None):
    """Run the incremental vCPU stream over the snapshot and counter files until all
    available input is processed, then return the result table."""
    from fleetpulse.session import shared_dir as _shared
    from fleetpulse.sources.tables import table_path
    from fleetpulse.streaming.vcpu_incremental import read_result, start_vcpu_incremental
    work = work_dir or _shared(spark, "vcpu_incremental")
    query = start_vcpu_incremental(
        spark, table_path(spark, root, "snapshots"), table_path(spark, root, "stat_values"),
        read_table(spark, root, "db_instances"), f"{work}/store", f"{work}/result",
        f"{work}/checkpoint", as_of=as_of, days=days)
    query.awaitTermination()
    return read_result(spark, f"{work}/result")
