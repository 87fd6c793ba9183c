"""Reference SQL (DuckDB dialect) for queries whose result can be stated in plain SQL.

The statements are written independently of the Spark plans, directly from the
query definitions, and are used by the test-suite to cross-check the jobs over
the same tables registered as views under their table names. Statements that
build on another query's result (priced periods, vCPU rows, ...) read it from a
CTE named after that query.
"""

from __future__ import annotations

from importlib import resources

_PLAIN = ["vcpu_usage", "db_cpu_rate", "db_cpu_adjacent", "io_throughput", "redo_rate",
          "top_sql_by_elapsed", "snapshot_gaps", "history_quality_check",
          "billing_line_validation", "priced_periods", "cpu_minutes_per_hour",
          "os_cpu_busy_pct", "io_by_function", "sql_plan_efficiency", "wait_class_breakdown",
          "peak_pga", "memory_settings", "memory_parameters", "snapshot_coverage",
          "snapshot_range", "redo_daily", "counter_deltas", "sql_history", "sql_plan_changes",
          "wait_event_deltas", "io_weekly_profile", "write_weekly_profile",
          "redo_weekly_profile", "sql_io_profile", "os_cpu_counters", "version_inventory",
          "peak_logical_reads", "purge_snapshots", "report_keys", "io_by_filetype",
          "load_history", "fleet_error_digest", "client_inventory", "tablespace_runway",
          "parameter_history", "period_comparison", "billing_coverage_findings",
          "storage_wait_comparison", "recoverable_ranges", "purge_snapshot_range"]
# Statements that read the results of other queries, in the order they are defined as CTEs.
_BUILT_ON = {"elementary_intervals": ["priced_periods"],
             "assign_attributes": ["priced_periods"],
             "flatten_history": ["priced_periods", "assign_attributes"],
             "vcpu_daily_peak": ["vcpu_usage"],
             "cpu_trend": ["vcpu_usage"],
             "vcpu_summary": ["db_cpu_rate"],
             "io_series": ["io_throughput"],
             "backup_load_impact": ["vcpu_usage", "io_throughput"],
             "peak_causes": ["vcpu_usage", "io_by_function"],
             "consolidation_profile": ["vcpu_usage", "io_throughput", "redo_rate"],
             "fleet_capacity_report": ["vcpu_usage", "io_throughput", "peak_pga",
                                       "memory_settings"]}


def _read(name: str) -> str:
    return resources.files("fleetpulse.plans").joinpath(f"{name}.sql").read_text()


def _compose(name: str, inputs: list[str]) -> str:
    body = _read(name).split("\n", 1)[1].lstrip()
    assert body.startswith("WITH ")
    ctes = ", ".join(f"{n} AS ({_read(n)}\n)" for n in inputs)
    return f"WITH {ctes}, " + body[len("WITH "):]


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL over views named after the tables."""
    out = {name: _read(name) for name in _PLAIN}
    for name, inputs in _BUILT_ON.items():
        out[name] = _compose(name, inputs)
    out["cluster_cpu_series"] = _unclean_unscaled_cluster()
    trend = _read("cluster_cpu_trend").split("\n", 1)[1].lstrip()
    out["cluster_cpu_trend"] = (f"WITH cluster_cpu_series AS ({out['cluster_cpu_series']}\n), "
                                + trend[len("WITH "):])
    return out


def _unclean_unscaled_cluster() -> str:
    """The cluster series is built on vCPU rows with uplift 1.0 and no error filter."""
    vcpu = (_read("vcpu_usage").replace(" * 11 AS n", " * 1 AS n").replace(" * 10 AS d", " * 1 AS d")
            .replace(" AND error_count < 1", ""))
    body = _read("cluster_cpu_series").split("\n", 1)[1].lstrip()
    return f"WITH vcpu_usage AS ({vcpu}\n), " + body[len("WITH "):]
