"""Plan checks: no Python UDFs or cartesian products, filters and pruning reach the scan."""

import re

import pytest

from fleetpulse import jobs
from fleetpulse.plans import billing, cpu, io, memory, reports
from fleetpulse.sources.tables import Billing, History, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["cpu_minutes_per_hour", "io_by_function", "report_keys",
                                  "assign_attributes", "sql_plan_efficiency", "counter_deltas"])
def test_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_pushdown_and_pruning(spark, sf001):
    plan = _plan(cpu.vcpu_usage(History.load(spark, sf001)))
    assert "PushedFilters: [In(stat_name, [DB CPU,background cpu time])" in plan
    assert "ReadSchema: struct<dbid:bigint,instance_number:int,snap_id:bigint,stat_name:string,value:bigint>" in plan
    assert "GreaterThan(begin_interval_time" in plan


@pytest.mark.parametrize("name, table", [("counter_deltas", "stat_values"), ("counter_resets", "stat_values"),
                                         ("wait_class_breakdown", "system_events"),
                                         ("io_by_function", "iostat_detail"), ("io_by_filetype", "iostat_detail")])
def test_facts_are_read_once_and_hashed(spark, sf001, name, table):
    fixed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in fixed}
    try:
        for key, value in fixed.items():
            spark.conf.set(key, value)
        plan = _plan(getattr(jobs, name)(spark, sf001))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    scans = [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]
    assert len(scans) == 1, plan
    # only the small table of instances, whose names are texts, may be sorted to drop its copies
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "host_name" not in line]


def test_large_stays_are_never_dealt_by_stay_alone(spark, sf001):
    fixed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in fixed}
    try:
        for key, value in fixed.items():
            spark.conf.set(key, value)
        b = Billing.load(spark, sf001)
        plan = _plan(billing.flatten_history(billing.assign_attributes(billing.priced_periods(b)))).splitlines()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    by_stay = [i for i, line in enumerate(plan) if re.search(r"Exchange hashpartitioning\(stay_id#\d+L, \d+\)", line)]
    # only combined rows (distinct dates, blocks of dates) and segments between dates may meet on the stay
    combined = re.compile(r"Aggregate\(keys?=\[stay_id|next_d#\d+ AS seg_to")
    assert by_stay and all(combined.search(plan[i + 1]) for i in by_stay), [plan[i:i + 2] for i in by_stay]


def test_report_sections_parse_once(spark, sf001):
    plan = _plan(reports.report_database(read_table(spark, sf001, "workload_reports")))
    assert "has_database" not in "".join(line for line in plan.splitlines() if "Filter" in line)
    assert sum("Filter" in line and "regexp_extract_all" in line for line in plan.splitlines()) == 0


def test_reports_never_shuffle(spark, sf001):
    assert "Exchange" not in _plan(reports.report_summary(read_table(spark, sf001, "workload_reports")))


def test_capacity_report_scans_the_facts_once(spark, sf001):
    report = jobs.fleet_capacity_report(spark, sf001)
    assert not [f for f in report.inputFiles() if "stat_values.parquet" in f]
    h = History.load(spark, sf001)
    direct = memory.fleet_capacity_report(cpu.vcpu_usage(h), io.io_throughput(h), memory.peak_pga(h), memory.memory_settings(h))
    assert sorted(map(str, report.collect())) == sorted(map(str, direct.collect()))
