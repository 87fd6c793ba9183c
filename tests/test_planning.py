"""Lists of instances, recovery ranges, and reports held against the history."""

from datetime import timedelta

from fleetpulse import jobs
from fleetpulse.operators import counters
from fleetpulse.plans import recovery
from fleetpulse.plans.reports import checked_reports
from fleetpulse.sources.tables import SCHEMAS, History

from .builders import T0, frame, hourly_snapshots
from .test_reports import _report


def _file(file_type, thread, begin, end, session=0, status="A"):
    at = [None if h is None else T0 + timedelta(hours=h) for h in (begin, end)]
    return dict(dbid=1, thread=thread, file_type=file_type, start_time=at[0], end_time=at[1], session_id=session, status=status)


def test_recovery_needs_every_thread_since_the_backup(spark):
    rows = [_file("R", 1, h, h + 1) for h in range(0, 40) if h != 20]
    rows += [_file("R", 2, 0, 15), _file("R", 2, 5, 10), _file("R", 2, 15, 38)]
    rows += [_file("D", 1, 2, 3, 1), _file("D", 1, 2, 4, 1), _file("D", 1, 19, 22, 2), _file("D", 1, 25, 26, 3, "X"),
             _file("D", 1, 30, None, 4), _file("D", 1, 31, 32, 5), _file("D", 1, 33, 34, 6)]
    got = recovery.recoverable_ranges(frame(spark, "backup_files", rows + rows)).collect()
    hours = sorted(tuple(int((t - T0).total_seconds() // 3600) for t in r[1:]) for r in got)
    assert hours == [(4, 20), (32, 38)]


def test_reports_are_held_against_the_history(spark, tmp_path):
    snaps = hourly_snapshots([(10, "A", 0), (11, "A", 0)])
    snaps[1]["end_interval_time"] = snaps[0]["end_interval_time"] + timedelta(minutes=60, seconds=3)
    pages = {"r/b.html": _report(), "r/a.html": _report(), "r/c.html": _report().replace("60.05", "61.00"),
             "r/d.html": _report().replace("<td>11</td>", "<td>12</td>"), "r/e.html": "<html></html>",
             "r/f.html": _report().replace("<td>SALES</td><td>1</td>", "<td>SALES</td><td>2</td>"), "r/g.txt": _report()}
    reports = spark.createDataFrame(list(pages.items()), SCHEMAS["workload_reports"])
    got = {r.path: (r.status, r.copy_of) for r in checked_reports(reports, frame(spark, "snapshots", snaps)).collect()}
    assert got == {"r/a.html": ("match", None), "r/b.html": ("match", "r/a.html"), "r/c.html": ("differs", None),
                   "r/d.html": ("unknown_snapshot", None), "r/e.html": ("incomplete", None),
                   "r/f.html": ("unknown_instance", None)}


def test_report_files_are_loaded_or_set_aside(spark, sf001, tmp_path):
    folder = tmp_path / "reports"
    folder.mkdir()
    stored = spark.read.parquet(f"{sf001}/workload_reports.parquet").collect()
    for i, r in enumerate(stored):
        (folder / f"{i:04}.html").write_text(r.html)
    extract, aside = str(tmp_path / "extract"), str(tmp_path / "aside")
    checked = jobs.load_reports(spark, sf001, str(folder), extract, aside)
    fit = checked.filter("status = 'match' and copy_of is null").count()
    assert checked.count() == len(stored) and 0 < fit
    assert spark.read.text(extract).filter("value like '%.html%'").count() == fit
    assert spark.read.parquet(aside).count() == len(stored) - fit


def test_tasks_of_the_period_comparison_hold_a_bounded_number_of_rows(spark, sf001, monkeypatch):
    expected = sorted(jobs.period_comparison(spark, sf001).collect())
    monkeypatch.setattr(counters, "ROWS_PER_TASK", 50)
    spread = jobs.period_comparison(spark, sf001)
    h = History.load(spark, sf001)
    partitions = -(-(h.stat_values.count() + h.system_events.count()) // 50)
    assert f", {partitions}" in spread._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(spread.collect()) == expected
