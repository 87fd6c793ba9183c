"""Sinks: round trips through fresh folders, keyed results and report files."""

from fleetpulse import jobs
from fleetpulse.plans import reports

from .test_reports import _report


def test_vcpu_extract_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "vcpu")
    jobs.vcpu_extract(spark, sf001, out)
    back = spark.read.option("sep", "|").csv(out)
    assert back.count() == jobs.vcpu_usage(spark, sf001).count()
    assert len(back.columns) == 7


def test_report_files_read_whole(spark, tmp_path):
    folder = tmp_path / "reports"
    (folder / "db1").mkdir(parents=True)
    (folder / "db1" / "a.html").write_text(_report())
    (folder / "db1" / "b.html.bak").write_text(_report())
    rows = reports.report_summary(reports.read_reports(spark, str(folder))).collect()
    assert len(rows) == 1 and rows[0].report_key == "SALES_sales1_10-11"
    out = str(tmp_path / "extract")
    jobs.report_extract(spark, str(folder), out)
    line = spark.read.text(out).collect()[0].value
    assert line.startswith("SALES_sales1_10-11|")


def test_keyed_results(spark, sf001, tmp_path):
    res, bad = str(tmp_path / "res"), str(tmp_path / "bad")
    kept = jobs.store_vcpu_results(spark, sf001, result_path=res, violations_path=bad)
    assert kept.count() > 0
    total = jobs.vcpu_usage(spark, sf001).count()
    assert kept.count() + spark.read.parquet(bad).count() == total
    assert kept.groupBy("hostname", "instance", "begin_snap", "end_snap").count() \
        .filter("count > 1").count() == 0
    redo = jobs.store_redo_results(spark, sf001)
    assert redo.filter("hostname IS NULL OR length(hostname) > 25").count() == 0


def test_tagged_lines_written_as_text(spark, sf001, tmp_path):
    from fleetpulse.sources.sinks import write_lines
    lines = jobs.vcpu_tagged_lines(spark, sf001)
    out = str(tmp_path / "lines")
    write_lines(lines, out, header="marker,host,instance,snap,name,time,vcpu")
    back = [r.value for r in spark.read.text(out).collect()]
    assert len(back) == lines.count() + 1
    assert back.count("marker,host,instance,snap,name,time,vcpu") == 1


def test_quarantine_writers(spark, sf001, tmp_path):
    from fleetpulse.plans import billing, history
    from fleetpulse.sources.tables import Billing, History
    h = History.load(spark, sf001)
    split = str(tmp_path / "split")
    q, clean = f"{split}/table=quarantine", f"{split}/table=clean/issue=ok"
    written = history.write_quality_split(history.classify_counter_rows(h), split)
    assert sorted(written.collect()) == sorted(history.history_quality_check(h).collect())
    assert set(spark.read.parquet(clean).columns) == set(h.stat_values.columns)
    counts = {r.issue: r.rows for r in history.history_quality_check(h)
              .groupBy("issue").agg({"rows": "sum"}).withColumnRenamed("sum(rows)", "rows").collect()}
    assert spark.read.parquet(clean).count() == counts.get("ok", 0)
    assert spark.read.parquet(q).count() == sum(v for k, v in counts.items() if k != "ok")
    b = Billing.load(spark, sf001)
    lq = str(tmp_path / "lines_q")
    billing.write_line_quarantine(b, lq)
    bad = sum(r.lines for r in billing.billing_line_validation(b).collect() if r.issue != "ok")
    assert spark.read.parquet(lq).count() == bad
