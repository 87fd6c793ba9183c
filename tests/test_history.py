"""History maintenance: merging exports, purging, quality classes."""

import pytest
from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.plans import history
from fleetpulse.sources.tables import History, read_table


def test_merge_is_idempotent_and_order_free(spark, sf001, tmp_path):
    h = History.load(spark, sf001)
    repo_a, repo_b = str(tmp_path / "a"), str(tmp_path / "b")
    ids = sorted(r.dbid for r in h.snapshots.select("dbid").distinct().collect())
    for order, repo in ((ids, repo_a), (ids[::-1], repo_b)):
        for dbid in order + order:
            export = {"snapshots": h.snapshots.filter(F.col("dbid") == dbid),
                      "stat_values": h.stat_values.filter(F.col("dbid") == dbid)}
            history.merge_export(spark, export, repo)
    a = read_table(spark, repo_a, "stat_values")
    b = read_table(spark, repo_b, "stat_values")
    expected = h.stat_values.dropDuplicates(["dbid", "instance_number", "snap_id", "stat_id"])
    assert a.count() == expected.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_mixed_export_is_refused(spark, sf001, tmp_path):
    h = History.load(spark, sf001)
    with pytest.raises(history.MixedExportError):
        history.merge_export(spark, {"stat_values": h.stat_values}, str(tmp_path / "r"))


def test_quality_classes_sum_to_stored_rows(spark, sf001):
    q = jobs.history_quality_check(spark, sf001)
    stored = History.load(spark, sf001).stat_values.groupBy("dbid").count()
    j = q.groupBy("dbid").agg(F.sum("rows").alias("s")).join(stored, "dbid")
    assert j.filter(F.col("s") != F.col("count")).count() == 0


def test_purge_rewrite_matches_counts(spark, sf001, tmp_path):
    h = History.load(spark, sf001)
    counts = {r.table_name: r for r in history.purge_snapshots(h, retention_days=3).collect()}
    out = str(tmp_path / "kept")
    history.rewrite_without_expired(h, out, "2026-03-31 00:00:00", 3)
    for name in ("snapshots", "stat_values", "sqlstats"):
        assert read_table(spark, out, name).count() == counts[name].rows_after
    assert counts["stat_values"].rows_removed > 0


def test_classified_rows_keep_every_copy(spark, sf001, monkeypatch):
    monkeypatch.setattr(history, "COPY_CHUNK", 1)
    h = History.load(spark, sf001)
    rows = history.classify_counter_rows(h)
    assert rows.count() == h.stat_values.count()
    counts = {(r.dbid, r.issue): r["count"] for r in rows.groupBy("dbid", "issue").count().collect()}
    direct = {(r.dbid, r.issue): r.rows for r in history.history_quality_check(h).collect()}
    assert counts == direct


def test_restart_timeline(spark):
    from datetime import datetime

    from .builders import history as build, hourly_snapshots
    snaps = hourly_snapshots([(1, "A", 0), (2, "A", 0), (5, "B", 0), (6, "B", 0)])
    starts = sorted({s["startup_time"] for s in snaps})
    inst = [dict(dbid=1, instance_number=1, startup_time=starts[0], instance_name="i1",
                 host_name="hostA.example.invalid", db_name="DB1", version="19.0"),
            dict(dbid=1, instance_number=1, startup_time=starts[1], instance_name="i1",
                 host_name="hostB.example.invalid", db_name="DB1", version="19.0")]
    h = build(spark, snaps, [], instances=inst + inst[:1])
    rows = history.restart_timeline(h).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.startup_time == starts[1] and r.prev_startup_time == starts[0]
    assert r.prev_last_snapshot_end == datetime(2026, 3, 20, 2, 0)
    assert r.downtime_s == int((starts[1] - datetime(2026, 3, 20, 2, 0)).total_seconds())
    assert r.host_changed and not r.version_changed


def test_load_refuses_an_export_that_mixes_databases(spark, sf001, tmp_path):
    h = History.load(spark, sf001)
    exports, repo = str(tmp_path / "exports"), str(tmp_path / "repo")
    for name, df in (("snapshots", h.snapshots), ("stat_values", h.stat_values)):
        df.withColumn("origin", F.lit("site-a")).write.partitionBy("origin").parquet(f"{exports}/{name}")
    with pytest.raises(history.MixedExportError):
        jobs.load_history(spark, sf001, repo_root=repo, exports_root=exports)
    assert not (tmp_path / "repo").exists()


def test_merge_reads_only_its_own_partitions(spark, sf001, tmp_path):
    h = History.load(spark, sf001)
    repo = str(tmp_path / "repo")
    first, last = h.snapshots.agg(F.min("dbid"), F.max("dbid")).first()
    history.merge_export(spark, {"snapshots": h.snapshots.filter(F.col("dbid") == first)}, repo)
    # a file that is no Parquet in another database's partition would fail a merge that reads it
    broken = tmp_path / "repo" / "snapshots" / f"dbid={last}"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("made up for this test, not a Parquet file")
    history.merge_export(spark, {"snapshots": h.snapshots.filter(F.col("dbid") == first)}, repo)
    stored = spark.read.parquet(f"{repo}/snapshots/dbid={first}")
    assert stored.count() == h.snapshots.filter(F.col("dbid") == first).select("instance_number", "snap_id").distinct().count()
