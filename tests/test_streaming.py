"""Streaming jobs: incremental vCPU with late rows and restarts; host sample ingestion."""

import os
from dataclasses import replace

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.plans import cpu
from fleetpulse.sources.tables import History, read_table
from fleetpulse.streaming import vcpu_incremental
from fleetpulse.streaming.host_samples import start_ingest
from fleetpulse.streaming.vcpu_incremental import read_result, start_vcpu_incremental

from .builders import history, hourly_snapshots, stat
from .conftest import assert_same_rows


class _Rows:
    """Adapts collected Spark rows to the (description, fetchall) shape of a DB cursor."""

    def __init__(self, df):
        self.description = [(c,) for c in df.columns]
        self._rows = [tuple(r) for r in df.collect()]

    def fetchall(self):
        return self._rows


def _split(src, dst_dir, name, late_mask):
    table = pq.read_table(src)
    mask = late_mask(table)
    os.makedirs(dst_dir, exist_ok=True)
    pq.write_table(table.filter(pc.invert(mask)), f"{dst_dir}/{name}-0.parquet")
    return table.filter(mask)


def test_late_rows_and_restart(spark, sf001, tmp_path):
    snaps_dir, stats_dir = str(tmp_path / "in_snaps"), str(tmp_path / "in_stats")
    late_snaps = _split(f"{sf001}/snapshots.parquet", snaps_dir, "s",
                        lambda t: pc.equal(pc.bit_wise_and(t["snap_id"], 15), 5))
    late_stats = _split(f"{sf001}/stat_values.parquet", stats_dir, "v",
                        lambda t: pc.equal(pc.bit_wise_and(t["snap_id"], 7), 3))
    inst = read_table(spark, sf001, "db_instances")
    work = tmp_path / "work"

    def run():
        q = start_vcpu_incremental(spark, snaps_dir, stats_dir, inst, str(work / "store"),
                                   str(work / "result"), str(work / "ckpt"))
        q.awaitTermination()

    run()
    first = read_result(spark, str(work / "result")).count()
    pq.write_table(late_snaps, f"{snaps_dir}/s-1.parquet")
    pq.write_table(late_stats, f"{stats_dir}/v-1.parquet")
    run()
    run()  # a restart with nothing new changes nothing
    final = read_result(spark, str(work / "result"))
    expected = jobs.vcpu_usage(spark, sf001)
    assert first != expected.count()
    assert_same_rows(final, _Rows(expected))


def test_late_null_counter_removes_the_stale_row(spark, tmp_path):
    names = ("DB CPU", "background cpu time")
    snaps_dir, stats_dir, work = str(tmp_path / "snaps"), str(tmp_path / "stats"), str(tmp_path / "work")
    snaps = hourly_snapshots([(1, "A", 0), (2, "A", 0), (3, "A", 0)])

    def land_and_run(ids, value):
        h = history(spark, [s for s in snaps if s["snap_id"] in ids],
                    [stat(i, n, value(i)) for i in ids for n in names])
        h.snapshots.write.mode("append").parquet(snaps_dir)
        h.stat_values.write.mode("append").parquet(stats_dir)
        start_vcpu_incremental(spark, snaps_dir, stats_dir, history(spark, snaps, []).instances, f"{work}/store",
                               f"{work}/result", f"{work}/ckpt").awaitTermination()
        return [(r.snap_id, r.vcpu) for r in read_result(spark, f"{work}/result").collect()]

    assert land_and_run([1, 3], lambda i: i * 1_800_000_000) == [(3, 2.2)]
    # snapshot 2 arrives late and without values, so no snapshot has a known predecessor any more
    assert land_and_run([2], lambda i: None) == []


def test_parts_that_arrive_in_any_order(spark, odd, tmp_path, monkeypatch):
    """Small parts, so that predecessors lie in other parts, some of them without one of the counters."""
    monkeypatch.setattr(vcpu_incremental, "SNAPS_PER_PART", 3)
    h = History.load(spark, odd)
    key = h.snapshots.select(F.min("dbid")).first()[0]
    tables = {"snaps": h.snapshots.filter(F.col("dbid") == key), "stats": h.stat_values.filter(F.col("dbid") == key)}
    tables["stats"] = tables["stats"].filter("not (stat_name = 'DB CPU' and snap_id % 7 in (2, 3, 4, 5))")
    work = str(tmp_path / "work")
    for turn in (2, 0, 3, 1):
        for name, df in tables.items():
            df.filter((F.col("snap_id") / 10).cast("long") % 4 == turn).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        start_vcpu_incremental(spark, str(tmp_path / "snaps"), str(tmp_path / "stats"), h.instances, f"{work}/store",
                               f"{work}/result", f"{work}/ckpt").awaitTermination()
    expected = cpu.vcpu_usage(replace(h, snapshots=tables["snaps"], stat_values=tables["stats"]))
    assert expected.count() > 10
    assert_same_rows(read_result(spark, f"{work}/result"), _Rows(expected))


def test_a_new_snapshot_reads_no_old_parts(spark, tmp_path):
    rows = [(1, 1, part, batch) for batch, parts in enumerate([range(50), [49]]) for part in parts] + [(2, 1, 7, 0)]
    spark.createDataFrame(rows, vcpu_incremental.TOUCHED).write.partitionBy("batch").parquet(f"{tmp_path}/touched")
    held = [("DB CPU", 1, 1, p) for p in range(40)] + [("background cpu time", 1, 1, p) for p in range(49)] + [(None, 1, 1, 48)]
    spark.createDataFrame(held, vcpu_incremental.HELD).write.parquet(f"{tmp_path}/held")
    again, before = vcpu_incremental._parts_to_read(spark, str(tmp_path), 1)
    assert [tuple(r) for r in again.collect()] == [(1, 1, 49)]
    assert sorted(tuple(r) for r in before.collect()) == [(1, 1, 39), (1, 1, 48)]


def test_host_sample_ingest(spark, tmp_path):
    src = tmp_path / "samples"
    src.mkdir()
    # made-up sampler output: a header, two sample lines and a blank line
    (src / "host1.txt").write_text("----system---- --total-cpu-usage--\n"
                                   "2026-03-30 10:00:05|  3  1 95  0\n"
                                   "2026-03-30 10:05:05|  4  1 94  0\n\n")
    dst, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start_ingest(spark, str(src), dst, ckpt).awaitTermination()
    (src / "host2.txt").write_text("time usr sys idl\n2026-03-31 00:00:01|  9  2 89  0\n")
    start_ingest(spark, str(src), dst, ckpt).awaitTermination()
    start_ingest(spark, str(src), dst, ckpt).awaitTermination()
    out = spark.read.parquet(dst)
    assert out.count() == 3
    assert sorted(str(r.day) for r in out.select("day").collect()) == \
        ["2026-03-30", "2026-03-30", "2026-03-31"]
    assert out.filter(F.col("line").contains("usr")).count() == 0
