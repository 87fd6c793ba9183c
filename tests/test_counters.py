"""Restart-aware counter deltas and the CPU rates built on them."""

from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.plans import cpu
from fleetpulse.sources.tables import History

from .builders import history, hourly_snapshots, stat

M = 1_000_000


def _example(spark):
    snaps = hourly_snapshots([(1, "A", 0), (2, "A", 0), (3, "A", 1), (4, "A", 0),
                              (5, "B", 0), (6, "B", 0)])
    fg = [1000, 4600, 6400, 11800, 50, 1850]
    bg = [100, 460, 640, 1180, 5, 185]
    stats = [stat(i + 1, "DB CPU", v * M) for i, v in enumerate(fg)]
    stats += [stat(i + 1, "background cpu time", v * M) for i, v in enumerate(bg)]
    stats.append(stats[0])  # a repeated row counts once
    return history(spark, snaps, stats)


def test_restart_and_bad_snapshot(spark):
    h = _example(spark)
    got = {r.snap_id: r.vcpu for r in cpu.vcpu_usage(h, as_of="2026-04-01 00:00:00").collect()}
    # snapshot 3 has errors, so snapshot 4 spans two intervals of work over one interval;
    # snapshot 5 is the first of a new incarnation; snapshot 6 is an exact tie (0.605)
    assert got == {2: 1.21, 4: 2.42, 6: 0.61}


def test_uplift_and_unclean(spark):
    h = _example(spark)
    got = {r.snap_id: r.vcpu for r in
           cpu.vcpu_usage(h, as_of="2026-04-01 00:00:00", uplift=1.0, clean=False).collect()}
    assert got == {2: 1.1, 3: 0.55, 4: 1.65, 6: 0.55}


def test_absent_counter_row_keeps_the_chain(spark):
    snaps = hourly_snapshots([(1, "A", 0), (2, "A", 0), (3, "A", 0)])
    stats = [stat(1, "DB CPU", 0), stat(2, "DB CPU", 3600 * M), stat(3, "DB CPU", 7200 * M),
             stat(1, "background cpu time", 0), stat(3, "background cpu time", 3600 * M)]
    h = history(spark, snaps, stats)
    got = {r.snap_id: r.vcpu for r in cpu.vcpu_usage(h, as_of="2026-04-01 00:00:00", uplift=1.0)
           .collect()}
    # snapshot 2 lacks the background row; snapshot 3 differences it against snapshot 1
    assert got == {3: 2.0}


def test_null_value_gives_no_row_and_adjacent_minus_one(spark):
    snaps = hourly_snapshots([(1, "A", 0), (2, "A", 0), (3, "A", 0)])
    stats = [stat(1, "DB CPU", 0), stat(2, "DB CPU", None), stat(3, "DB CPU", 7200 * M)]
    h = history(spark, snaps, stats)
    rate = {r.snap_id: r.db_cpu_per_sec for r in cpu.db_cpu_rate(h).collect()}
    assert rate == {1: None, 2: None, 3: None}
    adjacent = {r.snap_id: r.db_cpu_per_sec for r in cpu.db_cpu_adjacent(h).collect()}
    assert adjacent == {2: 0.0, 3: 0.0}


def test_deltas_sum_to_last_minus_first(spark, sf001):
    h = History.load(spark, sf001)
    d = jobs.counter_deltas(spark, sf001)
    keys = ["dbid", "instance_number", "startup_time", "stat_id"]
    sums = d.groupBy(*keys).agg(F.sum("delta").alias("s"), F.count_if(F.col("delta").isNull()).alias("nulls"))
    snaps = h.snapshots.select("dbid", "instance_number", "snap_id", "startup_time").distinct()
    vals = (h.stat_values.join(snaps, ["dbid", "instance_number", "snap_id"]).distinct()
            .groupBy(*keys).agg(F.max_by("value", "snap_id").alias("last"),
                                F.min_by("value", "snap_id").alias("first"),
                                F.count_if(F.col("value").isNull()).alias("nv")))
    j = sums.join(vals, keys).filter((F.col("nv") == 0) & (F.col("nulls") == 1))
    assert j.count() > 0
    assert j.filter(F.col("s") != F.col("last") - F.col("first")).count() == 0


def test_first_delta_of_each_incarnation_is_null(spark, sf001):
    d = jobs.counter_deltas(spark, sf001)
    first = (d.groupBy("dbid", "instance_number", "startup_time", "stat_id")
              .agg(F.min_by("delta", "snap_id").alias("first_delta")))
    assert first.filter(F.col("first_delta").isNotNull()).count() == 0


def test_summary_example(spark):
    df = spark.createDataFrame([(1, 1, x) for x in [1.0, 2.0, 4.0, 8.0, None]],
                               "dbid long, instance_number int, v double")
    r = cpu.five_number_summary(df, ["dbid", "instance_number"], "v").collect()[0]
    assert (r["min"], r.q1, r.median, r.mean, r.q3, r["max"], r.n_missing) == \
        (1.0, 1.75, 3.0, 3.75, 5.0, 8.0, 1)


def test_quantiles_within_rank_error(spark, sf001):
    v = jobs.vcpu_usage(spark, sf001).filter(F.col("vcpu").isNotNull())
    approx = {(r.dbid, r.instance_number): r for r in jobs.vcpu_quantiles_approx(spark, sf001).collect()}
    series = {}
    for r in v.collect():
        series.setdefault((r.dbid, r.instance_number), []).append(r.vcpu)
    for key, values in series.items():
        values.sort()
        n = len(values)
        for p, got in ((0.25, approx[key].q1), (0.5, approx[key].median), (0.75, approx[key].q3)):
            target = -(-p * n // 1)
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_small_buckets_give_the_same_results(spark, sf001, monkeypatch):
    from fleetpulse.operators import counters
    names = ["vcpu_usage", "counter_deltas", "redo_rate", "io_by_function", "db_cpu_adjacent",
             "store_vcpu_results"]
    expected = {n: getattr(jobs, n)(spark, sf001).collect() for n in names}
    monkeypatch.setattr(counters, "SNAPS_PER_BUCKET", 3)
    for n in names:
        got = getattr(jobs, n)(spark, sf001).collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected[n]), key=str), n


def test_trend_buckets_are_exact(spark, sf001):
    v = jobs.vcpu_usage(spark, sf001)
    one = {(r.dbid, r.instance_number, r.snap_id): r.trend
           for r in cpu.local_linear_trend(v, ["dbid", "instance_number"], bucket_days=1000).collect()}
    small = cpu.local_linear_trend(v, ["dbid", "instance_number"], bucket_days=0.75).collect()
    assert len(small) == len(one)
    for r in small:
        a, b = r.trend, one[(r.dbid, r.instance_number, r.snap_id)]
        assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_gap_policies(spark):
    h = _example(spark)
    span = {r.snap_id: r.vcpu for r in
            cpu.vcpu_usage(h, as_of="2026-04-01 00:00:00", gap_policy="span").collect()}
    drop = {r.snap_id: r.vcpu for r in
            cpu.vcpu_usage(h, as_of="2026-04-01 00:00:00", gap_policy="drop").collect()}
    # span: snapshot 4 divides its two intervals of work by both intervals' time
    assert span == {2: 1.21, 4: 1.21, 6: 0.61}
    # drop: snapshot 4's previous kept snapshot is 2, not 3, so it has no row
    assert drop == {2: 1.21, 6: 0.61}


def test_same_results_without_subset_copartitioning(spark, sf001):
    from fleetpulse.operators.counters import COPARTITION_CONF
    names = ["vcpu_usage", "io_by_function", "wait_class_breakdown", "counter_deltas",
             "redo_rate", "store_vcpu_results"]
    expected = {n: sorted(map(tuple, getattr(jobs, n)(spark, sf001).collect()), key=str)
                for n in names}
    before = spark.conf.get(COPARTITION_CONF)
    spark.conf.set(COPARTITION_CONF, "true")
    try:
        for n in names:
            got = sorted(map(tuple, getattr(jobs, n)(spark, sf001).collect()), key=str)
            assert got == expected[n], n
    finally:
        spark.conf.set(COPARTITION_CONF, before)
