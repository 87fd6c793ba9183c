"""Purging snapshot ranges from a store whose readers switch all tables at once."""

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans.history import FACT_TABLES, tables
from fleetpulse.plans.range_purge import import_history, purge_ranges, ranges_of_day
from fleetpulse.sources.tables import History
from fleetpulse.sources.versions import VersionedTables


def digests(store):
    return {t: store.read(t).agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first() for t in FACT_TABLES}


def test_a_purge_is_seen_whole_or_not_at_all(spark, odd, tmp_path, monkeypatch):
    h = History.load(spark, odd)
    stores = [VersionedTables(spark, str(tmp_path / name)) for name in ("stopped", "undisturbed")]
    for store in stores:
        import_history(store, tables(h))
    before = digests(stores[0])
    assert before == {t: df.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first() for t, df in tables(h).items()}
    ranges = ranges_of_day(h.snapshots, "2026-03-30")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt("stopped for the test")
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            purge_ranges(stores[0], ranges)
    assert digests(stores[0]) == before
    counts = [sorted(map(tuple, purge_ranges(store, ranges).collect())) for store in stores]
    assert counts[0] == counts[1] and sum(c[3] for c in counts[0]) > 0
    after = digests(stores[0])
    assert after == digests(stores[1]) != before
    assert {r.rows_removed for r in purge_ranges(stores[0], ranges).collect()} == {0}
    assert digests(stores[0]) == after and stores[0].latest()[0] == 2


def test_only_partitions_that_lose_rows_are_rewritten(spark, odd, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    import_history(store, tables(History.load(spark, odd)))
    old = store.partitions().collect()
    one = store.read("snapshots").agg(F.min(F.struct("dbid", "snap_id")).alias("x")).select("x.*").first()
    ranges = spark.createDataFrame([(one.dbid, -10**15, one.snap_id), (one.dbid, one.snap_id, one.snap_id), (-1, 0, 9)],
                                   "dbid long, low long, high long")
    purge_ranges(store, ranges)
    changed = set(old) - set(store.partitions().collect())
    assert changed and {(r.dbid, r.part) for r in changed} == {(one.dbid, one.snap_id // 168)}
