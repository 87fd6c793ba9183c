"""Interval flattening: elementary segments, exact matches, covering maxima, laws."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetpulse import jobs
from fleetpulse.plans import billing

PERIODS = ("stay_id long, tariff_id long, service_id long, from_date date, to_date date, "
           "tariff_amount decimal(18,2), price decimal(18,2), inserted timestamp_ntz, "
           "updated timestamp_ntz, inserted_by string, updated_by string")


def _p(stay, frm, to, service, tariff, amount):
    ts = datetime(2026, 1, 1)
    return (stay, tariff, service, date(2026, 1, frm), date(2026, 1, to), Decimal(amount),
            Decimal(amount), ts, ts, "made_up", "made_up")


def test_worked_example(spark):
    rows = [_p(1, 1, 20, 10, 100, 50), _p(1, 5, 10, 11, 101, 80),
            _p(2, 1, 5, 10, 100, 50), _p(2, 8, 12, 10, 100, 55),
            _p(3, 1, 5, 10, 100, 50), _p(3, 5, 15, 10, 100, 60), _p(3, 10, 20, 12, 102, 40),
            _p(4, 3, 3, 10, 100, 50)]
    periods = spark.createDataFrame(rows, PERIODS)
    got = sorted((r.stay_id, r.from_date.day, r.to_date.day, r.service_id, r.tariff_id,
                  None if r.tariff_amount is None else int(r.tariff_amount))
                 for r in billing.assign_attributes(periods).collect())
    assert got == [
        (1, 1, 5, 10, 100, 50), (1, 5, 10, 11, 101, 80), (1, 10, 20, 10, 100, 50),
        (2, 1, 5, 10, 100, 50), (2, 5, 8, None, None, None), (2, 8, 12, 10, 100, 55),
        (3, 1, 5, 10, 100, 50), (3, 5, 10, None, None, None), (3, 10, 15, 12, 102, 40),
        (3, 15, 20, 12, 102, 40)]


def test_long_period_over_many_segments(spark):
    # one long period over many short ones: every segment takes the long period's values
    rows = [_p(7, 1, 31, 5, 50, 10)] + [_p(7, d, d + 1, 6, 60 + d, 20) for d in range(2, 30, 2)]
    periods = spark.createDataFrame(rows, PERIODS)
    out = billing.assign_attributes(periods)
    gaps = {(r.from_date.day, r.to_date.day): r.service_id for r in out.collect()}
    for d in range(2, 30, 2):
        assert gaps[(d, d + 1)] == 6
    for d in range(3, 29, 2):
        assert gaps[(d, d + 1)] == 5
    assert gaps[(1, 2)] == 5 and gaps[(29, 31)] == 5
    assert len(gaps) == 29


def test_segments_tile_each_stay(spark, sf001):
    seg = jobs.elementary_intervals(spark, sf001)
    w = Window.partitionBy("stay_id").orderBy("seg_from")
    bad = (seg.withColumn("prev_to", F.lag("seg_to").over(w))
              .filter(F.col("prev_to").isNotNull() & (F.col("prev_to") != F.col("seg_from"))))
    assert bad.count() == 0
    assert seg.filter(F.col("seg_from") >= F.col("seg_to")).count() == 0


def test_flatten_history_current_flag(spark, sf001, tmp_path):
    hist = jobs.flatten_history(spark, sf001, out_path=str(tmp_path / "history"))
    latest = hist.groupBy("stay_id").agg(F.max("from_date").alias("m"))
    j = hist.join(latest, "stay_id")
    assert j.filter((F.col("is_current") == 1) != (F.col("from_date") == F.col("m"))).count() == 0
    assert hist.filter(F.col("price") == 0).count() == 0
    assert hist.count() == hist.distinct().count()
