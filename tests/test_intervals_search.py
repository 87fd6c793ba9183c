"""Points looked up in intervals of any length, against a plain search."""

import random

from fleetpulse.operators.intervals import points_in_intervals


def test_all_pairs_are_found(spark):
    rng = random.Random(3)
    points = [(rng.randrange(3), i, rng.randrange(5000)) for i in range(300)]
    intervals = [(rng.randrange(3), i, low, low + rng.choice([0, 1, 7, 64, 700, 5000])) for i in range(200)
                 for low in [rng.randrange(5000)]]
    got = points_in_intervals(spark.createDataFrame(points, "k int, p int, at long"),
                              spark.createDataFrame(intervals, "k int, i int, low long, high long"), ["k"], "at", "low", "high", unit=8)
    expected = sorted((p, i) for k, p, at in points for j, i, low, high in intervals if k == j and low <= at < high)
    assert sorted((r.p, r.i) for r in got.collect()) == expected
    none = spark.createDataFrame([], "k int, i int, low long, high long")
    assert points_in_intervals(spark.createDataFrame(points, "k int, p int, at long"), none, ["k"], "at", "low", "high").count() == 0
