"""Chains of replaced databases, and the smoother over their joined series."""

import random
from datetime import timedelta

import pytest

from fleetpulse.operators.smoothing import nearest_neighbour_trend
from fleetpulse.plans.succession import SuccessionError, chained_trend, succession

from .builders import T0

LINKS = "dbid long, successor long"


def plain_trend(points, k):
    """The trend at each of ``points`` ((hours, value), ...), computed directly."""
    result = []
    for t, _ in points:
        h = sorted(abs(s - t) for s, _ in points)[:k][-1]
        near = [(s - t, y, (1 - (abs(s - t) / h) ** 3) ** 3 if h else 1.0) for s, y in points if abs(s - t) < h or s == t]
        w, wx, wxx = (sum(g * x**p for x, _, g in near) for p in range(3))
        wy, wxy = (sum(g * x**p * y for x, y, g in near) for p in range(2))
        result.append(wy / w if not wxx else (wxx * wy - wx * wxy) / (w * wxx - wx * wx))
    return result


@pytest.mark.parametrize("k, block, rows", [(25, 4096, 200), (5, 16, 300), (5, 9, 40), (25, 64, 10)])
def test_trend_equals_a_plain_smoother_across_borders(spark, k, block, rows):
    rng = random.Random(rows)
    points = []
    for series in range(3):  # irregular times, of which some repeat
        hours = sorted(rng.choice([round(rng.uniform(0, 400), 2), rng.randrange(60)]) for _ in range(rows))
        points.append([(h, rng.uniform(0, 9)) for h in hours] + [(500, 1.0)] * (k + 3 if series else 0))
    data = [(s, i, T0 + timedelta(hours=h), y) for s, p in enumerate(points) for i, (h, y) in enumerate(p)]
    df = spark.createDataFrame(data, "s int, i int, end_interval_time timestamp_ntz, vcpu double")
    got = {(r.s, r.i): r.trend for r in nearest_neighbour_trend(df, ["s"], k, block=block).collect()}
    expected = {(s, i): v for s, p in enumerate(points) for i, v in enumerate(plain_trend(p, k))}
    assert got == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_chains_of_any_length(spark):
    order = random.Random(1).sample(range(1000, 1100), 100)
    links = [(a, b) for a, b in zip(order, order[1:])] + [(order[-1], None), (1, 2), (5, None)]
    got = {r.dbid: (r.first, r.position) for r in succession(spark.createDataFrame(links, LINKS)).collect()}
    assert got == {d: (order[0], i) for i, d in enumerate(order, 1)} | {1: (1, 1), 2: (1, 2), 5: (5, 1)}


@pytest.mark.parametrize("links", [[(1, 2), (2, 3), (3, 1)], [(1, 3), (2, 3)], [(1, 1)]])
def test_impossible_lists_are_refused(spark, links):
    with pytest.raises(SuccessionError):
        succession(spark.createDataFrame(links, LINKS))


def test_three_databases_make_one_series(spark):
    rows = [(d, s, T0 + timedelta(hours=10 * d + s), float(d)) for d in (3, 1, 2, 9) for s in range(4)]
    series = spark.createDataFrame(rows, "dbid long, snap_id long, end_interval_time timestamp_ntz, vcpu double")
    got = chained_trend(series, spark.createDataFrame([(1, 2), (2, 3), (9, None)], LINKS), k=3).collect()
    assert len(got) == 16 and {(r.first, r.position, r.vcpu) for r in got} == {(1, 1, 1.0), (1, 2, 2.0), (1, 3, 3.0), (9, 1, 9.0)}


def test_the_bandwidth_is_computed_once_per_row(spark):
    df = spark.range(3).selectExpr("id AS s", "timestamp_ntz'2026-03-01' AS end_interval_time", "1.0D AS vcpu")
    plan = nearest_neighbour_trend(df, ["s"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") + plan.count("array_sort(") == 1
