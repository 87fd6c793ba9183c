"""Plan regressions on small made-up per-plan figures."""

from datetime import datetime

from fleetpulse import jobs
from fleetpulse.plans import sqlstats


def test_plan_regressions(spark):
    rows = [(1, "a", 10, 5, 10, 1.0, datetime(2026, 3, 1), datetime(2026, 3, 5)),
            (1, "a", 20, 5, 10, 2.5, datetime(2026, 3, 6), datetime(2026, 3, 9)),
            (1, "b", 30, 5, 10, 4.0, datetime(2026, 3, 1), datetime(2026, 3, 2)),
            (1, "b", 40, 5, 10, 3.0, datetime(2026, 3, 3), datetime(2026, 3, 4)),
            (1, "c", 50, 5, 0, 0.0, datetime(2026, 3, 1), datetime(2026, 3, 2)),
            (1, "c", 60, 5, 10, 1.0, datetime(2026, 3, 3), datetime(2026, 3, 4))]
    changes = spark.createDataFrame(rows, "dbid long, sql_id string, plan_hash_value long, "
                                          "n_snapshots long, executions long, "
                                          "elapsed_s_per_exec double, first_seen timestamp_ntz, "
                                          "last_seen timestamp_ntz")
    got = {r.sql_id: (r.latest_plan, r.best_plan, r.slowdown)
           for r in sqlstats.sql_plan_regressions(changes).collect()}
    assert got == {"a": (20, 10, 2.5)}


def test_plan_regressions_on_tables(spark, sf001):
    out = jobs.sql_plan_regressions(spark, sf001)
    changes = jobs.sql_plan_changes(spark, sf001).select("dbid", "sql_id").distinct()
    assert 0 < out.count() < changes.count()
    assert out.filter("slowdown < 2").isEmpty()
