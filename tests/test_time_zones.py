"""Results don't depend on the session's time zone, even over a clock change."""

import pytest

from fleetpulse import jobs


@pytest.mark.parametrize("job", ["vcpu_usage", "io_weekly_profile", "snapshot_range", "vcpu_tagged_lines"])
def test_same_rows_in_paris(spark, sf001, job):
    # the tables cover 2026-03-29, when clocks in Paris go forward
    found = {}
    try:
        for zone in ("UTC", "Europe/Paris"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found[zone] = sorted(map(str, getattr(jobs, job)(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found["UTC"] == found["Europe/Paris"] and found["UTC"]


def test_long_tagged_line_keeps_its_value(spark):
    from fleetpulse.plans.operations import read_tagged_lines
    line = "krn,host,1,7," + "x" * 1_100_000 + ",2026-03-01 00:00,.6"  # made up, longer than a mebibyte
    rows = read_tagged_lines(spark.createDataFrame([(line,)], "line string")).collect()
    assert [r.vcpu for r in rows] == [0.6]
