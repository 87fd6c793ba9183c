"""The CPU forecast beats each instance's median, and only the past bears on it."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import cpu
from fleetpulse.plans.forecast import cpu_forecast
from fleetpulse.sources.tables import History

CUT = datetime(2026, 3, 29)


@pytest.fixture(scope="module")
def vcpu(spark, data_dir):
    return cpu.vcpu_usage(History.load(spark, f"{data_dir}/sf0.1")).filter("vcpu is not null").cache()


def test_errors_are_smaller_than_those_of_the_median(vcpu):
    past = vcpu.filter(F.col("end_interval_time") < F.lit(CUT))
    medians = {tuple(r)[:2]: r.m for r in past.groupBy("dbid", "instance_number").agg(F.median("vcpu").alias("m")).collect()}
    found = {(r.dbid, r.instance_number, r.hour_start): r.expected_vcpu for r in cpu_forecast(vcpu).collect()}
    assert set(found) == {(*s, CUT + timedelta(hours=h)) for s in medians for h in range(168)} and None not in found.values()
    actual = {}
    for r in vcpu.filter(F.col("end_interval_time") >= F.lit(CUT)).collect():
        hour = r.end_interval_time.replace(minute=0, second=0, microsecond=0)
        if (r.dbid, r.instance_number) in medians:
            actual.setdefault((r.dbid, r.instance_number, hour), []).append(r.vcpu)
    errors, plain = [[abs(sum(v) / len(v) - guess(k)) for k, v in actual.items()] for guess in (found.get, lambda k: medians[k[:2]])]
    assert len(errors) >= 200 and sum(errors) <= 0.8 * sum(plain)


def test_later_rows_change_nothing(vcpu):
    past = vcpu.filter(F.col("end_interval_time") < F.lit(CUT)).repartition(7)
    rows = [{tuple(r)[:3]: r.expected_vcpu for r in cpu_forecast(v).collect()} for v in (vcpu, past)]
    assert rows[0] == pytest.approx(rows[1])
