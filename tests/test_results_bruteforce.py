"""Tagged lines and the stored vCPU layout, rebuilt in plain Python from vcpu_usage rows."""

from decimal import Decimal

from fleetpulse import jobs


def _plain(x):
    if x is None:
        return ""
    d = Decimal(repr(x)).quantize(Decimal("0.01"))
    text = format(d, "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def test_tagged_lines(spark, sf001):
    rows = jobs.vcpu_usage(spark, sf001).collect()
    expected = sorted(",".join(["krn", r.host_name or "", str(r.instance_number), str(r.snap_id),
                                r.instance_name or "", r.end_interval_time.strftime("%Y-%m-%d %H:%M"),
                                _plain(r.vcpu)]) for r in rows)
    got = sorted(r.line for r in jobs.vcpu_tagged_lines(spark, sf001).collect())
    assert got == expected
    assert not any(",." in line for line in got)


def test_stored_layout(spark, sf001):
    usage = {(r.host_name.split(".")[0], r.instance_name, r.snap_id): r
             for r in jobs.vcpu_usage(spark, sf001).collect()}
    stored = jobs.store_vcpu_results(spark, sf001).collect()
    assert len(stored) == len(usage)
    for s in stored:
        u = usage[(s.hostname, s.instance, s.end_snap)]
        assert s.vcpu == u.vcpu and s.begin_snap < s.end_snap
        assert s.snap_date == u.end_interval_time.strftime("%Y-%m-%d %H:%M")
        assert 3_000_000 < s.snap_interval_ms < 7_300_000
