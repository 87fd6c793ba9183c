"""Response times answered from stored summaries, within the stated rank error."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from math import ceil

import pytest

from fleetpulse import jobs
from fleetpulse.plans.service_levels import QUANTILES, weeks

from .conftest import duck

VALUES = """
SELECT DISTINCT s.dbid, s.instance_number, s.snap_id, sql_id, plan_hash_value, parsing_schema_name,
       CAST(end_interval_time AS DATE) AS day, elapsed_time_delta / executions_delta / 1000 AS ms
FROM sqlstats s JOIN snapshots USING (dbid, instance_number, snap_id) WHERE executions_delta >= 1"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ranks_stay_within_the_error(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    values = defaultdict(list)
    for dbid, _, _, _, _, schema, day, ms in duck(root).execute(VALUES).fetchall():
        values[dbid, schema, day].append(ms)
    rows = jobs.response_time_levels(spark, root).collect()
    seen = set()
    for r in rows:
        inside = sorted(v for (d, s, day), vs in values.items() if (d, s) == (r.dbid, r.parsing_schema_name)
                        and r.period_from <= day <= r.period_to for v in vs)
        assert r.n == len(inside)
        for name, q in QUANTILES.items():
            low, high = bisect_left(inside, r[name]) + 1, bisect_right(inside, r[name])
            assert low <= high, "one of the group's values"
            assert max(low - ceil(q * r.n), ceil(q * r.n) - high, 0) <= 0.01 * r.n + 1
        seen.add((r.dbid, r.parsing_schema_name, r.period_from, r.period_to))
    periods = weeks("2026-02-23", 6) + [(date(2026, 3, 1), date(2026, 3, 31))]
    assert seen == {(d, s, *p) for d, s, day in values for p in periods if p[0] <= day <= p[1]} and len(seen) == len(rows)
