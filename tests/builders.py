"""Small hand-built tables for worked examples (all values are made up for the tests)."""

from datetime import datetime, timedelta

from fleetpulse.sources.tables import SCHEMAS, History

T0 = datetime(2026, 3, 20, 0, 0, 0)


def frame(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def history(spark, snapshots, stats, instances=None, events=(), iostat=(), sql=()):
    if instances is None:
        seen = {(s["dbid"], s["instance_number"], s["startup_time"]) for s in snapshots}
        instances = [dict(dbid=d, instance_number=i, startup_time=t, instance_name=f"inst{i}",
                          host_name=f"host{i}.example.invalid", db_name="DB1", version="19.0")
                     for d, i, t in sorted(seen)]
    return History(snapshots=frame(spark, "snapshots", snapshots),
                   instances=frame(spark, "db_instances", instances),
                   stat_values=frame(spark, "stat_values", stats),
                   system_events=frame(spark, "system_events", list(events)),
                   iostat=frame(spark, "iostat_detail", list(iostat)),
                   sqlstats=frame(spark, "sqlstats", list(sql)))


def hourly_snapshots(spec, dbid=1, instance=1):
    """spec: list of (snap_id, startup_key, error_count); each interval lasts one hour."""
    startups = {}
    rows = []
    for snap_id, startup, errors in spec:
        begin = T0 + timedelta(hours=snap_id - 1)
        startups.setdefault(startup, begin - timedelta(minutes=5))
        rows.append(dict(dbid=dbid, instance_number=instance, snap_id=snap_id,
                         startup_time=startups[startup], begin_interval_time=begin,
                         end_interval_time=begin + timedelta(hours=1), snap_level=1,
                         error_count=errors, status=0))
    return rows


def stat(snap_id, name, value, dbid=1, instance=1, stat_class="time_model", stat_id=None):
    ids = {"DB CPU": 1, "background cpu time": 2, "DB time": 3}
    return dict(dbid=dbid, instance_number=instance, snap_id=snap_id, stat_class=stat_class,
                stat_id=stat_id or ids.get(name, 9), stat_name=name, value=value)
