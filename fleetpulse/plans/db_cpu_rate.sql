-- Foreground CPU per second for every snapshot; first row of an incarnation has no rate.
WITH snaps AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, begin_interval_time, end_interval_time
  FROM snapshots
), vals AS (
  SELECT DISTINCT v.dbid, v.instance_number, v.snap_id, v.value, s.startup_time,
         s.begin_interval_time, s.end_interval_time
  FROM stat_values v JOIN snaps s USING (dbid, instance_number, snap_id)
  WHERE v.stat_name = 'DB CPU'
), ratio AS (
  SELECT *, CAST(value - lag(value) OVER (PARTITION BY dbid, instance_number, startup_time
                                          ORDER BY snap_id) AS HUGEINT) AS n,
         CAST(epoch_us(end_interval_time) - epoch_us(begin_interval_time) AS HUGEINT) AS d
  FROM vals
), inst AS (
  SELECT DISTINCT dbid, instance_number, startup_time, host_name, instance_name FROM db_instances
)
SELECT r.dbid, r.instance_number, i.host_name, i.instance_name, r.snap_id, r.end_interval_time,
       CASE WHEN d = 0 OR n IS NULL THEN NULL
            ELSE sign(n) * sign(d) * ((2 * abs(n) * 100 + abs(d)) // (2 * abs(d))) / 100.0 END AS db_cpu_per_sec
FROM ratio r JOIN inst i USING (dbid, instance_number, startup_time)
