-- CPU minutes per hour over the last seven days of clean snapshots.
WITH kept AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, begin_interval_time, end_interval_time
  FROM snapshots
  WHERE begin_interval_time > TIMESTAMP '2026-03-31 00:00:00' - INTERVAL 7 DAY AND error_count < 1
), vals AS (
  SELECT DISTINCT v.dbid, v.instance_number, v.snap_id, v.stat_name, v.value, k.startup_time,
         k.begin_interval_time, k.end_interval_time
  FROM stat_values v JOIN kept k USING (dbid, instance_number, snap_id)
  WHERE v.stat_name IN ('DB CPU', 'background cpu time')
), deltas AS (
  SELECT *, value - lag(value) OVER (PARTITION BY dbid, instance_number, startup_time, stat_name
                                     ORDER BY snap_id) AS delta
  FROM vals
), per_snap AS (
  SELECT dbid, instance_number, snap_id, startup_time, end_interval_time,
         CAST(max(delta) FILTER (WHERE stat_name = 'DB CPU') AS HUGEINT)
           + max(delta) FILTER (WHERE stat_name = 'background cpu time') AS n,
         CAST(epoch_us(end_interval_time) - epoch_us(begin_interval_time) AS HUGEINT) AS d
  FROM deltas GROUP BY dbid, instance_number, snap_id, startup_time, begin_interval_time, end_interval_time
), inst AS (
  SELECT DISTINCT dbid, instance_number, startup_time, host_name, instance_name FROM db_instances
)
SELECT p.dbid, p.instance_number, i.host_name, i.instance_name, p.snap_id, p.end_interval_time,
       CASE WHEN d = 0 THEN NULL
            ELSE sign(n) * sign(d) * ((2 * abs(n) * 60 * 100 + abs(d)) // (2 * abs(d))) / 100.0 END
         AS cpu_minutes_per_hour
FROM per_snap p JOIN inst i USING (dbid, instance_number, startup_time)
WHERE n IS NOT NULL
