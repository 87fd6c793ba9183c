-- Host CPU busy percentage from busy and idle counter differences on clean snapshots.
WITH kept AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, end_interval_time
  FROM snapshots WHERE error_count < 1
), vals AS (
  SELECT DISTINCT v.dbid, v.instance_number, v.snap_id, v.stat_name, v.value, k.startup_time,
         k.end_interval_time
  FROM stat_values v JOIN kept k USING (dbid, instance_number, snap_id)
  WHERE v.stat_class = 'osstat' AND v.stat_name IN ('BUSY_TIME', 'IDLE_TIME')
), deltas AS (
  SELECT *, value - lag(value) OVER (PARTITION BY dbid, instance_number, startup_time, stat_name
                                     ORDER BY snap_id) AS delta
  FROM vals
), per_snap AS (
  SELECT dbid, instance_number, snap_id, startup_time, end_interval_time,
         CAST(max(delta) FILTER (WHERE stat_name = 'BUSY_TIME') AS HUGEINT) AS b,
         CAST(max(delta) FILTER (WHERE stat_name = 'IDLE_TIME') AS HUGEINT) AS i
  FROM deltas GROUP BY ALL
), inst AS (
  SELECT DISTINCT dbid, instance_number, startup_time, host_name, instance_name FROM db_instances
)
SELECT p.dbid, p.instance_number, x.host_name, x.instance_name, p.snap_id, p.end_interval_time,
       sign(b) * ((2 * abs(b) * 100 * 100 + (b + i)) // (2 * (b + i))) / 100.0 AS busy_pct
FROM per_snap p JOIN inst x USING (dbid, instance_number, startup_time)
WHERE b IS NOT NULL AND i IS NOT NULL AND b + i > 0
