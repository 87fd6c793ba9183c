-- Snapshot of instance 1 with the largest increase in logical read bytes, per database.
WITH kept AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, begin_interval_time, end_interval_time
  FROM snapshots
  WHERE begin_interval_time > TIMESTAMP '2026-03-31 00:00:00' - INTERVAL 90 DAY AND instance_number = 1
), vals AS (
  SELECT DISTINCT v.dbid, v.instance_number, v.snap_id, v.value, k.startup_time,
         k.begin_interval_time, k.end_interval_time
  FROM stat_values v JOIN kept k USING (dbid, instance_number, snap_id)
  WHERE v.stat_name = 'logical read bytes from cache'
), d AS (
  SELECT *, value - lag(value) OVER (PARTITION BY dbid, instance_number, startup_time ORDER BY snap_id) AS delta
  FROM vals
), r AS (
  SELECT *, row_number() OVER (PARTITION BY dbid ORDER BY delta DESC NULLS LAST, snap_id) AS rn FROM d
)
SELECT dbid, instance_number, snap_id, begin_interval_time, end_interval_time, delta AS delta_bytes
FROM r WHERE rn <= 1
