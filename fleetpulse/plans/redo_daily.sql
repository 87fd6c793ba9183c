-- Redo bytes per instance and day of interval start, last 90 days.
WITH kept AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, begin_interval_time
  FROM snapshots WHERE begin_interval_time > TIMESTAMP '2026-03-31 00:00:00' - INTERVAL 90 DAY
), vals AS (
  SELECT DISTINCT v.dbid, v.instance_number, v.snap_id, v.value, k.startup_time, k.begin_interval_time
  FROM stat_values v JOIN kept k USING (dbid, instance_number, snap_id)
  WHERE v.stat_name = 'redo size'
), d AS (
  SELECT *, value - lag(value) OVER (PARTITION BY dbid, instance_number, startup_time ORDER BY snap_id) AS delta
  FROM vals
)
SELECT dbid, instance_number, CAST(begin_interval_time AS DATE) AS day, CAST(sum(delta) AS BIGINT) AS redo_bytes
FROM d GROUP BY dbid, instance_number, CAST(begin_interval_time AS DATE)
