-- Read, write and total bytes per second over the last 30 days.
WITH kept AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, begin_interval_time, end_interval_time
  FROM snapshots WHERE begin_interval_time > TIMESTAMP '2026-03-31 00:00:00' - INTERVAL 30 DAY
), vals AS (
  SELECT DISTINCT v.dbid, v.instance_number, v.snap_id, v.stat_name, v.value, k.startup_time,
         k.begin_interval_time, k.end_interval_time
  FROM stat_values v JOIN kept k USING (dbid, instance_number, snap_id)
  WHERE v.stat_name IN ('physical read total bytes', 'physical write total bytes')
), deltas AS (
  SELECT *, value - lag(value) OVER (PARTITION BY dbid, instance_number, startup_time, stat_name
                                     ORDER BY snap_id) AS delta
  FROM vals
), per_snap AS (
  SELECT dbid, instance_number, snap_id, startup_time, begin_interval_time, end_interval_time,
         count(*) FILTER (WHERE stat_name = 'physical read total bytes') AS has_r,
         count(*) FILTER (WHERE stat_name = 'physical write total bytes') AS has_w,
         max(delta) FILTER (WHERE stat_name = 'physical read total bytes') AS r,
         max(delta) FILTER (WHERE stat_name = 'physical write total bytes') AS w
  FROM deltas GROUP BY ALL
), ratio AS (
  SELECT *, CAST(epoch_us(end_interval_time) - epoch_us(begin_interval_time) AS HUGEINT) AS d
  FROM per_snap WHERE has_r > 0 AND has_w > 0
), inst AS (
  SELECT DISTINCT dbid, instance_number, startup_time, host_name, instance_name FROM db_instances
)
SELECT x.dbid, x.instance_number, i.host_name, i.instance_name, x.snap_id, x.end_interval_time,
  CASE WHEN d = 0 OR r IS NULL THEN NULL ELSE sign(r) * ((2 * abs(CAST(r AS HUGEINT)) * 1000000 + d) // (2 * d)) * 1.0 END AS read_bytes_per_sec,
  CASE WHEN d = 0 OR w IS NULL THEN NULL ELSE sign(w) * ((2 * abs(CAST(w AS HUGEINT)) * 1000000 + d) // (2 * d)) * 1.0 END AS write_bytes_per_sec,
  CASE WHEN d = 0 OR r IS NULL OR w IS NULL THEN NULL
       ELSE sign(r + w) * ((2 * abs(CAST(r + w AS HUGEINT)) * 100000000 + d) // (2 * d)) / 100.0 END AS total_bytes_per_sec
FROM ratio x JOIN inst i USING (dbid, instance_number, startup_time)
