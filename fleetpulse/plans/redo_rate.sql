-- Redo bytes per second on consecutive snapshots of one incarnation.
WITH snaps AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, begin_interval_time, end_interval_time
  FROM snapshots
), vals AS (
  SELECT DISTINCT v.dbid, v.instance_number, v.snap_id, v.value, s.startup_time,
         s.begin_interval_time, s.end_interval_time
  FROM stat_values v JOIN snaps s USING (dbid, instance_number, snap_id)
  WHERE v.stat_name = 'redo size'
), pairs AS (
  SELECT e.*, CAST(e.value - b.value AS HUGEINT) AS n,
         CAST(epoch_us(e.end_interval_time) - epoch_us(e.begin_interval_time) AS HUGEINT) AS d
  FROM vals e JOIN vals b
    ON b.dbid = e.dbid AND b.instance_number = e.instance_number
   AND b.startup_time = e.startup_time AND b.snap_id = e.snap_id - 1
), inst AS (
  SELECT DISTINCT dbid, instance_number, startup_time, host_name, instance_name FROM db_instances
)
SELECT p.dbid, p.instance_number, i.host_name, i.instance_name, p.snap_id, p.end_interval_time,
       CAST(sign(d) * ((2 * abs(d) + 1000000) // 2000000) AS INTEGER) AS snap_interval_s,
       CASE WHEN d = 0 OR n IS NULL THEN NULL
            ELSE sign(n) * sign(d) * ((2 * abs(n) * 100000000 + abs(d)) // (2 * abs(d))) / 100.0 END AS redo_bytes_per_sec
FROM pairs p JOIN inst i USING (dbid, instance_number, startup_time)
