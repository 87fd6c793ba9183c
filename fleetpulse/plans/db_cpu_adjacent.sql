-- Foreground CPU per second on consecutive clean snapshots (self-join on snap_id - 1).
WITH kept AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, begin_interval_time, end_interval_time
  FROM snapshots WHERE error_count < 1
), vals AS (
  SELECT DISTINCT v.dbid, v.instance_number, v.snap_id, v.value, k.startup_time,
         k.begin_interval_time, k.end_interval_time
  FROM stat_values v JOIN kept k USING (dbid, instance_number, snap_id)
  WHERE v.stat_name = 'DB CPU'
), ratio AS (
  SELECT e.*, CAST(coalesce(e.value - b.value, -1) AS HUGEINT) AS n,
         CAST(epoch_us(e.end_interval_time) - epoch_us(e.begin_interval_time) AS HUGEINT) AS d
  FROM vals e JOIN vals b
    ON b.dbid = e.dbid AND b.instance_number = e.instance_number
   AND b.startup_time = e.startup_time AND b.snap_id = e.snap_id - 1
), inst AS (
  SELECT DISTINCT dbid, instance_number, startup_time, host_name, instance_name FROM db_instances
)
SELECT r.dbid, r.instance_number, i.host_name, i.instance_name, r.snap_id, r.end_interval_time,
       CASE WHEN d = 0 THEN NULL
            ELSE sign(n) * sign(d) * ((2 * abs(n) * 100 + abs(d)) // (2 * abs(d))) / 100.0 END AS db_cpu_per_sec
FROM ratio r JOIN inst i USING (dbid, instance_number, startup_time)
