-- Delta of every cumulative counter within one incarnation.
WITH snaps AS (SELECT DISTINCT dbid, instance_number, snap_id, startup_time FROM snapshots),
vals AS (
  SELECT DISTINCT v.dbid, v.instance_number, v.snap_id, s.startup_time, v.stat_id, v.stat_name, v.value
  FROM stat_values v JOIN snaps s USING (dbid, instance_number, snap_id)
  WHERE v.stat_class IN ('time_model', 'sysstat', 'osstat') AND v.stat_name <> 'NUM_CPUS'
)
SELECT dbid, instance_number, snap_id, startup_time, stat_id, stat_name,
       value - lag(value) OVER (PARTITION BY dbid, instance_number, startup_time, stat_id ORDER BY snap_id) AS delta
FROM vals
