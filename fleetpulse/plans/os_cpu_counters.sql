-- Raw cumulative host busy and idle counters per host, instance and snapshot.
WITH snaps AS (SELECT DISTINCT dbid, instance_number, snap_id, startup_time, end_interval_time FROM snapshots),
inst AS (SELECT DISTINCT dbid, instance_number, startup_time, host_name, instance_name FROM db_instances)
SELECT DISTINCT v.dbid, v.instance_number, i.host_name, i.instance_name, v.snap_id, s.end_interval_time,
       v.stat_name, v.value
FROM stat_values v JOIN snaps s USING (dbid, instance_number, snap_id)
JOIN inst i USING (dbid, instance_number, startup_time)
WHERE v.stat_class = 'osstat' AND v.stat_name IN ('BUSY_TIME', 'IDLE_TIME')
