-- Memory settings in whole MiB at each instance's last snapshot.
WITH last AS (
  SELECT dbid, instance_number, max(snap_id) AS snap_id FROM snapshots GROUP BY ALL
), last_inc AS (
  SELECT DISTINCT l.dbid, l.instance_number, l.snap_id, s.startup_time
  FROM last l JOIN snapshots s USING (dbid, instance_number, snap_id)
), p AS (
  SELECT DISTINCT l.dbid, l.instance_number, l.startup_time, v.stat_name, v.value
  FROM last_inc l JOIN stat_values v USING (dbid, instance_number, snap_id)
  WHERE v.stat_class = 'parameter'
    AND v.stat_name IN ('sga_max_size', 'sga_target', 'pga_aggregate_target',
                        'pga_aggregate_limit', 'memory_target', 'memory_max_target')
), inst AS (SELECT DISTINCT dbid, instance_number, startup_time, db_name FROM db_instances)
SELECT p.dbid, p.instance_number, i.db_name, p.stat_name AS parameter_name,
       CAST(sign(value) * ((2 * abs(CAST(value AS HUGEINT)) + 1048576) // 2097152) AS BIGINT) AS value_mib
FROM p JOIN inst i USING (dbid, instance_number, startup_time)
