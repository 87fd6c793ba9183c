-- Larger SGA and PGA settings at each instance's last snapshot.
WITH last AS (
  SELECT dbid, instance_number, max(snap_id) AS snap_id FROM snapshots GROUP BY ALL
), last_inc AS (
  SELECT DISTINCT l.dbid, l.instance_number, l.snap_id, s.startup_time
  FROM last l JOIN snapshots s USING (dbid, instance_number, snap_id)
), p AS (
  SELECT l.dbid, l.instance_number, l.startup_time,
         max(v.value) FILTER (WHERE v.stat_name IN ('sga_max_size', 'sga_target')) AS sga,
         max(v.value) FILTER (WHERE v.stat_name IN ('pga_aggregate_limit', 'pga_aggregate_target')) AS pga
  FROM last_inc l JOIN stat_values v USING (dbid, instance_number, snap_id)
  WHERE v.stat_class = 'parameter' AND v.value IS NOT NULL
  GROUP BY ALL
), inst AS (
  SELECT DISTINCT dbid, instance_number, startup_time, host_name, instance_name FROM db_instances
)
SELECT p.dbid, p.instance_number, i.host_name, i.instance_name, p.sga AS max_sga_bytes,
       p.pga AS max_pga_bytes
FROM p JOIN inst i USING (dbid, instance_number, startup_time)
WHERE p.sga IS NOT NULL AND p.pga IS NOT NULL
