-- Largest PGA ever allocated per instance, in MiB, named by its latest incarnation.
WITH snaps AS (SELECT DISTINCT dbid, instance_number, snap_id FROM snapshots),
pga AS (
  SELECT v.dbid, v.instance_number, max(v.value) AS m
  FROM stat_values v JOIN snaps s USING (dbid, instance_number, snap_id)
  WHERE v.stat_class = 'pgastat' AND v.stat_name = 'maximum PGA allocated' AND v.value IS NOT NULL
  GROUP BY ALL
), latest AS (
  SELECT dbid, instance_number, arg_max(instance_name, startup_time) AS instance_name
  FROM db_instances GROUP BY ALL
)
SELECT p.dbid, p.instance_number, l.instance_name,
       sign(m) * ((2 * abs(CAST(m AS HUGEINT)) * 100 + 1048576) // 2097152) / 100.0 AS max_pga_mib
FROM pga p LEFT JOIN latest l USING (dbid, instance_number)
