-- Per snapshot, instance, plan and profile of the monitoring statement: per-execution work.
WITH s AS (SELECT DISTINCT * FROM sqlstats WHERE sql_id = '7gq2kzx0m4t9b'),
snaps AS (SELECT DISTINCT dbid, instance_number, snap_id, begin_interval_time, end_interval_time FROM snapshots),
g AS (
  SELECT s.dbid, s.instance_number, s.snap_id, n.begin_interval_time, n.end_interval_time,
         s.plan_hash_value, s.sql_profile,
         CAST(sum(executions_delta) AS HUGEINT) AS e, CAST(sum(rows_processed_delta) AS HUGEINT) AS r,
         CAST(sum(disk_reads_delta) AS HUGEINT) AS dr, CAST(sum(buffer_gets_delta) AS HUGEINT) AS bg,
         CAST(sum(cpu_time_delta) AS HUGEINT) AS cpu, CAST(sum(elapsed_time_delta) AS HUGEINT) AS ela
  FROM s JOIN snaps n USING (dbid, instance_number, snap_id) GROUP BY ALL
), q AS (SELECT *, CASE WHEN e = 0 THEN 1 ELSE e END AS g1, e * 10000 + 1 AS ee FROM g)
SELECT dbid, instance_number, snap_id, begin_interval_time, end_interval_time, plan_hash_value,
       sql_profile, CAST(e AS BIGINT) AS executions,
       sign(r) * sign(g1) * ((2 * abs(r) * 100 + abs(g1)) // (2 * abs(g1))) / 100.0 AS rows_per_exec,
       sign(dr) * sign(ee) * ((2 * abs(dr) * 10000 * 100 + abs(ee)) // (2 * abs(ee))) / 100.0 AS phys_reads_per_exec,
       sign(bg) * sign(ee) * ((2 * abs(bg) * 10000 * 100 + abs(ee)) // (2 * abs(ee))) / 100.0 AS gets_per_exec,
       sign(cpu) * sign(g1) * ((2 * abs(cpu) * 100 + abs(g1) * 1000000) // (2 * abs(g1) * 1000000)) / 100.0 AS cpu_s_per_exec,
       sign(ela) * sign(g1) * ((2 * abs(ela) * 100 + abs(g1) * 1000000) // (2 * abs(g1) * 1000000)) / 100.0 AS elapsed_s_per_exec
FROM q
