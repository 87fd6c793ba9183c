-- I/O and time per execution of the monitoring statement on instance 1.
WITH s AS (SELECT DISTINCT * FROM sqlstats WHERE sql_id = '7gq2kzx0m4t9b' AND instance_number = 1),
snaps AS (SELECT DISTINCT dbid, instance_number, snap_id, begin_interval_time, end_interval_time FROM snapshots),
g AS (
  SELECT s.dbid, s.snap_id, n.begin_interval_time, n.end_interval_time, s.optimizer_cost,
         s.plan_hash_value, s.sql_profile,
         CAST(sum(executions_delta) AS HUGEINT) AS e, CAST(sum(physical_read_bytes_delta) AS HUGEINT) AS prb,
         CAST(sum(fetches_delta) AS HUGEINT) AS f, CAST(sum(cell_uncompressed_bytes_delta) AS HUGEINT) AS c,
         CAST(sum(cpu_time_delta) AS HUGEINT) AS cpu, CAST(sum(elapsed_time_delta) AS HUGEINT) AS ela
  FROM s JOIN snaps n USING (dbid, instance_number, snap_id) GROUP BY ALL
), q AS (SELECT *, CASE WHEN e = 0 THEN 1 ELSE e END AS g1, e * 10000 + 1 AS ee FROM g)
SELECT dbid, snap_id, begin_interval_time, end_interval_time, optimizer_cost, plan_hash_value,
       sql_profile, CAST(e AS BIGINT) AS executions,
       sign(prb) * sign(g1) * ((2 * abs(prb) * 100 + abs(g1) * 1048576) // (2 * abs(g1) * 1048576)) / 100.0 AS mib_read_per_exec,
       sign(f) * sign(ee) * ((2 * abs(f) * 10000 * 100 + abs(ee)) // (2 * abs(ee))) / 100.0 AS fetches_per_exec,
       sign(c) * sign(ee) * ((2 * abs(c) * 10000 * 100 + abs(ee)) // (2 * abs(ee))) / 100.0 AS cell_bytes_per_exec,
       sign(cpu) * sign(g1) * ((2 * abs(cpu) * 100 + abs(g1) * 1000000) // (2 * abs(g1) * 1000000)) / 100.0 AS cpu_s_per_exec,
       sign(ela) * sign(g1) * ((2 * abs(ela) * 100 + abs(g1) * 1000000) // (2 * abs(g1) * 1000000)) / 100.0 AS elapsed_s_per_exec
FROM q
