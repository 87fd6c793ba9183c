-- Statements that ran with more than one plan in a database, per plan.
WITH s AS (SELECT DISTINCT * FROM sqlstats),
snaps AS (SELECT DISTINCT dbid, instance_number, snap_id, end_interval_time FROM snapshots),
j AS (SELECT s.*, n.end_interval_time FROM s JOIN snaps n USING (dbid, instance_number, snap_id)),
multi AS (SELECT dbid, sql_id FROM j GROUP BY ALL HAVING count(DISTINCT plan_hash_value) >= 2),
p AS (
  SELECT dbid, sql_id, plan_hash_value, count(DISTINCT (instance_number, snap_id)) AS n_snapshots,
         CAST(sum(executions_delta) AS HUGEINT) AS e, CAST(sum(elapsed_time_delta) AS HUGEINT) AS ela,
         min(end_interval_time) AS first_seen, max(end_interval_time) AS last_seen
  FROM j SEMI JOIN multi USING (dbid, sql_id) GROUP BY ALL
)
SELECT dbid, sql_id, plan_hash_value, n_snapshots, CAST(e AS BIGINT) AS executions,
       sign(ela) * ((2 * abs(ela) * 100 + (CASE WHEN e = 0 THEN 1 ELSE e END) * 1000000)
                    // (2 * (CASE WHEN e = 0 THEN 1 ELSE e END) * 1000000)) / 100.0 AS elapsed_s_per_exec,
       first_seen, last_seen
FROM p
