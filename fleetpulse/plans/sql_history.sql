-- Execution history of the monitoring statement on instance 1.
WITH s AS (SELECT DISTINCT * FROM sqlstats WHERE sql_id = '7gq2kzx0m4t9b' AND instance_number = 1
                                           AND executions_delta > 0),
snaps AS (SELECT DISTINCT dbid, instance_number, snap_id, begin_interval_time, end_interval_time FROM snapshots)
SELECT s.dbid, s.instance_number, s.snap_id, s.plan_hash_value, s.optimizer_cost,
       n.begin_interval_time, n.end_interval_time, s.executions_delta, s.disk_reads_delta,
       s.sorts_delta, s.rows_processed_delta, s.cpu_time_delta,
       sign(elapsed_time_delta) * ((2 * abs(CAST(elapsed_time_delta AS HUGEINT)) + executions_delta * 1000000)
                                   // (2 * CAST(executions_delta AS HUGEINT) * 1000000)) * 1.0 AS secs_per_exec
FROM s JOIN snaps n USING (dbid, instance_number, snap_id)
