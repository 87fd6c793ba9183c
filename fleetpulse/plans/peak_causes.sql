-- peak_causes: the five busiest snapshots per instance with their heaviest statement, wait event and I/O function
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dbid, instance_number ORDER BY vcpu DESC, snap_id) AS peak_no
                 FROM vcpu_usage WHERE vcpu IS NOT NULL) WHERE peak_no <= 5),
q AS (
  SELECT dbid, instance_number, snap_id, sql_id, sum(elapsed_time_delta) AS e
  FROM (SELECT DISTINCT dbid, instance_number, snap_id, sql_id, plan_hash_value, elapsed_time_delta FROM sqlstats) GROUP BY ALL),
q1 AS (
  SELECT *, sum(e) OVER w AS total, row_number() OVER (w ORDER BY e DESC, sql_id) AS r
  FROM q WINDOW w AS (PARTITION BY dbid, instance_number, snap_id)),
s AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time FROM snapshots
  WHERE begin_interval_time > TIMESTAMP '2026-03-31' - INTERVAL 90 DAY),
ev AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, event_id, event_name, wait_class, time_waited_micro
  FROM system_events JOIN s USING (dbid, instance_number, snap_id)),
d AS (
  SELECT *, time_waited_micro - lag(time_waited_micro) OVER (
    PARTITION BY dbid, instance_number, startup_time, event_id ORDER BY snap_id) AS us FROM ev),
d1 AS (
  SELECT *, row_number() OVER (PARTITION BY dbid, instance_number, snap_id ORDER BY us DESC, event_name) AS r
  FROM d WHERE us IS NOT NULL AND wait_class <> 'Idle'),
f AS (
  SELECT dbid, instance_number, snap_id, function_name, CAST(small_read_bytes_per_sec + small_write_bytes_per_sec
    + large_read_bytes_per_sec + large_write_bytes_per_sec AS DOUBLE) AS b FROM io_by_function),
f1 AS (
  SELECT *, row_number() OVER (PARTITION BY dbid, instance_number, snap_id ORDER BY b DESC, function_name) AS r
  FROM f WHERE b IS NOT NULL)
SELECT p.dbid, p.instance_number, peak_no, p.snap_id, p.end_interval_time, vcpu, sql_id,
  CASE WHEN total <> 0 THEN 100 * e / total END AS sql_pct, event_name, us / 1000000 AS event_s, function_name, b AS io_bytes_per_sec
FROM p LEFT JOIN q1 ON (q1.dbid, q1.instance_number, q1.snap_id, q1.r) = (p.dbid, p.instance_number, p.snap_id, 1)
LEFT JOIN d1 ON (d1.dbid, d1.instance_number, d1.snap_id, d1.r) = (p.dbid, p.instance_number, p.snap_id, 1)
LEFT JOIN f1 ON (f1.dbid, f1.instance_number, f1.snap_id, f1.r) = (p.dbid, p.instance_number, p.snap_id, 1)
