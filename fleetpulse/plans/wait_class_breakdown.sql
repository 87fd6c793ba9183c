-- Waits and seconds waited per instance, day and wait class on clean snapshots.
WITH kept AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, end_interval_time
  FROM snapshots WHERE error_count < 1
), ev AS (
  SELECT DISTINCT e.dbid, e.instance_number, e.snap_id, e.event_id, e.wait_class, e.total_waits,
         e.time_waited_micro, k.startup_time, k.end_interval_time
  FROM system_events e JOIN kept k USING (dbid, instance_number, snap_id)
  WHERE e.wait_class <> 'Idle'
), d AS (
  SELECT *, total_waits - lag(total_waits) OVER w AS dw,
         time_waited_micro - lag(time_waited_micro) OVER w AS dt
  FROM ev WINDOW w AS (PARTITION BY dbid, instance_number, startup_time, event_id ORDER BY snap_id)
)
SELECT dbid, instance_number, CAST(end_interval_time AS DATE) AS day, wait_class,
       CAST(sum(dw) AS BIGINT) AS waits,
       sign(sum(dt)) * ((2 * abs(CAST(sum(dt) AS HUGEINT)) * 100 + 1000000) // 2000000) / 100.0 AS seconds_waited,
       count(DISTINCT event_id) AS n_events
FROM d WHERE dw IS NOT NULL
GROUP BY dbid, instance_number, CAST(end_interval_time AS DATE), wait_class
