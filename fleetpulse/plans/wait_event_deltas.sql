-- Change in waits and time waited for one event over the last three days.
WITH snaps AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, begin_interval_time, end_interval_time
  FROM snapshots WHERE begin_interval_time > TIMESTAMP '2026-03-31 00:00:00' - INTERVAL 3 DAY
), ev AS (
  SELECT DISTINCT e.dbid, e.instance_number, e.snap_id, e.total_waits, e.time_waited_micro,
         s.startup_time, s.begin_interval_time, s.end_interval_time
  FROM system_events e JOIN snaps s USING (dbid, instance_number, snap_id)
  WHERE e.event_name = 'direct path read'
)
SELECT dbid, instance_number, snap_id, startup_time, begin_interval_time, end_interval_time,
       total_waits - lag(total_waits) OVER w AS delta_waits,
       time_waited_micro - lag(time_waited_micro) OVER w AS delta_time_waited_micro,
       (epoch_us(end_interval_time) - epoch_us(begin_interval_time)) / 1000000.0 AS elapsed_s
FROM ev WINDOW w AS (PARTITION BY dbid, instance_number, startup_time ORDER BY snap_id)
