-- Rates of counters and wait events in the latest week and the week before.
WITH snaps AS (
  SELECT DISTINCT dbid, instance_number, snap_id, startup_time, end_interval_time FROM snapshots
), vals AS (
  SELECT DISTINCT dbid, instance_number, snap_id, 'counter' AS kind, stat_name AS metric, value FROM stat_values
  WHERE stat_class IN ('time_model', 'sysstat', 'osstat') AND stat_name <> 'NUM_CPUS'
  UNION ALL
  SELECT DISTINCT dbid, instance_number, snap_id, 'event', event_name, time_waited_micro FROM system_events
), growth AS (
  SELECT dbid, instance_number, kind, metric, end_interval_time AS moment, value - lag(value) OVER w AS grown,
         (epoch_us(end_interval_time) - epoch_us(lag(end_interval_time) OVER w)) / 1e6 AS s
  FROM vals JOIN snaps USING (dbid, instance_number, snap_id)
  WINDOW w AS (PARTITION BY dbid, instance_number, startup_time, kind, metric ORDER BY snap_id)
), periods AS (
  SELECT *, moment > TIMESTAMP '2026-03-24 00:00:00' AS late FROM growth
  WHERE grown IS NOT NULL AND moment > TIMESTAMP '2026-03-17 00:00:00' AND moment <= TIMESTAMP '2026-03-31 00:00:00'
), rates AS (
  SELECT dbid, instance_number, kind, metric,
         sum(grown) FILTER (NOT late) / nullif(sum(s) FILTER (NOT late), 0) AS before_per_s,
         sum(grown) FILTER (late) / nullif(sum(s) FILTER (late), 0) AS after_per_s
  FROM periods GROUP BY ALL
)
SELECT *, after_per_s / nullif(before_per_s, 0) AS ratio FROM rates
