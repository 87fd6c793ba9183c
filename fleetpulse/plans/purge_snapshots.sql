-- Rows before and after dropping snapshots older than eight days, per table.
WITH expired AS (
  SELECT DISTINCT dbid, instance_number, snap_id FROM snapshots
  WHERE end_interval_time < TIMESTAMP '2026-03-31 00:00:00' - INTERVAL 8 DAY
), counts AS (
  SELECT 'snapshots' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE (dbid, instance_number, snap_id) IN (SELECT * FROM expired)) AS rows_removed FROM snapshots
  UNION ALL
  SELECT 'stat_values', count(*), count(*) FILTER (WHERE (dbid, instance_number, snap_id) IN (SELECT * FROM expired)) FROM stat_values
  UNION ALL
  SELECT 'system_events', count(*), count(*) FILTER (WHERE (dbid, instance_number, snap_id) IN (SELECT * FROM expired)) FROM system_events
  UNION ALL
  SELECT 'iostat_detail', count(*), count(*) FILTER (WHERE (dbid, instance_number, snap_id) IN (SELECT * FROM expired)) FROM iostat_detail
  UNION ALL
  SELECT 'sqlstats', count(*), count(*) FILTER (WHERE (dbid, instance_number, snap_id) IN (SELECT * FROM expired)) FROM sqlstats
)
SELECT table_name, rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM counts
