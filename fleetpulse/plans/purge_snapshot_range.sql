-- purge_snapshot_range: per table and database, the rows between the lowest and highest snapshot of 2026-03-30
WITH r AS (
  SELECT dbid, min(snap_id) AS low, max(snap_id) AS high FROM snapshots
  WHERE CAST(end_interval_time AS DATE) = DATE '2026-03-30' GROUP BY dbid),
t AS (
  SELECT 'snapshots' AS table_name, dbid, snap_id FROM snapshots
  UNION ALL SELECT 'stat_values', dbid, snap_id FROM stat_values
  UNION ALL SELECT 'system_events', dbid, snap_id FROM system_events
  UNION ALL SELECT 'iostat_detail', dbid, snap_id FROM iostat_detail
  UNION ALL SELECT 'sqlstats', dbid, snap_id FROM sqlstats)
SELECT table_name, t.dbid, count(*) AS rows_before,
  count(*) FILTER (coalesce(snap_id BETWEEN low AND high, false)) AS rows_removed,
  count(*) FILTER (NOT coalesce(snap_id BETWEEN low AND high, false)) AS rows_after
FROM t LEFT JOIN r USING (dbid) GROUP BY ALL
