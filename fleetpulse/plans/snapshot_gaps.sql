-- Runs of missing snapshot ids per instance.
WITH s AS (
  SELECT DISTINCT dbid, instance_number, snap_id, end_interval_time FROM snapshots
), n AS (
  SELECT *, lead(snap_id) OVER w AS next_snap_id, lead(end_interval_time) OVER w AS next_end
  FROM s WINDOW w AS (PARTITION BY dbid, instance_number ORDER BY snap_id)
)
SELECT dbid, instance_number, snap_id AS prev_snap_id, next_snap_id,
       next_snap_id - snap_id - 1 AS missing,
       CAST(epoch(date_trunc('second', next_end)) - epoch(date_trunc('second', end_interval_time)) AS BIGINT) AS gap_s
FROM n WHERE next_snap_id - snap_id > 1
