-- Issue classes of stored counter rows per database.
WITH numbered AS (
  SELECT v.*, row_number() OVER (PARTITION BY dbid, instance_number, snap_id, stat_class, stat_id,
                                 stat_name, value ORDER BY dbid) AS copy_no
  FROM stat_values v
), snaps AS (
  SELECT dbid, instance_number, snap_id, max(error_count) AS errs FROM snapshots GROUP BY ALL
)
SELECT n.dbid,
       CASE WHEN copy_no > 1 THEN 'duplicate'
            WHEN s.snap_id IS NULL THEN 'orphan'
            WHEN n.value IS NULL THEN 'null_value'
            WHEN s.errs > 0 THEN 'bad_snapshot'
            ELSE 'ok' END AS issue,
       count(*) AS rows
FROM numbered n LEFT JOIN snaps s USING (dbid, instance_number, snap_id)
GROUP BY ALL
