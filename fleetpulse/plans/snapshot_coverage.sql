-- Longest span of good snapshots in one incarnation per host and instance name.
WITH spans AS (
  SELECT dbid, instance_number, startup_time,
         CAST(epoch(date_trunc('second', max(end_interval_time)))
              - epoch(date_trunc('second', min(begin_interval_time))) AS BIGINT) AS span
  FROM snapshots WHERE error_count = 0 AND status = 0 GROUP BY ALL
), inst AS (
  SELECT DISTINCT dbid, instance_number, startup_time, host_name, instance_name FROM db_instances
)
SELECT host_name, instance_name, max(span) AS max_span_s
FROM spans JOIN inst USING (dbid, instance_number, startup_time) GROUP BY ALL
