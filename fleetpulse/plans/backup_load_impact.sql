-- backup_load_impact: loads during each backup run and in the six hours before, by a plain overlap join
WITH runs AS (
  SELECT dbid, session_id, min(start_time) AS started_at, max(end_time) AS ended_at
  FROM backup_files WHERE file_type IN ('D', 'I', 'L') GROUP BY ALL HAVING min(start_time) < max(end_time)),
s AS (SELECT DISTINCT dbid, instance_number, snap_id, begin_interval_time AS b, end_interval_time AS e FROM snapshots),
loads AS (
  SELECT dbid, instance_number, snap_id, v.vcpu, i.total_bytes_per_sec AS io
  FROM vcpu_usage v FULL JOIN io_throughput i USING (dbid, instance_number, snap_id)),
pairs AS (
  SELECT r.*, l.instance_number, l.vcpu, l.io, greatest(s.b, r.started_at) < least(s.e, r.ended_at) AS during
  FROM runs r JOIN loads l USING (dbid) JOIN s USING (dbid, instance_number, snap_id)
  WHERE greatest(s.b, r.started_at) < least(s.e, r.ended_at)
     OR (s.e > r.started_at - INTERVAL 6 HOUR AND s.e <= r.started_at))
SELECT dbid, session_id, instance_number, started_at, ended_at,
  avg(vcpu) FILTER (during) AS vcpu_during, avg(vcpu) FILTER (NOT during) AS vcpu_before,
  avg(io) FILTER (during) AS io_during, avg(io) FILTER (NOT during) AS io_before
FROM pairs GROUP BY ALL HAVING bool_or(during)
