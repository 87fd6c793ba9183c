-- Cluster vCPU per database and snapshot where every member instance reports.
WITH v AS (SELECT DISTINCT * FROM vcpu_usage),
members AS (SELECT dbid, count(DISTINCT instance_number) AS m FROM v GROUP BY dbid),
per AS (
  SELECT dbid, snap_id, count(*) AS k, sum(CAST(round(vcpu * 100) AS BIGINT)) AS cents,
         arg_min(end_interval_time, instance_number) AS end_interval_time
  FROM v GROUP BY dbid, snap_id
)
SELECT p.dbid, p.snap_id, p.end_interval_time, p.cents / 100.0 AS vcpu, CAST(m.m AS INTEGER) AS n_instances
FROM per p JOIN members m USING (dbid) WHERE p.k = m.m
