-- Per instance and day: peak and mean vCPU and the peak as a share of host CPUs.
WITH v AS (SELECT * FROM vcpu_usage WHERE vcpu IS NOT NULL),
daily AS (
  SELECT dbid, instance_number, CAST(end_interval_time AS DATE) AS day, count(*) AS n,
         max(vcpu) AS peak_vcpu, CAST(sum(CAST(round(vcpu * 100) AS BIGINT)) AS HUGEINT) AS cents
  FROM v GROUP BY ALL
), snaps AS (SELECT DISTINCT dbid, instance_number, snap_id, end_interval_time FROM snapshots),
cpus AS (
  SELECT s.dbid, s.instance_number, CAST(s.end_interval_time AS DATE) AS day, max(x.value) AS cpus
  FROM stat_values x JOIN snaps s USING (dbid, instance_number, snap_id)
  WHERE x.stat_name = 'NUM_CPUS' GROUP BY ALL
)
SELECT d.dbid, d.instance_number, d.day, d.n, d.peak_vcpu,
       sign(cents) * ((2 * abs(cents) * 100 + d.n * 100) // (2 * d.n * 100)) / 100.0 AS mean_vcpu,
       c.cpus,
       CASE WHEN c.cpus IS NULL OR c.cpus = 0 THEN NULL
            ELSE sign(d.peak_vcpu) * ((2 * abs(CAST(round(d.peak_vcpu * 100) AS HUGEINT)) * 100 + c.cpus)
                                      // (2 * c.cpus)) / 100.0 END AS peak_pct
FROM daily d LEFT JOIN cpus c USING (dbid, instance_number, day)
