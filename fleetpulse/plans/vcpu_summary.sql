-- Five-number summary, mean and missing count of the foreground CPU rate per instance.
WITH r AS (SELECT DISTINCT * FROM db_cpu_rate)
SELECT dbid, instance_number, min(db_cpu_per_sec) AS min,
       quantile_cont(db_cpu_per_sec, 0.25) AS q1, quantile_cont(db_cpu_per_sec, 0.5) AS median,
       avg(db_cpu_per_sec) AS mean, quantile_cont(db_cpu_per_sec, 0.75) AS q3,
       max(db_cpu_per_sec) AS max, count(*) - count(db_cpu_per_sec) AS n_missing
FROM r GROUP BY ALL
