-- Use, limit and least-squares growth per tablespace; days until the files reach their limit.
WITH files AS (SELECT DISTINCT * FROM data_file_usage), days AS (
  SELECT dbid, tablespace_name, sampled_on, sum(bytes - coalesce(free_bytes, 0)) AS used,
         sum(greatest(bytes, coalesce(max_bytes, 0))) AS lim
  FROM files GROUP BY ALL
), fits AS (
  SELECT dbid, tablespace_name, max(sampled_on) AS last_day, CAST(arg_max(used, sampled_on) AS BIGINT) AS used_bytes,
         CAST(arg_max(lim, sampled_on) AS BIGINT) AS limit_bytes,
         CASE WHEN count(*) > 1 THEN round(regr_slope(used, sampled_on - DATE '2026-03-15'), 0) END AS growth
  FROM days GROUP BY ALL
)
SELECT dbid, tablespace_name, last_day, used_bytes, limit_bytes, growth AS growth_bytes_per_day,
       CASE WHEN growth > 0 THEN (limit_bytes - used_bytes) / growth END AS days_left
FROM fits
