-- Ten statements with the most elapsed time per database.
WITH s AS (SELECT DISTINCT * FROM sqlstats),
per_sql AS (
  SELECT dbid, sql_id, sum(elapsed_time_delta) AS ela, sum(cpu_time_delta) AS cpu,
         CAST(sum(executions_delta) AS BIGINT) AS executions
  FROM s GROUP BY dbid, sql_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dbid ORDER BY ela DESC NULLS LAST, sql_id) AS rnk FROM per_sql
)
SELECT dbid, CAST(rnk AS INTEGER) AS rank, sql_id, executions,
       sign(ela) * ((2 * abs(CAST(ela AS HUGEINT)) * 100 + 1000000) // 2000000) / 100.0 AS elapsed_s,
       sign(cpu) * ((2 * abs(CAST(cpu AS HUGEINT)) * 100 + 1000000) // 2000000) / 100.0 AS cpu_s
FROM ranked WHERE rnk <= 10
