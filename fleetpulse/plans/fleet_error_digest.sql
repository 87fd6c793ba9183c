-- Distinct error lines of script output: first occurrence by time, run and line number, and spread.
SELECT line,
       first(source ORDER BY collected_at, run_id, line_no) AS first_source,
       first(collected_at ORDER BY collected_at, run_id, line_no) AS first_at,
       first(run_id ORDER BY collected_at, run_id, line_no) AS first_run_id,
       first(line_no ORDER BY collected_at, run_id, line_no) AS first_line_no,
       max(collected_at) AS last_at, count(DISTINCT source) AS sources, count(*) AS occurrences
FROM collected_lines WHERE kind = 'script' AND contains(line, 'ORA-') GROUP BY line
