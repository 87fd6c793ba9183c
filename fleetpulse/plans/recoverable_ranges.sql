-- Recoverable ranges: every boundary time is tested against all logs, then neighbours are joined.
WITH logs AS (
  SELECT DISTINCT dbid, thread, start_time AS s, end_time AS e FROM backup_files WHERE file_type = 'R'
), times AS (
  SELECT DISTINCT dbid, s AS moment FROM logs UNION SELECT dbid, e FROM logs WHERE e IS NOT NULL
), pieces AS (
  SELECT dbid, moment, lead(moment) OVER (PARTITION BY dbid ORDER BY moment) AS nxt FROM times
), threads AS (
  SELECT dbid, count(DISTINCT thread) AS n FROM logs GROUP BY dbid
), covered AS (
  SELECT p.dbid, p.moment, p.nxt, count(DISTINCT l.thread) = max(n) AS ok
  FROM pieces p JOIN threads USING (dbid)
  LEFT JOIN logs l ON l.dbid = p.dbid AND l.s <= p.moment AND p.moment < l.e
  WHERE nxt IS NOT NULL GROUP BY p.dbid, p.moment, p.nxt
), numbered AS (
  SELECT *, sum(CAST(NOT ok AS INT)) OVER (PARTITION BY dbid ORDER BY moment) AS run FROM covered
), logged AS (
  SELECT dbid, run, min(moment) AS a, max(nxt) AS b FROM numbered WHERE ok GROUP BY ALL
), fulls AS (
  SELECT dbid, session_id, min(start_time) AS s, max(end_time) AS e FROM backup_files WHERE file_type = 'D'
  GROUP BY ALL HAVING bool_and(status = 'A' AND end_time IS NOT NULL)
)
SELECT l.dbid, min(f.e) AS recoverable_from, b AS recoverable_to
FROM logged l JOIN fulls f ON f.dbid = l.dbid AND a <= f.s AND f.s < b AND f.e < b GROUP BY l.dbid, b
