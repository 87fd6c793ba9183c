-- Readable key from the database, instance and snapshot range in each report's title.
WITH r AS (
  SELECT path, split_part(html, chr(10), 1) AS first_line FROM workload_reports WHERE suffix(path, '.html')
), t AS (
  SELECT path, first_line, regexp_extract(first_line, '<title>(.*?)</title>', 1) AS title FROM r
), p AS (SELECT path, first_line, string_split(title, ':') AS pieces FROM t)
SELECT path,
       CASE WHEN len(pieces) >= 4 AND contains(first_line, '<title>') THEN
         trim(split_part(pieces[2], ',', 1)) || '_' || trim(split_part(pieces[3], ',', 1)) || '_'
         || trim(split_part(pieces[4], ',', 1)) END AS report_key
FROM p
