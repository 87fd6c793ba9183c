-- Accepted and refused connections per service and client, from well-formed listener lines.
WITH parts AS (
  SELECT source, string_split(line, ' * ') AS p FROM collected_lines WHERE kind = 'listener'
), calls AS (
  SELECT source, lower(p[5]) AS service, CAST(p[6] AS BIGINT) AS code,
         nullif(regexp_extract(p[2], '\(PROGRAM=([^)]*)\)', 1), '') AS program,
         nullif(regexp_extract(p[2], '\(HOST=([^)]*)\)', 1), '') AS client_host,
         nullif(regexp_extract(p[2], '\(USER=([^)]*)\)', 1), '') AS client_user,
         try_strptime(p[1], '%d-%b-%Y %H:%M:%S') AS moment
  FROM parts WHERE len(p) = 6 AND p[4] = 'establish' AND regexp_full_match(p[6], '-?[0-9]+')
)
SELECT service, program, client_host, client_user,
       count(*) FILTER (code = 0) AS connections, count(*) FILTER (code <> 0) AS refused,
       count(DISTINCT source) AS listeners, min(moment) AS first_seen, max(moment) AS last_seen
FROM calls WHERE moment IS NOT NULL GROUP BY ALL
