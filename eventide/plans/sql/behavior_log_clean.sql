WITH s AS (
  SELECT line_no, line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ','), ',') END AS f FROM behavior_log
), k AS (
  SELECT line_no, line,
         CASE WHEN len(f) >= 5 AND regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS secs
  FROM s
), c AS (
  SELECT line_no, line, make_timestamp(secs * 1000000) AS et FROM k WHERE secs BETWEEN 1511568000 AND 1512345600
)
SELECT line_no, et AS event_time, strftime(et, '%Y-%m-%d') AS event_date, strftime(et, '%H') AS event_hour,
       line || ',' || strftime(et, '%Y-%m-%d %H:%M:%S') || ',' || strftime(et, '%Y-%m-%d') || ',' || strftime(et, '%H') AS out_line
FROM c
