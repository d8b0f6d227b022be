WITH s AS (
  SELECT click_id, CASE WHEN url = '' THEN [''] WHEN rtrim(url, '?') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(url, '?'), '?') END AS parts FROM click_events WHERE url IS NOT NULL
), i AS (
  SELECT click_id, parts, unnest(range(1, len(parts) + 1)) AS k FROM s
)
SELECT click_id, CAST(k - 1 AS INTEGER) AS pos, parts[k] AS piece, CAST(length(parts[k]) AS INTEGER) AS piece_length
FROM i
