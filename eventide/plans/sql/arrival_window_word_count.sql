WITH a AS (
  SELECT epoch_us(arrival) AS us, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END AS parts FROM click_feed
), w AS (
  SELECT us - (((us - 1000000) % 5000000) + 5000000) % 5000000 AS ws, unnest(parts) AS word FROM a
)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, word, COUNT(*) AS cnt
FROM w GROUP BY ws, word
