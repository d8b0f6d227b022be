WITH c AS (
  SELECT (ts - ((ts % 3600000) + 3600000) % 3600000) AS ws, user_name, COUNT(*) AS cnt
  FROM click_events WHERE user_name IS NOT NULL AND ts IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ws ORDER BY cnt DESC, user_name) AS rk FROM c
)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 3600000) AS window_end, CAST(rk AS INTEGER) AS rank, user_name, cnt
FROM r WHERE rk <= 2
