WITH c AS (
  SELECT (ts - ((ts % 10000) + 10000) % 10000) AS ws, user_name, COUNT(*) AS cnt
  FROM click_events WHERE user_name IS NOT NULL AND ts IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT ws, cnt, ROW_NUMBER() OVER (PARTITION BY ws ORDER BY cnt DESC) AS rk FROM c
)
SELECT epoch_ms(ws + 10000) AS window_end, CAST(rk AS INTEGER) AS rank, cnt FROM r WHERE rk <= 2
