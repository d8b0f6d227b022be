WITH m AS (
  SELECT click_id, user_name,
         SUM(CAST(ts AS HUGEINT)) OVER w AS s, COUNT(*) OVER w AS n
  FROM click_events
  WHERE user_name IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY ts, click_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT user_name, click_id, n, CAST(sign(s) * (abs(s) // n) AS BIGINT) AS avg_ts FROM m WHERE n % 5 = 0
