WITH w AS (
  SELECT user_name, (ts - ((ts % 2000) + 2000) % 2000) - 2000 * unnest([0, 1, 2, 3, 4]) AS ws
  FROM click_events WHERE user_name IS NOT NULL AND ts IS NOT NULL
)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       COUNT(*) AS pv, COUNT(DISTINCT user_name) AS uv,
       CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT user_name) AS views_per_user
FROM w GROUP BY ws
