SELECT click_id, user_name,
       COUNT(*) OVER w AS visits,
       FIRST_VALUE(url) OVER w AS first_url,
       ts AS latest_ts
FROM click_events
WHERE user_name IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY user_name ORDER BY ts, click_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
