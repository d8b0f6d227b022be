SELECT click_id, user_name,
       MAX(ts) OVER w AS max_ts,
       FIRST_VALUE(url) OVER w AS first_url
FROM click_events
WHERE user_name IS NOT NULL
WINDOW w AS (PARTITION BY user_name ORDER BY ingest_time, click_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
