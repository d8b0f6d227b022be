SELECT user_name, 'arrival' AS kind, click_id, ts AS at_ts
FROM click_events WHERE user_name IS NOT NULL AND ts IS NOT NULL
UNION ALL
SELECT DISTINCT user_name, 'due' AS kind, CAST(NULL AS BIGINT) AS click_id, ts + 10000 AS at_ts
FROM click_events WHERE user_name IS NOT NULL AND ts IS NOT NULL
