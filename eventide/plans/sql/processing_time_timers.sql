SELECT user_name, 'arrival' AS kind, click_id, ingest_time AS at_time
FROM click_events WHERE user_name IS NOT NULL
UNION ALL
SELECT DISTINCT user_name, 'due' AS kind, CAST(NULL AS BIGINT) AS click_id, ingest_time + INTERVAL 10 SECOND AS at_time
FROM click_events WHERE user_name IS NOT NULL
