WITH o AS (SELECT * FROM order_events WHERE event_type = 'create' AND ts IS NOT NULL), c AS (SELECT * FROM click_events WHERE user_name IS NOT NULL AND ts IS NOT NULL), u AS (
  SELECT user_id AS k, (ts - ((ts % 5000) + 5000) % 5000) AS ws, event_id AS l, CAST(NULL AS BIGINT) AS r FROM o
  UNION ALL
  SELECT user_name AS k, (ts - ((ts % 5000) + 5000) % 5000) AS ws, CAST(NULL AS BIGINT) AS l, click_id AS r FROM c
)
SELECT k AS user_id, epoch_ms(ws) AS window_start,
       coalesce(list_sort(list(l) FILTER (WHERE l IS NOT NULL)), CAST([] AS BIGINT[])) AS order_event_ids,
       coalesce(list_sort(list(r) FILTER (WHERE r IS NOT NULL)), CAST([] AS BIGINT[])) AS click_ids
FROM u GROUP BY k, ws
