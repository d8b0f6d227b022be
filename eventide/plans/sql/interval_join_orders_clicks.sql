WITH o AS (SELECT * FROM order_events WHERE event_type = 'create' AND ts IS NOT NULL), c AS (SELECT * FROM click_events WHERE user_name IS NOT NULL AND ts IS NOT NULL)
SELECT o.event_id, o.order_id, o.user_id, o.ts AS order_ts, c.click_id, c.ts AS click_ts
FROM o JOIN c ON o.user_id = c.user_name AND c.ts BETWEEN o.ts - 5000 AND o.ts + 10000
