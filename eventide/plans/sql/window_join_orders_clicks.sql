WITH o AS (SELECT * FROM order_events WHERE event_type = 'create' AND ts IS NOT NULL), c AS (SELECT * FROM click_events WHERE user_name IS NOT NULL AND ts IS NOT NULL)
SELECT o.user_id, epoch_ms((o.ts - ((o.ts % 5000) + 5000) % 5000)) AS window_start, o.event_id, o.order_id, c.click_id
FROM o JOIN c ON o.user_id = c.user_name AND (o.ts - ((o.ts % 5000) + 5000) % 5000) = (c.ts - ((c.ts % 5000) + 5000) % 5000)
