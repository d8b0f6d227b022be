SELECT 'order' AS kind, event_id AS id, order_id, ts, event_type AS label FROM order_events
UNION ALL
SELECT 'payment' AS kind, pay_id AS id, order_id, ts,
       CASE WHEN status IS NOT NULL THEN source || ':' || status ELSE source END AS label
FROM payment_logs
