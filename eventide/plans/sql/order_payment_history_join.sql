SELECT o.event_id, p.pay_id, o.order_id, o.event_type, p.source
FROM order_events o JOIN payment_logs p ON o.order_id = p.order_id
