SELECT 'crawler' AS branch, click_id FROM click_events WHERE user_name = 'promo_crawler'
UNION ALL
SELECT 'cart' AS branch, click_id FROM click_events WHERE url = './cart'
UNION ALL
SELECT 'rest' AS branch, click_id FROM click_events
WHERE NOT coalesce(user_name = 'promo_crawler', false) AND NOT coalesce(url = './cart', false)
