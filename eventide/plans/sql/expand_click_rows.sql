SELECT click_id, 'user' AS kind, user_name AS value FROM click_events WHERE user_name = 'promo_crawler'
UNION ALL
SELECT click_id, 'url' AS kind, url AS value FROM click_events WHERE user_name = 'promo_crawler'
UNION ALL
SELECT click_id, 'user' AS kind, user_name AS value FROM click_events
WHERE (user_name IS NULL OR user_name <> 'promo_crawler') AND url = './pay'
