SELECT url, COUNT(*) AS cnt FROM click_events WHERE user_name = 'promo_crawler' GROUP BY url
