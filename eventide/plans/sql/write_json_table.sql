SELECT user_name, COUNT(url) AS cnt FROM click_events GROUP BY user_name
