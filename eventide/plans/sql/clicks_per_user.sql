SELECT user_name, COUNT(url) AS url_count, COUNT(*) AS row_count
FROM click_events
GROUP BY user_name
