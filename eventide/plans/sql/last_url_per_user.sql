SELECT user_name, arg_max(url, {'i': ingest_time, 'c': click_id}) AS url
FROM click_events WHERE user_name IS NOT NULL AND url IS NOT NULL
GROUP BY user_name
