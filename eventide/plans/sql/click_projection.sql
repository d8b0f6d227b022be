SELECT click_id, user_name, url, make_timestamp(ts * 1000) AS event_time FROM click_events
