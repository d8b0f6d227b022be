SELECT click_id, user_name, url, ts FROM click_events WHERE contains(url, 'home')
