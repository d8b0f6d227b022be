SELECT DISTINCT click_id, 'click-' || CAST(click_id AS VARCHAR) AS doc_id, user_name AS field_name, url AS field_value
FROM click_events WHERE user_name IS NOT NULL
