SELECT nullif(trim(user_name, ' ' || chr(9)), '') AS user_name,
       nullif(trim(url, ' ' || chr(9)), '') AS url,
       ts,
       'clean' AS status
FROM click_events
