SELECT city_id, day, COUNT(DISTINCT phone_hash) AS phones
FROM phone_stays WHERE regexp_full_match(day, '[0-9]{8}') GROUP BY city_id, day
