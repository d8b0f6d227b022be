WITH f AS (
  SELECT city_id, phone_hash, MIN(enter_time) AS first_enter
  FROM phone_stays WHERE regexp_full_match(enter_time, '[0-9]{14}') GROUP BY city_id, phone_hash
)
SELECT city_id, phone_hash, first_enter,
       ROW_NUMBER() OVER (PARTITION BY city_id ORDER BY first_enter, phone_hash) AS distinct_phones
FROM f
