WITH c AS (
  SELECT click_id, user_name,
         ROW_NUMBER() OVER (PARTITION BY user_name ORDER BY ts, click_id) AS n
  FROM click_events
  WHERE user_name IS NOT NULL AND ts IS NOT NULL
)
SELECT click_id, '+I' AS op, user_name, n AS cnt FROM c WHERE n = 1
UNION ALL
SELECT click_id, '-U' AS op, user_name, n - 1 AS cnt FROM c WHERE n > 1
UNION ALL
SELECT click_id, '+U' AS op, user_name, n AS cnt FROM c WHERE n > 1
