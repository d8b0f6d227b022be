WITH c AS (
  SELECT user_name, COUNT(*) AS cnt FROM click_events WHERE user_name IS NOT NULL GROUP BY user_name
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY cnt DESC, user_name) AS rk FROM c
)
SELECT CAST(rk AS INTEGER) AS rank, user_name, cnt FROM r WHERE rk <= 2
