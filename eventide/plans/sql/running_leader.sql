WITH counted AS (
  SELECT click_id, user_name, ts,
         ROW_NUMBER() OVER (PARTITION BY user_name ORDER BY ts, click_id) AS cnt
  FROM click_events
  WHERE user_name IS NOT NULL AND ts IS NOT NULL
), best AS (
  SELECT click_id,
         MAX({'c': cnt, 't': ts, 'i': click_id, 'u': user_name}) OVER (
           ORDER BY ts, click_id, cnt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM counted
)
SELECT click_id, b.u AS leader, b.c AS leader_cnt FROM best
