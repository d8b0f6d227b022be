WITH r AS (
  SELECT user_name, ts, (ts - ((ts % 3600000) + 3600000) % 3600000) AS ps FROM click_events WHERE user_name IS NOT NULL AND ts IS NOT NULL
), e AS (
  SELECT user_name, ps, ps + 1800000 AS pe FROM r WHERE ts < ps + 1800000
  UNION ALL
  SELECT user_name, ps, ps + 3600000 AS pe FROM r
)
SELECT user_name, epoch_ms(ps) AS window_start, epoch_ms(pe) AS window_end, COUNT(*) AS cnt
FROM e GROUP BY user_name, ps, pe
