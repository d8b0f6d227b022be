WITH l AS (
  SELECT click_id, user_name, ts, LAG(url) OVER w AS pu, LAG(ts) OVER w AS pt
  FROM click_events
  WHERE user_name IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY ts, click_id)
)
SELECT click_id, user_name,
       CASE WHEN pt IS NOT NULL AND ts - pt <= 3600000 THEN pu END AS last_url,
       CASE WHEN pt IS NOT NULL AND ts - pt <= 3600000 THEN pt END AS last_ts
FROM l
