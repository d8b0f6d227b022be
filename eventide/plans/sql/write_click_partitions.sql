WITH r AS (
  SELECT click_id, user_name, url, ts,
         strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt, strftime(make_timestamp(ts * 1000), '%H') AS hr
  FROM click_events WHERE ts IS NOT NULL
)
SELECT * FROM r WHERE dt <> '2026-03-05'
UNION ALL
SELECT DISTINCT * FROM r WHERE dt = '2026-03-05'
