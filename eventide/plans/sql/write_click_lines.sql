WITH f AS (
  SELECT user_name, url, ts, rtrim(lpad(CAST(((ts % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0') AS fr
  FROM click_events WHERE ts IS NOT NULL
)
SELECT 'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp=' ||
       strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S') || '.' || CASE WHEN fr = '' THEN '0' ELSE fr END || '}' AS line
FROM f
