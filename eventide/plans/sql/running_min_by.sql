WITH h AS (
  SELECT click_id, user_name,
         MIN({'t': ts, 'i': ingest_time, 'c': click_id, 'u': url}) OVER (
           PARTITION BY user_name ORDER BY ingest_time, click_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS holder
  FROM click_events
  WHERE user_name IS NOT NULL AND ts IS NOT NULL
)
SELECT click_id, user_name, holder.c AS holder_click_id, holder.t AS holder_ts, holder.u AS holder_url
FROM h
