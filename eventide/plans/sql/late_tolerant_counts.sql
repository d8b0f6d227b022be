WITH r AS (
  SELECT click_id, url, ts, (ts - ((ts % 10000) + 10000) % 10000) AS ws,
         MAX(ts) OVER (ORDER BY ingest_time, click_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
  FROM click_events WHERE ts IS NOT NULL
), t AS (
  SELECT click_id, url, ws,
         CASE WHEN wm IS NULL OR ws + 9999 > wm THEN 'on_time'
              WHEN wm < ws + 9999 + 60000 THEN 'late_accepted'
              ELSE 'too_late' END AS tag
  FROM r
)
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, COUNT(*) AS cnt
FROM t WHERE tag <> 'too_late' AND url IS NOT NULL
GROUP BY url, ws
