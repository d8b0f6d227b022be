WITH r AS (
  SELECT click_id, url, ts, ingest_time, (ts - ((ts % 10000) + 10000) % 10000) AS ws,
         MAX(ts) OVER (ORDER BY ingest_time, click_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
  FROM click_events WHERE ts IS NOT NULL
), t AS (
  SELECT click_id, url, ws, ingest_time,
         CASE WHEN wm IS NULL OR ws + 9999 > wm THEN 'on_time'
              WHEN wm < ws + 9999 + 60000 THEN 'late_accepted'
              ELSE 'too_late' END AS tag
  FROM r
), on_t AS (
  SELECT url, ws, COUNT(*) AS n FROM t WHERE tag = 'on_time' AND url IS NOT NULL GROUP BY url, ws
)
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       'close' AS kind, CAST(NULL AS BIGINT) AS click_id, n AS cnt
FROM on_t
UNION ALL
SELECT t.url, epoch_ms(t.ws), epoch_ms(t.ws + 10000), 'late', t.click_id,
       coalesce(o.n, 0) + ROW_NUMBER() OVER (PARTITION BY t.url, t.ws ORDER BY t.ingest_time, t.click_id)
FROM t LEFT JOIN on_t o ON o.url = t.url AND o.ws = t.ws
WHERE t.tag = 'late_accepted' AND t.url IS NOT NULL
