WITH r AS (
  SELECT url, ts, (ts - ((ts % 10000) + 10000) % 10000) AS ws FROM click_events WHERE url IS NOT NULL AND ts IS NOT NULL
), g AS (
  SELECT DISTINCT url, ws FROM r
), ticks AS (
  SELECT url, ws, ws + 1000 * unnest(range(0, 10)) AS tick FROM g
), running AS (
  SELECT t.url, t.ws, t.tick, (SELECT COUNT(*) FROM r WHERE r.url = t.url AND r.ws = t.ws AND r.ts <= t.tick) AS cnt
  FROM ticks t
)
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, epoch_ms(tick) AS fire_time, false AS is_final, cnt
FROM running WHERE cnt > 0
UNION ALL
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, epoch_ms(ws + 9999) AS fire_time, true AS is_final, COUNT(*) AS cnt
FROM r GROUP BY url, ws
