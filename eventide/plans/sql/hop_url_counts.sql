SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, COUNT(*) AS cnt
FROM (SELECT url, (ts - ((ts % 5000) + 5000) % 5000) - 5000 * unnest([0, 1]) AS ws FROM click_events WHERE url IS NOT NULL AND ts IS NOT NULL)
GROUP BY url, ws
