SELECT click_id, url,
       ROW_NUMBER() OVER (PARTITION BY url ORDER BY ts, click_id) AS running_cnt
FROM click_events
WHERE url IS NOT NULL AND ts IS NOT NULL
