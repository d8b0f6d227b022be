SELECT click_id,
       (ts - ((ts % 10000) + 10000) % 10000) AS bucket_start,
       (ts - ((ts % 10000) + 10000) % 10000) + 10000 AS bucket_end,
       CAST(((click_id % 2) + 2) % 2 AS INTEGER) AS parity,
       CAST(epoch_us(ingest_time) // 1000 - ts AS DOUBLE) / 1000.0 AS lag_ratio
FROM click_events
WHERE ts IS NOT NULL
