WITH g AS (
  SELECT host_id, fans_id, gift_count, gift_time,
         CASE WHEN regexp_full_match(gift_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(gift_time, '%Y-%m-%d %H:%M:%S') END AS t
  FROM gift_records
)
SELECT host_id, fans_id, gift_time, t AS event_time, epoch_ms(t) AS epoch_ms, strftime(t, '%Y%m%d%H%M%S') AS compact FROM g
