WITH g AS (
  SELECT host_id, fans_id, gift_count, gift_time,
         CASE WHEN regexp_full_match(gift_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(gift_time, '%Y-%m-%d %H:%M:%S') END AS t
  FROM gift_records
), w AS (
  SELECT host_id, fans_id, gift_count, (epoch_ms(t) - ((epoch_ms(t) % 600000) + 600000) % 600000) + 600000 AS we FROM g WHERE t IS NOT NULL AND gift_count IS NOT NULL
)
SELECT host_id, fans_id, epoch_ms(we) AS window_end, CAST(SUM(gift_count) AS BIGINT) AS gift_count,
       CAST(length(host_id) AS VARCHAR) || ':' || host_id || '|' || fans_id || '|' || CAST(we AS VARCHAR) AS doc_id
FROM w GROUP BY host_id, fans_id, we
