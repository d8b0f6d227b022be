WITH g AS (
  SELECT host_id, fans_id, gift_count, gift_time,
         CASE WHEN regexp_full_match(gift_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(gift_time, '%Y-%m-%d %H:%M:%S') END AS t
  FROM gift_records
), s AS (
  SELECT host_id, SUM(CAST(epoch_ms(t) AS HUGEINT) * gift_count) AS num, SUM(CAST(gift_count AS HUGEINT)) AS den
  FROM g WHERE t IS NOT NULL AND gift_count IS NOT NULL GROUP BY host_id
)
SELECT host_id, CASE WHEN den = 0 THEN NULL ELSE CAST(sign(num) * sign(den) * (abs(num) // abs(den)) AS BIGINT) END AS avg_ms FROM s
