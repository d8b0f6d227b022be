WITH g AS (
  SELECT host_id, fans_id, gift_count, gift_time,
         CASE WHEN regexp_full_match(gift_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(gift_time, '%Y-%m-%d %H:%M:%S') END AS t
  FROM gift_records
), tot AS (
  SELECT host_id, strftime(t, '%Y-%m-%d') AS day, fans_id, CAST(SUM(gift_count) AS BIGINT) AS total
  FROM g WHERE t IS NOT NULL AND gift_count IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY host_id, day ORDER BY total DESC, fans_id) AS rk FROM tot
)
SELECT host_id, day, CAST(rk AS INTEGER) AS rank, fans_id, total FROM r WHERE rk <= 3
