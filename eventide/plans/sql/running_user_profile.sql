WITH c AS (
  SELECT click_id, user_name, url, ts, ROW_NUMBER() OVER () AS rn
  FROM click_events
  WHERE user_name IS NOT NULL AND ts IS NOT NULL
)
SELECT click_id, user_name,
       LAG(url) OVER w AS prev_url,
       LAG(ts) OVER w AS prev_ts,
       COUNT(*) OVER wr - 1 AS history_len,
       COUNT(*) OVER (PARTITION BY user_name, url IS NULL, coalesce(url, '') ORDER BY ts, click_id, rn
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS url_count,
       FIRST_VALUE(url) OVER wr AS first_url,
       ts AS latest_ts,
       COUNT(*) OVER wr AS visits
FROM c
WINDOW w AS (PARTITION BY user_name ORDER BY ts, click_id, rn),
       wr AS (PARTITION BY user_name ORDER BY ts, click_id, rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
