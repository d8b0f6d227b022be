WITH p AS (
  SELECT click_id, url, strpos(url, '?') AS q FROM click_events WHERE url IS NOT NULL
)
SELECT click_id,
       CASE WHEN q > 0 THEN substr(url, 1, q - 1) ELSE url END AS path,
       CASE WHEN q > 0 THEN substr(url, q + 1) END AS query,
       CAST(length(url) AS INTEGER) AS url_length,
       (CASE WHEN q > 0 THEN substr(url, 1, q - 1) ELSE url END) = './home' AS is_home
FROM p
