WITH r AS (
  SELECT click_id, url,
         CASE WHEN user_name = 'promo_crawler' THEN 'crawler'
              WHEN starts_with(url, './search?') THEN 'search'
              WHEN starts_with(url, './prod?') THEN 'product'
              ELSE 'main' END AS route
  FROM click_events
)
SELECT click_id, route,
       CASE WHEN route = 'search' AND strpos(url, 'q=') > 0 THEN substr(url, strpos(url, 'q=') + 2) END AS query
FROM r
