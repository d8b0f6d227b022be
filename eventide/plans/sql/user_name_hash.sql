WITH names AS (
  SELECT DISTINCT user_name FROM click_events WHERE user_name IS NOT NULL
), units AS (
  SELECT user_name,
         flatten(list_transform(range(1, length(user_name) + 1), lambda i:
           CASE WHEN unicode(substr(user_name, i, 1)) < 65536
                THEN [CAST(unicode(substr(user_name, i, 1)) AS BIGINT)]
                ELSE [CAST(55296 + ((unicode(substr(user_name, i, 1)) - 65536) // 1024) AS BIGINT),
                      CAST(56320 + ((unicode(substr(user_name, i, 1)) - 65536) % 1024) AS BIGINT)] END)) AS u
  FROM names
), folded AS (
  SELECT user_name, list_reduce(list_prepend(CAST(0 AS BIGINT), u), lambda h, x: (h * 31 + x) % 4294967296) AS h
  FROM units
)
SELECT user_name, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER) AS name_hash
FROM folded
