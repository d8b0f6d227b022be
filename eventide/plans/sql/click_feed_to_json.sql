WITH s AS (
  SELECT msg_offset, shard, arrival, value, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ','), ',') END AS parts FROM click_feed
), t AS (
  SELECT msg_offset, shard, arrival, value,
         list_transform(parts, lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')) AS f
  FROM s
), c AS (
  SELECT *, coalesce(len(f) = 3 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '-?[0-9]+')
                     AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL, false) AS ok
  FROM t
), parsed AS (
  SELECT msg_offset, shard, arrival, value,
         CASE WHEN ok THEN 'clean' ELSE 'dirty' END AS status,
         CASE WHEN ok THEN f[1] END AS user_name,
         CASE WHEN ok THEN f[2] END AS url,
         CASE WHEN ok THEN CAST(f[3] AS BIGINT) END AS ts
  FROM c
)
SELECT msg_offset, user_name, url, ts, CAST(to_json({'user_name': user_name, 'url': url, 'ts': ts}) AS VARCHAR) AS value
FROM parsed WHERE status = 'clean'
