WITH s AS (
  SELECT CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(text, ' '), ' ') END AS parts FROM documents WHERE text IS NOT NULL
)
SELECT w AS word, COUNT(*) AS cnt
FROM (SELECT unnest(parts) AS w FROM s)
GROUP BY w
