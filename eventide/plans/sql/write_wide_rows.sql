WITH u AS (
  SELECT rowkey, family || ':' || qualifier AS cell, value,
         ROW_NUMBER() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC, mutation_id DESC) AS rk
  FROM cell_mutations
  WHERE op = 'put' AND ((family = 'info' AND qualifier IN ('name', 'city')) OR (family = 'stats' AND qualifier = 'visits'))
), p AS (
  SELECT rowkey,
         bool_or(cell = 'info:name') AS s1, max(value) FILTER (WHERE cell = 'info:name') AS v1,
         bool_or(cell = 'info:city') AS s2, max(value) FILTER (WHERE cell = 'info:city') AS v2,
         bool_or(cell = 'stats:visits') AS s3, max(value) FILTER (WHERE cell = 'stats:visits') AS v3
  FROM u WHERE rk = 1 GROUP BY rowkey
), k AS (
  SELECT rowkey FROM wide_rows UNION SELECT rowkey FROM p
)
SELECT k.rowkey,
       CASE WHEN w.family1 IS NULL AND NOT coalesce(p.s1, false) THEN NULL
            ELSE {'q1': CASE WHEN coalesce(p.s1, false) THEN p.v1 ELSE w.family1.q1 END} END AS family1,
       CASE WHEN w.family2 IS NULL AND NOT (coalesce(p.s2, false) OR coalesce(p.s3, false)) THEN NULL
            ELSE {'q2': CASE WHEN coalesce(p.s2, false) THEN p.v2 ELSE w.family2.q2 END,
                  'q3': CASE WHEN coalesce(p.s3, false) THEN p.v3 ELSE w.family2.q3 END} END AS family2
FROM k LEFT JOIN wide_rows w USING (rowkey) LEFT JOIN p USING (rowkey)
