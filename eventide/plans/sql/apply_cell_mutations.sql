WITH puts AS (
  SELECT * FROM cell_mutations WHERE op = 'put'
), alive AS (
  SELECT p.* FROM puts p
  WHERE NOT EXISTS (SELECT 1 FROM cell_mutations d WHERE d.op = 'delete_cell' AND d.rowkey = p.rowkey
                      AND d.family = p.family AND d.qualifier = p.qualifier AND d.ts >= p.ts)
    AND NOT EXISTS (SELECT 1 FROM cell_mutations d WHERE d.op = 'delete_row' AND d.rowkey = p.rowkey AND d.ts >= p.ts)
), dedup AS (
  SELECT rowkey, family, qualifier, ts, value FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY rowkey, family, qualifier, ts ORDER BY mutation_id DESC) AS k FROM alive)
  WHERE k = 1
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC) AS version_rank FROM dedup
)
SELECT rowkey, family, qualifier, ts, value, CAST(version_rank AS INTEGER) AS version_rank FROM ranked WHERE version_rank <= CASE WHEN family = 'info' THEN 3 ELSE 1 END
