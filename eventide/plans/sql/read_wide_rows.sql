SELECT rowkey, family1.q1 AS q1, family2 FROM wide_rows
