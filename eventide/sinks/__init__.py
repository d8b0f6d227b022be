"""Writers: files, partitioned tables, JDBC, topics, key-value hashes, document indexes,
buffered delivery and console previews."""
