"""Readers: typed tables, text lines, delimited click lines, JDBC, catalog, topics."""
