"""Readers and writers: files, stored tables, catalog partitions, database extracts, packing, key-value."""
