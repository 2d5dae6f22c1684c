"""Readers and writers: Parquet tables, JDBC tables and queries, CSV text."""
