"""Readers and writers: Parquet tables, JSON trees, raw log lines and CSV."""
