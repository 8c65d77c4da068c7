"""Readers: Parquet tables, JSON logs, delimited text, file manifests and JDBC."""
