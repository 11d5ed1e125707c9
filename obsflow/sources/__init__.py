"""Scans and sinks: Parquet and CSV tables, JDBC tables, data-API responses."""
