"""Readers and writers: parquet tables, delivered survey CSV lines, CSV export and typed rows."""
