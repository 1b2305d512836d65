"""Readers and writers for CSV extracts, Parquet tables, catalog tables and scratch storage."""
