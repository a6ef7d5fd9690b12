"""Readers and writers for CSV folders, versioned Parquet tables, streams and scratch storage."""
