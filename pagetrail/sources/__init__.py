"""Readers and writers for raw files, Parquet tables, keyed tables and scratch storage."""
