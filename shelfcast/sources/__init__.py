"""Readers and writers for Parquet tables, CSV files, inbox files and incrementally updated tables."""
