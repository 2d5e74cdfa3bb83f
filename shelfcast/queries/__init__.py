"""Predefined queries over a directory containing the retailer's five Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Where a query can be expressed in SQL, the
matching ``_sql`` module provides a DuckDB reference implementation, and the tests compare the two.
"""
