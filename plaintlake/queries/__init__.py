"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input directory is never modified. Queries that write data use a new lake in the shared scratch directory.
"""
