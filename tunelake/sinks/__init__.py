"""Sinks for partitioned Parquet tables and relational databases."""
