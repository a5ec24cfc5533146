"""Data sources: Parquet tables, the message broker, CSV files and historical replays."""
