"""PySpark ingestion, warehouse and analytics jobs for music streaming events."""

__version__ = "0.1.0"
