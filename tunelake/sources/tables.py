"""Readers for source tables stored at ``<data_dir>/<name>.parquet``, as a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.operators.combine import union_topics
from tunelake.schemas import SOURCE_TABLES, TOPIC_NAMES, to_ddl
from tunelake.session import configure

# Limit micro-batch size so that a cluster finishes each batch in minutes, regardless of table size.
BACKLOG_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. Timestamps without a time zone are interpreted as UTC."""
    return (
        configure(spark)
        .read.schema(to_ddl(SOURCE_TABLES[name]))
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def table_glob(data_dir: str, name: str) -> str:
    """Return the table's path as a glob. Unlike a plain path, this also lets a file stream read a single file."""
    return f"{data_dir}/{name}.{{parquet}}"


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table in place as a stream."""
    reader = (
        configure(spark)
        .readStream.schema(to_ddl(SOURCE_TABLES[name]))
        .options(**BACKLOG_OPTIONS)
    )
    return reader.parquet(table_glob(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all three staging tables, with the source table name in ``topic``."""
    return union_topics(read_tables(spark, data_dir, *TOPIC_NAMES))
