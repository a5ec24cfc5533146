"""Compaction of the small files that streaming jobs write to the staging tables, the landing table and their logs.

A daily staging partition is *closed* unless it is for the date on which the table's latest row was staged.
A closed partition can still receive late-arriving rows, in which case it is compacted again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.execution import map_concurrently
from tunelake.operators.combine import union_by_name
from tunelake.plans.staging.landing import RAW_MESSAGES
from tunelake.plans.staging.tables import (
    COMPACTED,
    RESTAGED,
    get_declared_topics,
    ingested_table,
    staging_table,
)
from tunelake.schemas import TOPICS, Topic
from tunelake.sinks.tables import Table, Warehouse

TARGET_FILE_BYTES = 128 * 2**20

# A log partition is compacted once its file count exceeds this multiple of its target file count.
_LOG_FILE_COUNT_FACTOR = 1.5

_DAY_COLUMNS = ("year", "month", "day")


def compact_staging(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact each closed partition into files of about ``target_bytes``, preserving all rows and columns.

    Partitions that are already compact are skipped. So are those with an incomplete delivery,
    because its retry must be able to find its own files.
    """
    tables = [
        warehouse.table(ingested_table(topic)).required()
        for topic in get_declared_topics(warehouse)
    ]
    map_concurrently(
        warehouse.spark,
        lambda table: _compact_table(table, _get_open_partitions(table), target_bytes),
        tables,
    )


def compact_landing(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the landing table's partitions, if any, except for the latest arrival date."""
    table = warehouse.table(RAW_MESSAGES)
    if partitions := table.partitions():
        _compact_table(table, {max(partitions)}, target_bytes)


def compact_log(
    table: Table,
    active_delivery: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the partitions of a delivery-based table that are well above their target file count.

    Partitions containing ``active_delivery`` are skipped, because a replay of its batch must be able to
    distinguish its own rows from earlier ones.
    """
    if table.exists():
        _compact_table(
            table,
            table.partitions_with(active_delivery) if active_delivery else set(),
            target_bytes,
            _LOG_FILE_COUNT_FACTOR,
        )


def _get_open_partitions(table: Table) -> set[str]:
    return table.partitions_of(
        table.receipts().agg(*_calendar_columns(F.timestamp_micros(F.max("latest"))))
    )


def _compact_table(
    table: Table,
    open_partitions: set[str],
    target_bytes: int,
    file_count_factor: float = 1,
) -> None:
    def compact(existing: DataFrame) -> DataFrame:
        num_files = F.create_map(
            *(F.lit(value) for entry in target_file_counts.items() for value in entry)
        )[F.col("partition")]
        repartitioned = table.with_partition(existing).repartition(
            "partition", F.pmod(F.xxhash64(*existing.columns), num_files)
        )
        return repartitioned.drop("partition").withColumn("delivery", F.lit(COMPACTED))

    table.recover()
    candidates = _plan_compaction(table, target_bytes, file_count_factor)
    target_file_counts = {
        partition: count
        for partition, count in candidates.items()
        if partition not in open_partitions
    }
    table.rewrite(target_file_counts, compact)
    table.merge_receipts()


def _plan_compaction(
    table: Table, target_bytes: int, file_count_factor: float
) -> dict[str, int]:
    """Return the target file count for each partition that needs compaction, without opening any data files."""
    is_complete = (
        F.isnotnull("receipt")
        | F.isnull("delivery")
        | F.col("delivery").isin(COMPACTED, RESTAGED)
    )
    partition_stats = (
        table.data_files()
        .join(
            table.receipts().selectExpr("delivery", "true AS receipt"),
            "delivery",
            "left",
        )
        .groupBy("partition")
        .agg(
            F.count("*").alias("files"),
            F.ceil(F.sum("bytes") / target_bytes).alias("wanted"),
            (F.every(is_complete) & F.bool_or(F.col("delivery") != COMPACTED)).alias(
                "ready"
            ),
        )
    )
    return dict(
        partition_stats.filter(f"ready AND files > {file_count_factor} * wanted")
        .select("partition", "wanted")
        .collect()
    )


def _calendar_columns(timestamp: Column) -> list[Column]:
    return [
        F.year(timestamp).alias("year"),
        F.month(timestamp).alias("month"),
        F.day(timestamp).alias("day"),
    ]


def describe_partitions(warehouse: Warehouse) -> DataFrame:
    """Return row and file statistics for each non-empty staging partition, and whether it is closed."""

    def describe_table(topic: Topic) -> DataFrame:
        table = warehouse.table(staging_table(topic))
        daily_stats = (
            table.read()
            .groupBy(*_DAY_COLUMNS)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("session_id").alias("sessions"),
                F.min("processed_time").alias("first_processed"),
                F.max("processed_time").alias("last_processed"),
            )
        )
        file_aggs = (
            F.count("*").alias("data_files"),
            F.sum("bytes").alias("stored_bytes"),
        )
        max_processed_time = F.max("last_processed").over(Window.partitionBy())
        is_closed = (
            F.struct(*_DAY_COLUMNS) != F.struct(*_calendar_columns(max_processed_time))
        ).alias("closed")
        partition_stats = table.with_partition(daily_stats).join(
            table.data_files().groupBy("partition").agg(*file_aggs), "partition"
        )
        metric_columns = partition_stats.drop("partition", *_DAY_COLUMNS).columns
        return partition_stats.select(
            F.lit(topic.name).alias("table_name"),
            *_DAY_COLUMNS,
            is_closed,
            *metric_columns,
        )

    return union_by_name(map(describe_table, TOPICS))
