"""The landing layer: a raw copy of every ingested message, used to restage without reading from the broker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.execution import map_concurrently, materialize, release_materialized
from tunelake.operators.combine import union_by_name
from tunelake.plans.staging.parsing import stage_events
from tunelake.plans.staging.tables import (
    RESTAGED,
    get_declared_topics,
    ingested_table,
    read_ingested,
)
from tunelake.schemas import MESSAGES, MESSAGE_KEY, Topic
from tunelake.sinks.tables import TableSpec, Warehouse, by_date

RAW_MESSAGES = TableSpec(
    "landing",
    "messages",
    MESSAGES,
    by_date("broker_ts", "arrival_date"),
    delivered=True,
)

_OFFSET_KEY = ["partition_id", "msg_offset"]
_DAY_COLUMNS = ("year", "month", "day")


def read_landed_messages(warehouse: Warehouse) -> DataFrame:
    """Read all landed messages, flagging those present in a staging table."""
    staged_keys = read_ingested(warehouse).select(
        *MESSAGE_KEY, F.lit(True).alias("staged")
    )
    joined = (
        warehouse.table(RAW_MESSAGES)
        .scan()
        .join(staged_keys, list(MESSAGE_KEY), "left")
    )
    return joined.select(
        *MESSAGE_KEY,
        "broker_ts",
        "arrival_date",
        "payload",
        F.isnotnull("staged").alias("staged"),
    )


def restage(warehouse: Warehouse, start: Column, end: Column) -> None:
    """Reparse the messages that arrived in ``[start, end)`` using the current schema.

    The new rows replace those staged earlier from the same messages, in any partition; other rows are unchanged.
    Each table is updated in a single commit, so an interrupted run can safely be retried.
    """
    in_time_range = (F.col("broker_ts") >= start) & (F.col("broker_ts") < end)
    partition_filter = F.col("arrival_date").between(F.to_date(start), F.to_date(end))
    landed = (
        warehouse.table(RAW_MESSAGES).scan().filter(partition_filter & in_time_range)
    )

    def restage_topic(topic: Topic) -> None:
        table = warehouse.table(ingested_table(topic))
        messages = landed.filter(F.col("topic") == topic.name)
        restaged = materialize(
            stage_events(messages, topic).select(*table.spec.columns)
        )

        def upsert(existing: DataFrame) -> DataFrame:
            unchanged = existing.join(messages, _OFFSET_KEY, "left_anti")
            return union_by_name(
                [restaged.withColumn("delivery", F.lit(RESTAGED)), unchanged]
            ).hint("rebalance", *_DAY_COLUMNS)

        affected_days = restaged.select(*_DAY_COLUMNS).union(
            table.scan().filter(in_time_range).select(*_DAY_COLUMNS)
        )
        table.rewrite(table.partitions_of(affected_days), upsert)
        table.announce(restaged)
        release_materialized(restaged)

    map_concurrently(warehouse.spark, restage_topic, get_declared_topics(warehouse))
