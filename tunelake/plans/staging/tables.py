"""Setup, backfill and text repair for the three staging tables."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.execution import map_concurrently
from tunelake.functions.payloads import FIELD_TYPES
from tunelake.functions.text import repair_text
from tunelake.operators.combine import create_single_row_df, union_by_name, union_topics
from tunelake.plans.staging.parsing import repair_names, stage_events
from tunelake.schemas import (
    DERIVED_COLUMNS,
    MESSAGES,
    PROVENANCE_COLUMNS,
    TOPICS,
    Topic,
    columns,
)
from tunelake.sinks.tables import TableSpec, Warehouse, by_value

# Delivery names assigned to rows rewritten by compaction and by restaging.
COMPACTED, RESTAGED = "compacted", "restaged"

ADDED_FIELDS = TableSpec("control", "added_fields", columns("name string, kind string"))


def staging_table(topic: Topic) -> TableSpec:
    """Return a topic's staging table spec with the schema used by the warehouse models."""
    partitioning = by_value(year="int", month="int", day="int")
    return TableSpec("staging", topic.name, topic.staged, partitioning, delivered=True)


def ingested_table(topic: Topic) -> TableSpec:
    """Return the staging table spec with the provenance columns that identify each row's source message."""
    return replace(
        staging_table(topic),
        columns=topic.fields | PROVENANCE_COLUMNS | DERIVED_COLUMNS,
    )


def repaired_table(topic: Topic) -> TableSpec:
    return TableSpec("repaired", topic.name, topic.staged)


def set_up_staging(warehouse: Warehouse) -> None:
    """Create any missing staging tables. Existing data is never modified."""
    missing = [
        table
        for topic in TOPICS
        if not (table := warehouse.table(staging_table(topic))).exists()
    ]
    map_concurrently(warehouse.spark, lambda table: table.create(), missing)


def get_declared_topics(warehouse: Warehouse) -> tuple[Topic, ...]:
    """Return the topics, including any fields added to their schemas in this warehouse."""
    table = warehouse.table(ADDED_FIELDS)
    if not table.exists():
        return TOPICS
    added_fields = dict(sorted(table.read().collect()))
    return tuple(replace(topic, fields=topic.fields | added_fields) for topic in TOPICS)


def add_field(warehouse: Warehouse, name: str, data_type: str) -> None:
    """Add a column to every staging table's schema, parsed from the payload like the other fields.

    No files are rewritten: existing rows read it as null until restaged. Jobs pick up the new schema on startup.
    """
    topics = get_declared_topics(warehouse)
    if all(topic.fields.get(name) == data_type for topic in topics):
        return
    name_in_use = any(
        name in ingested_table(topic).columns | MESSAGES for topic in topics
    )
    if (
        name_in_use
        or data_type not in FIELD_TYPES
        or not re.fullmatch("[a-z][a-z0-9_]*", name)
    ):
        raise ValueError(
            f"a new field needs an unused lower-case name and one of the types {', '.join(FIELD_TYPES)}"
        )
    warehouse.table(ADDED_FIELDS).append(
        create_single_row_df(warehouse.spark, name=name, kind=data_type)
    )


def read_ingested(warehouse: Warehouse) -> DataFrame:
    """Return the union of all three staging tables, with provenance columns and the table name in ``topic``."""
    topics = get_declared_topics(warehouse)
    return union_topics(
        {topic.name: warehouse.table(ingested_table(topic)).read() for topic in topics}
    )


def describe_staging(warehouse: Warehouse) -> DataFrame:
    """Return each staging column's position, data type, row count and null count, scanning each table once."""

    def describe_table(topic: Topic) -> DataFrame:
        df = warehouse.table(staging_table(topic)).read()
        column_stats_sql = ", ".join(
            f"""struct('{topic.name}' AS table_name, '{name}' AS column_name, {position} AS position,
            '{data_type}' AS data_type, count(*) AS row_count, count(*) - count(`{name}`) AS null_count)"""
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.selectExpr(f"array({column_stats_sql}) AS facts").select(
            F.inline("facts")
        )

    return union_by_name(describe_table(topic) for topic in TOPICS)


def backfill(
    warehouse: Warehouse, messages: DataFrame, topic: Topic, backfill_name: str
) -> None:
    """Stage a topic's archived messages. Idempotent for a given ``backfill_name``."""
    warehouse.table(ingested_table(topic)).deliver(
        stage_events(messages, topic), f"backfill-{backfill_name}"
    )


def write_repaired_copy(warehouse: Warehouse, staged: DataFrame, topic: Topic) -> None:
    """Write a copy of rows staged without text repair, repairing the name columns and leaving the rest unchanged."""
    warehouse.table(repaired_table(topic)).replace(repair_names(staged, topic.repaired))


def summarise_name_repairs(events: DataFrame) -> DataFrame:
    """Return each distinct artist and song name with its repaired value and occurrence count."""
    names = events.unpivot([], ["artist", "song"], "field", "original").filter(
        "original IS NOT NULL"
    )
    name_counts = names.groupBy("field", "original").agg(
        F.count("*").alias("occurrences")
    )
    repaired = name_counts.withColumn("repaired", repair_text("original"))
    return repaired.selectExpr(
        "field",
        "original",
        "repaired",
        "repaired <> original AS changed",
        "occurrences",
    )
