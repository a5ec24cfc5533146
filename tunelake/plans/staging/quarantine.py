"""Quarantine for messages rejected during ingestion, stored with a reason for inspection and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.payloads import (
    parse_with_sentinel,
    extract_single_object,
    parse_single_value,
)
from tunelake.schemas import MESSAGES, MESSAGE_KEY, TOPIC_NAMES, columns
from tunelake.sinks.tables import TableSpec, Warehouse, by_date

QUARANTINE = TableSpec(
    "staging",
    "quarantine",
    MESSAGES | columns("reason string"),
    by_date("broker_ts", "arrival_date"),
)


def find_bad_messages(messages: DataFrame) -> DataFrame:
    """Return event topic messages that fail ingest validation, labelled 'empty', 'not_object' or 'malformed'."""
    payload = F.col("payload")
    reason = (
        F.when(payload.isNull() | (F.btrim(payload, F.lit(" \t\r\n")) == ""), "empty")
        .when(parse_single_value(payload).isNotNull(), "not_object")
        .otherwise("malformed")
    )
    parsed = messages.filter(F.col("topic").isin(TOPIC_NAMES)).withColumn(
        "parsed", parse_with_sentinel(payload, [])
    )
    is_bad = extract_single_object(F.col("parsed"), payload).isNull()
    return parsed.select(
        *MESSAGES, F.explode(F.when(is_bad, F.array(reason))).alias("reason")
    )


def quarantine(warehouse: Warehouse, messages: DataFrame) -> None:
    """Insert bad messages into the quarantine table, skipping those already present."""
    warehouse.table(QUARANTINE).insert_missing(find_bad_messages(messages), MESSAGE_KEY)
