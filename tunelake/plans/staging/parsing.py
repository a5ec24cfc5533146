"""Shuffle-free transformation of broker messages into staging rows, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.payloads import (
    extract_raw_literals,
    parse_with_sentinel,
    extract_single_object,
    build_cast_sql,
)
from tunelake.functions.text import repair_text
from tunelake.schemas import MESSAGE_KEY, Topic, json_key

# Some players send the session ID under this alternative key.
_SESSION_KEY_VARIANT = "sessionid"

# Valid timestamp range (years 1 to 9999) in epoch milliseconds, inclusive.
_FIRST_MS = -62_135_596_800_000
_LAST_MS = 253_402_300_799_999

_ENVELOPE_COLUMNS = (*MESSAGE_KEY, "broker_ts")


def parse_events(messages: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse ``fields`` from each payload that is a single JSON object, dropping all other messages.

    Missing or wrongly typed values become null and the row is kept. The event time is always parsed:
    ``ts_ms`` holds the raw epoch milliseconds and ``ts`` the timestamp.
    """
    field_types = fields | {"ts": "bigint"}
    json_keys = {name: json_key(name) for name in field_types}
    if "session_id" in field_types:
        field_types["session_variant"], json_keys["session_variant"] = (
            field_types["session_id"],
            _SESSION_KEY_VARIANT,
        )
    payload = F.col("payload")
    literals = extract_raw_literals(
        payload,
        F.col("parsed"),
        [json_keys[name] for name in field_types if field_types[name] == "string"],
    )
    parsed = messages.withColumn(
        "parsed", parse_with_sentinel(payload, json_keys.values())
    ).withColumn("literals", literals)
    # Drop invalid rows with a generator, because a filter would make Spark parse the payloads twice.
    raw_fields = parsed.select(
        *_ENVELOPE_COLUMNS,
        "literals",
        F.inline(extract_single_object(F.col("parsed"), payload)).alias(
            *json_keys, "seal"
        ),
    )
    cast_exprs = {
        name: build_cast_sql(name, data_type, json_keys[name], "literals")
        for name, data_type in field_types.items()
    }
    if "session_id" in field_types:
        cast_exprs["session_id"] = (
            f"coalesce({cast_exprs['session_id']}, {cast_exprs.pop('session_variant')})"
        )
    cast_exprs["ts_ms"] = cast_exprs.pop("ts")
    typed = raw_fields.selectExpr(
        *_ENVELOPE_COLUMNS,
        *(f"{expr} AS `{name}`" for name, expr in cast_exprs.items()),
    )
    return typed.selectExpr(
        "*",
        f"if(ts_ms BETWEEN {_FIRST_MS} AND {_LAST_MS}, timestamp_millis(ts_ms), NULL) AS ts",
    )


def repair_names(events: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Repair ``text_columns`` and add a ``repaired`` flag for rows where any of them changed."""
    return (
        events.withColumn("as_sent", F.array(*text_columns))
        .withColumns({name: repair_text(name) for name in text_columns})
        .withColumn("repaired", F.col("as_sent") != F.array(*text_columns))
        .drop("as_sent")
    )


def stage_events(messages: DataFrame, topic: Topic) -> DataFrame:
    """Parse a topic's messages into typed rows, repair their text, and add calendar columns and the processing time."""
    events = parse_events(messages.filter(F.col("topic") == topic.name), topic.fields)
    calendar_exprs = [
        f"{part}(ts) AS {part}" for part in ("year", "month", "day", "hour")
    ]
    return repair_names(events, topic.repaired).selectExpr(
        "*", *calendar_exprs, "current_timestamp() AS processed_time"
    )
