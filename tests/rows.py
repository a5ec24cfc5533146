"""Builders for small, hand-written test datasets. Omitted columns are null."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import EPOCH, make_arrow_table
from tunelake.schemas import SOURCE_TABLES, to_ddl, json_key


def at(day: int, hour: int = 0, minute: int = 0, second: float = 0) -> datetime:
    """Return a timestamp in January 2025."""
    return datetime(2025, 1, day, hour, minute) + timedelta(seconds=second)


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named source table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, list(rows)), to_ddl(SOURCE_TABLES[table_name])
    )


def make_event(ts: datetime | None, **columns: object) -> dict:
    """Build a play or page view event, by default for user 1 and processed one second after its event time."""
    defaults = {
        "ts": ts,
        "processed_time": ts and ts + timedelta(seconds=1),
        **{part: ts and getattr(ts, part) for part in ("year", "month", "day", "hour")},
        "user_id": 1,
        "session_id": 1,
        "item_in_session": 0,
        "level": "free",
        "artist": "Oda",
        "song": "One",
        "page": "NextSong",
        "city": "Ash",
        "state": "AB",
        "lat": 41.25,
        "lon": -87.0,
    }
    return defaults | columns


def make_message(
    offset: int,
    payload: dict | str | None,
    topic: str = "listen_events",
    partition: int = 0,
) -> dict:
    """Build a broker message. Dict payloads are serialised as JSON, with timestamps in epoch milliseconds."""
    if isinstance(payload, dict):
        payload = json.dumps(
            payload, default=lambda ts: (ts - EPOCH) // timedelta(milliseconds=1)
        )
    return {
        "topic": topic,
        "partition_id": partition,
        "msg_offset": offset,
        "broker_ts": at(20),
        "payload": payload,
    }


def make_play_message(
    offset: int, ts: datetime, topic: str = "listen_events", **columns: object
) -> dict:
    """Build a broker message from :func:`make_event`, using the producer's JSON keys."""
    return make_message(
        offset,
        {json_key(name): value for name, value in make_event(ts, **columns).items()},
        topic,
    )


def write_stream_input_file(
    input_dir: Path, rows: Iterable[dict], table_name: str = "topic_messages"
) -> None:
    """Atomically add a Parquet file to a streaming source directory, with a later mtime than the existing files."""
    file_index = len(list(input_dir.iterdir()))
    temp_path = input_dir / f".{file_index}.parquet"
    pq.write_table(make_arrow_table(table_name, list(rows)), temp_path)
    os.utime(temp_path, (time.time() + file_index,) * 2)
    temp_path.rename(input_dir / f"{file_index}.parquet")


def sample(metric: str, ts: datetime, value: float | None, **labels: str) -> dict:
    label_pairs = [
        {"name": name, "value": label_value} for name, label_value in labels.items()
    ]
    return {"metric": metric, "labels": label_pairs, "ts": ts, "value": value}


def make_star_schema_sources(
    spark: SparkSession, plays: Iterable[dict]
) -> dict[str, DataFrame]:
    """Build DataFrames for the plays and for song and state lookups that match the :func:`make_event` defaults."""
    return {
        "listen_events": frame(spark, "listen_events", plays),
        "songs": frame(
            spark, "songs", [{"song_id": "S1", "artist_name": "Oda", "title": "One"}]
        ),
        "state_codes": frame(
            spark, "state_codes", [{"state_code": "AB", "state_name": "Abland"}]
        ),
    }
