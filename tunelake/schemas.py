"""Schemas for the event topics, staging tables and other inputs."""

from __future__ import annotations

from dataclasses import dataclass

Columns = dict[str, str]


def columns(ddl: str) -> Columns:
    """Parse ``"name type, name type"`` into an ordered mapping from column name to Spark SQL type."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Columns) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def json_key(column: str) -> str:
    """Convert a column name to the camelCase JSON key that producers use."""
    head, *rest = column.split("_")
    return head + "".join(word.title() for word in rest)


# Events have no ID, so these columns form a composite key, compared with null-safe equality.
EVENT_KEY = ("user_id", "session_id", "item_in_session", "ts")

# Columns that identify a message's position in the broker log.
TOPIC_PARTITION = ("topic", "partition_id")
MESSAGE_KEY = (*TOPIC_PARTITION, "msg_offset")

# The page that is requested whenever a song starts.
PLAY_PAGE = "NextSong"

# Columns added at ingest: those derived from event time and processing time, and source message metadata.
DERIVED_COLUMNS = columns(
    "year int, month int, day int, hour int, processed_time timestamp"
)
PROVENANCE_COLUMNS = columns(
    "partition_id bigint, msg_offset bigint, broker_ts timestamp, ts_ms bigint"
)


@dataclass(frozen=True, eq=False)
class Topic:
    """An event topic. Its staging table has the same name."""

    name: str
    fields: Columns
    repaired: tuple[str, ...] = ()

    @property
    def staged(self) -> Columns:
        return self.fields | DERIVED_COLUMNS


# Payload schemas of the three topics, as sent by their producers.
_VISIT_COLUMNS = columns(
    """level string, item_in_session int, city string, zip int, state string, user_agent string,
    lon double, lat double, user_id bigint, last_name string, first_name string, gender string,
    registration bigint"""
)
_TRACK_COLUMNS = columns("artist string, song string, duration double")
LISTENS = Topic(
    "listen_events",
    _TRACK_COLUMNS
    | columns("ts timestamp, session_id bigint, auth string")
    | _VISIT_COLUMNS,
    repaired=("artist", "song"),
)
PAGE_VIEWS = Topic(
    "page_view_events",
    columns(
        "ts timestamp, session_id bigint, page string, auth string, method string, status int"
    )
    | _VISIT_COLUMNS
    | _TRACK_COLUMNS,
    repaired=("artist", "song"),
)
AUTHS = Topic(
    "auth_events",
    columns("ts timestamp, session_id bigint")
    | _VISIT_COLUMNS
    | columns("success boolean"),
)
TOPICS = (LISTENS, PAGE_VIEWS, AUTHS)
TOPIC_NAMES = [topic.name for topic in TOPICS]

MESSAGES = columns(
    "topic string, partition_id bigint, msg_offset bigint, broker_ts timestamp, payload string"
)
SONGS = columns(
    """song_id string, artist_name string, title string, duration double, key int, key_confidence double,
    loudness double, song_hotttnesss double, tempo double, year int, artist_latitude double,
    artist_longitude double, artist_location string"""
)
STATE_CODES = columns("state_code string, state_name string")
LOOKUP_FILES = columns("file_name string, lookup_name string, content string")
METRIC_SAMPLES = {
    "metric": "string",
    "labels": "array<struct<name:string,value:string>>",
    "ts": "timestamp",
    "value": "double",
}
INGEST_RECEIPTS = columns(
    "topic string, partition_id bigint, msg_offset bigint, processed_time timestamp"
)

SOURCE_TABLES = {
    "topic_messages": MESSAGES,
    **{topic.name: topic.staged for topic in TOPICS},
    "songs": SONGS,
    "state_codes": STATE_CODES,
    "lookup_files": LOOKUP_FILES,
    "metric_samples": METRIC_SAMPLES,
    "network_samples": METRIC_SAMPLES,
    "ingest_receipts": INGEST_RECEIPTS,
}
