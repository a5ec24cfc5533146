"""Run each streaming job to completion over a directory of source tables, using a scratch warehouse.

Ingest jobs stream directly from their source table. The other jobs replay it in arrival order with
only the required columns, restarting from their checkpoint between steps.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.execution import materialize
from tunelake.functions.clock import floor_to_hour
from tunelake.operators.combine import union_by_name
from tunelake.plans.monitoring.series import METRIC_HISTORY
from tunelake.plans.staging.landing import RAW_MESSAGES, read_landed_messages, restage
from tunelake.plans.staging.parsing import stage_events
from tunelake.plans.staging.tables import add_field, read_ingested
from tunelake.plans.warehouse.adhoc import load_sources_and_dimensions
from tunelake.plans.warehouse.models import DIM_ARTISTS, DIM_SONGS, DIM_USERS
from tunelake.schemas import (
    AUTHS,
    DERIVED_COLUMNS,
    EVENT_KEY,
    LISTENS,
    MESSAGE_KEY,
    PAGE_VIEWS,
    TOPICS,
    TOPIC_NAMES,
    Topic,
)
from tunelake.sinks.tables import Warehouse
from tunelake.sources.replay import Replay, split_time_ranges
from tunelake.sources.tables import (
    BACKLOG_OPTIONS,
    read_table,
    read_tables,
    stream_table,
    table_glob,
)
from tunelake.streaming import drill
from tunelake.streaming.end_to_end import messages_to_panels
from tunelake.streaming.health import recording_health
from tunelake.streaming.job import StreamJob
from tunelake.streaming.lateness import LateMessages, MinuteCounts
from tunelake.streaming.logins import FailedLoginAlerts, LoginToPlay
from tunelake.streaming.metrics import LatestMetrics
from tunelake.streaming.offsets import ConsumerGroup
from tunelake.streaming.plays import (
    EnrichedPlays,
    DeduplicatedPlays,
    LivePlayCounts,
    TrendingSongs,
)
from tunelake.streaming.recommendations import LiveRecommendations, prepare_serving
from tunelake.streaming.visitors import ActivityPeriods, UserProfiles

_INGESTED_COLUMNS = (
    *MESSAGE_KEY,
    *PAGE_VIEWS.fields,
    "success",
    "ts_ms",
    *DERIVED_COLUMNS,
)


def _read_staged(
    spark: SparkSession, data_dir: str, topic: Topic, *column_names: str
) -> DataFrame:
    return read_table(spark, data_dir, topic.name).select(
        *column_names, "processed_time"
    )


def _run_replay(job_class: type[StreamJob], *tables: DataFrame) -> DataFrame:
    job = job_class(Warehouse.scratch(tables[0].sparkSession))
    job.replay(Replay.by_time(*tables))
    return job.result()


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest through a stop and a crash, then reconcile to show that every message was staged exactly once."""
    warehouse = Warehouse.scratch(spark)
    messages = read_table(spark, data_dir, "topic_messages")
    drill.run_recovery_drill(warehouse, messages)
    return drill.reconcile(warehouse, messages)


def stream_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monitoring samples and return the latest value of each active series."""
    job = LatestMetrics(Warehouse.scratch(spark))
    job.catch_up(stream_table(spark, data_dir, "metric_samples"))
    return job.result()


def stream_enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming play messages with keys from prebuilt dimensions."""
    job = EnrichedPlays(
        Warehouse.scratch(spark),
        load_sources_and_dimensions(
            spark, data_dir, [DIM_USERS, DIM_ARTISTS, DIM_SONGS]
        ),
    )
    job.catch_up(stage_events(stream_table(spark, data_dir, "topic_messages"), LISTENS))
    return job.result()


def stream_live_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the staged plays, then update each listener's top ten recommendations as play messages arrive."""
    warehouse = Warehouse.scratch(spark)
    tables = load_sources_and_dimensions(spark, data_dir, [DIM_SONGS])
    prepare_serving(warehouse, tables["listen_events"], tables["dim_songs"])
    job = LiveRecommendations(warehouse)
    job.catch_up(stage_events(stream_table(spark, data_dir, "topic_messages"), LISTENS))
    return job.result()


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late event counts per topic and minute."""
    tables = [
        read_table(spark, data_dir, topic.name).withColumn("topic", F.lit(topic.name))
        for topic in TOPICS
    ]
    job = MinuteCounts(Warehouse.scratch(spark))
    job.replay(Replay.by_time(*(table.select(*job.INPUT) for table in tables)))
    job.finish()
    return job.result()


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that arrive at or behind their partition's watermark."""
    job = LateMessages(Warehouse.scratch(spark))
    job.replay(Replay.by_offset(read_table(spark, data_dir, "topic_messages")))
    return job.result()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays into the bronze table and return the first arrival of each."""
    bronze_plays = _run_replay(
        DeduplicatedPlays, read_table(spark, data_dir, LISTENS.name)
    )
    return bronze_plays.select(*EVENT_KEY, "level", "artist", "song", "processed_time")


def stream_live_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of play counts per artist and hour."""
    return _run_replay(
        LivePlayCounts, _read_staged(spark, data_dir, LISTENS, "ts", "artist", "level")
    )


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five trending songs at 15-minute intervals."""
    return _run_replay(
        TrendingSongs,
        _read_staged(spark, data_dir, LISTENS, "session_id", "ts", "artist", "song"),
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize page views and return each user's activity periods."""
    return _run_replay(
        ActivityPeriods, _read_staged(spark, data_dir, PAGE_VIEWS, *EVENT_KEY, "page")
    )


def stream_current_user_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current subscription level and location."""
    return _run_replay(
        UserProfiles,
        _read_staged(
            spark, data_dir, PAGE_VIEWS, "user_id", "ts", "level", "state", "city"
        ),
    )


def stream_login_to_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from each successful login to the first play that follows it."""
    logins = _read_staged(spark, data_dir, AUTHS, "session_id", "ts", "success")
    return _run_replay(
        LoginToPlay,
        logins,
        _read_staged(spark, data_dir, LISTENS, "session_id", "item_in_session", "ts"),
    )


def stream_failed_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sessions with at least three failed logins within five minutes."""
    logins = _read_staged(
        spark, data_dir, AUTHS, "session_id", "item_in_session", "ts", "success"
    )
    return _run_replay(FailedLoginAlerts, logins)
