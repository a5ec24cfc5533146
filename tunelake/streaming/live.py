"""Registry of live jobs that consume from the broker alongside ingest, each with its own checkpoint."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tunelake.plans.staging.parsing import stage_events
from tunelake.sinks.tables import Warehouse
from tunelake.sources.messages import MessageSource
from tunelake.streaming.ingest import BadMessages
from tunelake.streaming.job import CHECKPOINT_INTERVAL
from tunelake.streaming.lateness import LateMessages, MinuteCounts
from tunelake.streaming.logins import FailedLoginAlerts, LoginToPlay
from tunelake.streaming.plays import (
    EnrichedPlays,
    DeduplicatedPlays,
    LivePlayCounts,
    TrendingSongs,
)
from tunelake.streaming.recommendations import LiveRecommendations
from tunelake.streaming.visitors import ActivityPeriods, UserProfiles

LIVE_JOBS = {
    job.name: job
    for job in (
        BadMessages,
        DeduplicatedPlays,
        MinuteCounts,
        LateMessages,
        LivePlayCounts,
        TrendingSongs,
        EnrichedPlays,
        UserProfiles,
        ActivityPeriods,
        LoginToPlay,
        FailedLoginAlerts,
        LiveRecommendations,
    )
}


def start_live_job(
    name: str,
    warehouse: Warehouse,
    source: MessageSource,
    interval: str | None = CHECKPOINT_INTERVAL,
) -> StreamingQuery:
    """Start the named job on the broker's message stream. Jobs that read events use the same parsing as ingest."""
    job = LIVE_JOBS[name](warehouse)
    messages = source.stream(warehouse.spark)
    streams = [stage_events(messages, topic) for topic in job.topics] or [messages]
    return job.start(*streams, interval=interval)
