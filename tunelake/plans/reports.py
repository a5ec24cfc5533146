"""Registry of warehouse reports and their input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tunelake.plans.behaviour import audience, journeys, listening
from tunelake.plans.dashboard import estimates, plays, sessions
from tunelake.plans.discovery import artists
from tunelake.plans.learning import segments
from tunelake.plans.monitoring import consumers, series, traffic, workers
from tunelake.plans.quality import catalogue, events, star
from tunelake.plans.warehouse.models import WIDE_STREAMS

REPORTS = {
    "top_artists": (plays.top_artists, "wide_streams"),
    "plays_per_hour": (plays.plays_per_hour, "wide_streams"),
    "peak_listening_hours": (plays.peak_listening_hours, "wide_streams"),
    "plays_by_state": (plays.plays_by_state, "wide_streams"),
    "tier_split": (plays.tier_split, "wide_streams"),
    "plays_time_drilldown": (plays.plays_time_drilldown, "wide_streams"),
    "top_songs_by_state": (plays.top_songs_by_state, "wide_streams"),
    "audience_by_gender": (plays.audience_by_gender, "wide_streams"),
    "artist_reach": (plays.artist_reach, "wide_streams"),
    "active_sessions_hourly": (sessions.active_sessions_hourly, "events"),
    "average_session_duration": (sessions.average_session_duration, "events"),
    "auth_success_rate": (sessions.auth_success_rate, "auth_events"),
    "approx_artist_listeners": (estimates.artist_listeners, "listen_events"),
    "approx_heavy_songs": (estimates.heavy_songs, "listen_events"),
    "session_summary": (journeys.session_summary, "events"),
    "upgrade_funnel": (journeys.upgrade_funnel, "page_view_events"),
    "page_transitions": (journeys.page_transitions, "page_view_events"),
    "page_upgrade_probability": (journeys.upgrade_probability, "page_view_events"),
    "subscribers_daily": (audience.subscribers_daily, "listen_events"),
    "weekly_retention": (audience.weekly_retention, "listen_events"),
    "rolling_active_users": (audience.rolling_active_users, "events"),
    "shared_accounts": (audience.shared_accounts, "listen_events"),
    "concurrent_plays_peak": (listening.concurrent_plays_peak, "listen_events"),
    "song_skip_rates": (listening.song_skip_rates, "listen_events"),
    "listen_page_view_reconciliation": (
        events.reconcile_plays,
        "listen_events",
        "page_view_events",
    ),
    "page_traffic_errors": (events.page_traffic_errors, "page_view_events"),
    "fact_unmatched_keys": (star.unmatched_keys, "fact_streams"),
    "star_key_integrity": (star.key_integrity, *WIDE_STREAMS.inputs),
    "dim_users_validity_audit": (
        star.user_history_findings,
        "dim_users",
        "listen_events",
    ),
    "unmatched_song_suggestions": (
        catalogue.song_suggestions,
        "listen_events",
        "dim_songs",
    ),
    "catalogue_duplicate_clusters": (catalogue.duplicate_clusters, "songs"),
    "consumer_lag_by_topic": (consumers.lag_by_topic, "metric_samples"),
    "consumer_lag_by_partition": (consumers.lag_by_partition, "metric_samples"),
    "consumption_rate_5m": (consumers.consumption_rate, "metric_samples"),
    "rising_lag_episodes": (consumers.rising_lag_episodes, "metric_samples"),
    "source_throughput": (workers.source_throughput, "metric_samples"),
    "process_cpu_memory": (workers.process_cpu_memory, "metric_samples"),
    "cluster_jobs_and_memory": (workers.cluster_jobs_and_memory, "metric_samples"),
    "worker_back_pressure": (workers.back_pressure, "metric_samples"),
    "job_outage_recovery": (workers.job_outages, "metric_samples"),
    "scrape_availability": (workers.scrape_availability, "metric_samples"),
    "metric_minute_resample": (series.minute_grid, "metric_samples"),
    "event_volume_hourly": (traffic.hourly_volume, "events"),
    "event_volume_anomalies": (traffic.volume_anomalies, "events"),
    "ingest_latency_percentiles": (traffic.daily_latency, "events"),
    "approx_latency_percentiles": (traffic.estimated_hourly_latency, "events"),
    "staging_stalls": (traffic.staging_stalls, "events"),
    "similar_artists": (artists.similar_artists, "listen_events"),
    "artist_flow_rank": (artists.flow_rank, "listen_events"),
    "listener_segments": (segments.listener_segments, "listen_events", "dim_songs"),
}


def run_report(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    report_fn, *input_names = REPORTS[name]
    return report_fn(*(tables[table_name] for table_name in input_names))
