"""Dashboard panels, each computed from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.dashboard import estimates, plays, sessions
from tunelake.plans.warehouse.adhoc import build_lazy_wide_streams
from tunelake.sinks.tables import Warehouse
from tunelake.sources.tables import read_events, read_table


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists per month and for all time."""
    return plays.top_artists(build_lazy_wide_streams(spark, data_dir))


def plays_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per hour."""
    return plays.plays_per_hour(build_lazy_wide_streams(spark, data_dir))


def peak_listening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hours by play count within each day of the week."""
    return plays.peak_listening_hours(build_lazy_wide_streams(spark, data_dir))


def plays_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per state for the map panel."""
    return plays.plays_by_state(build_lazy_wide_streams(spark, data_dir))


def tier_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the free and paid tiers by listener and play counts."""
    return plays.tier_split(build_lazy_wide_streams(spark, data_dir))


def plays_time_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays, listeners and track duration at each grain from hourly to all time."""
    return plays.plays_time_drilldown(build_lazy_wide_streams(spark, data_dir))


def top_songs_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's five most played songs, with lift relative to their overall play share."""
    return plays.top_songs_by_state(build_lazy_wide_streams(spark, data_dir))


def audience_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by gender, subscription level and weekend versus weekday."""
    return plays.audience_by_gender(build_lazy_wide_streams(spark, data_dir))


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the distances between each artist's home location and their listeners."""
    return plays.artist_reach(build_lazy_wide_streams(spark, data_dir))


def active_sessions_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sessions, new sessions and active users per hour."""
    return sessions.active_sessions_hourly(read_events(spark, data_dir))


def average_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session duration statistics per day."""
    return sessions.average_session_duration(read_events(spark, data_dir))


def auth_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the login success rate per hour and subscription level."""
    return sessions.auth_success_rate(read_table(spark, data_dir, "auth_events"))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count and approximate distinct listener count for each artist."""
    return estimates.artist_listeners(read_table(spark, data_dir, "listen_events"))


def approx_active_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of active users and roll them up into longer periods."""
    warehouse = Warehouse.scratch(spark)
    estimates.store_user_sketches(
        warehouse, read_table(spark, data_dir, "page_view_events")
    )
    return estimates.roll_up_users(warehouse.table(estimates.USER_SKETCHES).read())


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with at least 0.5% of all plays, using a fixed amount of memory."""
    return estimates.heavy_songs(read_table(spark, data_dir, "listen_events"))
