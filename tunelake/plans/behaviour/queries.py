"""User behaviour reports, each computed from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.behaviour import audience, journeys, listening
from tunelake.sources.tables import read_events, read_table


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its user, start and end times, event counts, and entry and exit pages."""
    return journeys.session_summary(read_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel step, from a free play through the upgrade pages to a paid play."""
    return journeys.upgrade_funnel(read_table(spark, data_dir, "page_view_events"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, probability and mean duration of each page-to-page transition."""
    return journeys.page_transitions(read_table(spark, data_dir, "page_view_events"))


def page_upgrade_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each page leads to an upgrade in the same session."""
    return journeys.upgrade_probability(read_table(spark, data_dir, "page_view_events"))


def subscribers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free and paid users at the end of each day."""
    return audience.subscribers_daily(read_table(spark, data_dir, "listen_events"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new listeners."""
    return audience.weekly_retention(read_table(spark, data_dir, "listen_events"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts."""
    return audience.rolling_active_users(read_events(spark, data_dir))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with plays from multiple sessions and cities in the same hour."""
    return audience.shared_accounts(read_table(spark, data_dir, "listen_events"))


def concurrent_plays_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays in each hour."""
    return listening.concurrent_plays_peak(read_table(spark, data_dir, "listen_events"))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate for each song."""
    return listening.song_skip_rates(read_table(spark, data_dir, "listen_events"))
