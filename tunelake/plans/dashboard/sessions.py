"""Session and login panels. ``events`` is the union of all three staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import floor_to_hour, seconds_between
from tunelake.functions.nulls import filled
from tunelake.schemas import EVENT_KEY


def active_sessions_hourly(events: DataFrame) -> DataFrame:
    """Count the sessions and users with an event in each hour, and the sessions that started in that hour."""
    hourly = events.filter(filled("ts")).select(
        floor_to_hour("ts").alias("event_hour"), "session_id", "user_id"
    )
    active_ids = hourly.unpivot("event_hour", None, "kind", "id").distinct()
    with_first_hour = active_ids.withColumn(
        "first_hour", F.min("event_hour").over(Window.partitionBy("kind", "id"))
    )
    is_session = F.expr("kind = 'session_id' AND id IS NOT NULL")
    return with_first_hour.groupBy("event_hour").agg(
        F.count_if(is_session).alias("active_sessions"),
        F.count_if(F.expr("kind = 'user_id' AND id IS NOT NULL")).alias("active_users"),
        F.count_if(is_session & (F.col("event_hour") == F.col("first_hour"))).alias(
            "started_sessions"
        ),
    )


def average_session_duration(events: DataFrame) -> DataFrame:
    """Compute the session count and the mean and maximum session duration per start date."""
    sessions = (
        events.filter(filled("session_id", "ts"))
        .groupBy("session_id")
        .agg(
            F.to_date(F.min("ts")).alias("start_date"),
            seconds_between(F.min("ts"), F.max("ts")).alias("seconds"),
        )
    )
    return sessions.groupBy("start_date").agg(
        F.count("*").alias("sessions"),
        F.avg("seconds").alias("average_seconds"),
        F.max("seconds").alias("longest_seconds"),
    )


def auth_success_rate(auth_events: DataFrame) -> DataFrame:
    """Compute the success rate of deduplicated login attempts per hour and subscription level."""
    attempts = (
        auth_events.select(*EVENT_KEY, "level", "success")
        .filter(filled("ts", "success"))
        .distinct()
    )
    return (
        attempts.groupBy(floor_to_hour("ts").alias("event_hour"), "level")
        .agg(F.count("*").alias("attempts"), F.count_if("success").alias("successes"))
        .withColumn("success_rate", F.col("successes") / F.col("attempts"))
    )
