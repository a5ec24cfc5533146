"""Data quality audits for staged events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.nulls import filled
from tunelake.schemas import PLAY_PAGE

_SESSION_EVENT_KEY = ("session_id", "item_in_session", "ts")


def reconcile_plays(listen_events: DataFrame, page_view_events: DataFrame) -> DataFrame:
    """Count, per day, the plays with a matching page view and those found in only one of the two topics."""
    listens = listen_events.select(*_SESSION_EVENT_KEY, F.lit(True).alias("heard"))
    play_views = page_view_events.filter(F.col("page") == PLAY_PAGE).select(
        *_SESSION_EVENT_KEY, F.lit(False).alias("heard")
    )
    plays = (
        listens.unionByName(play_views)
        .filter(filled(*_SESSION_EVENT_KEY))
        .groupBy(*_SESSION_EVENT_KEY)
        .agg(
            F.bool_or("heard").alias("in_listens"),
            F.bool_or(~F.col("heard")).alias("in_views"),
        )
    )
    return plays.groupBy(F.to_date("ts").alias("event_date")).agg(
        F.expr("count_if(in_listens AND in_views) AS matched"),
        F.expr("count_if(NOT in_views) AS listen_only"),
        F.expr("count_if(NOT in_listens) AS page_view_only"),
        F.expr("count_if(in_listens AND in_views) / count(*) AS match_rate"),
    )


def page_traffic_errors(page_view_events: DataFrame) -> DataFrame:
    """Count distinct requests, HTTP errors and affected sessions per day, page and method."""
    requests = (
        page_view_events.select(*_SESSION_EVENT_KEY, "page", "method", "status")
        .filter(filled("ts"))
        .distinct()
    )
    status = F.col("status")
    is_error = status.between(400, 599)
    return requests.groupBy(F.to_date("ts").alias("event_date"), "page", "method").agg(
        F.count("*").alias("requests"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        (F.count_if(is_error) / F.count("*")).alias("error_rate"),
        F.count_distinct(F.when(is_error, F.col("session_id"))).alias(
            "affected_sessions"
        ),
    )
