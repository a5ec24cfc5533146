"""Approximate panels that use fixed-size sketches at the cost of a small, bounded error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.nulls import filled
from tunelake.functions.text import clean_name
from tunelake.schemas import columns
from tunelake.sinks.changes import KeyedSpec
from tunelake.sinks.tables import Warehouse, by_month

# HyperLogLog sketches with 2**13 registers: a standard error near 1%, at most about 4 KB each.
HLL_LG_CONFIG_K = 13

USER_SKETCHES = KeyedSpec(
    "analytics",
    "daily_user_sketches",
    columns("event_date date, level string, page_views bigint, sketch binary"),
    by_month("event_date"),
    key=("event_date",),
)


def _user_sketch() -> Column:
    return F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K)


def artist_listeners(listen_events: DataFrame) -> DataFrame:
    """Return the exact play count and approximate distinct listener count for each artist."""
    return (
        listen_events.filter(filled("artist", "user_id"))
        .groupBy(clean_name("artist").alias("artist_name"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_estimate(_user_sketch()).alias("listeners"),
        )
    )


def store_user_sketches(warehouse: Warehouse, page_view_events: DataFrame) -> None:
    """Upsert one active-user sketch per day and level. Pass complete days, as their existing sketches are replaced."""
    sketches = (
        page_view_events.filter(filled("user_id", "ts", "level"))
        .groupBy(F.to_date("ts").alias("event_date"), "level")
        .agg(F.count("*").alias("page_views"), _user_sketch().alias("sketch"))
    )
    warehouse.table(USER_SKETCHES).upsert(sketches)


def roll_up_users(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate active users per level by day, week, month and all time."""
    periods = F.expr(
        """stack(4, 'day', event_date, 'week', trunc(event_date, 'week'), 'month', trunc(event_date, 'month'),
        'all', NULL) AS (grain, period_start)"""
    )
    return (
        sketches.select("*", periods)
        .groupBy("level", "grain", "period_start")
        .agg(
            F.sum("page_views").alias("page_views"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"),
        )
    )


def heavy_songs(listen_events: DataFrame, one_in: int = 200) -> DataFrame:
    """Find heavy hitters: songs that account for at least ``1 / one_in`` of all plays.

    The first pass finds candidates using a fixed number of counters per task, with no false negatives
    regardless of input order. The second pass counts the candidates exactly and groups all other songs together.
    """
    plays = (
        listen_events.filter(filled("artist", "song"))
        .select(clean_name("artist").alias("artist"), clean_name("song").alias("song"))
        .withColumn("fingerprint", F.xxhash64("artist", "song"))
    )
    candidates = plays.freqItems(["fingerprint"], support=0.8 / one_in).first()[0]
    is_candidate = F.expr(
        f"fingerprint IN ({', '.join(map(str, candidates)) or 'NULL'})"
    )
    counts = plays.groupBy(
        *(F.when(is_candidate, F.col(name)).alias(name) for name in ("artist", "song"))
    ).agg(F.count("*").alias("estimated_plays"))
    with_total = counts.selectExpr("*", "sum(estimated_plays) OVER () AS total_plays")
    return with_total.filter(
        F.col("artist").isNotNull()
        & (F.col("estimated_plays") * one_in >= F.col("total_plays"))
    )
