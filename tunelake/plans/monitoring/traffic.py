"""Event volume and latency. Throughout this module, ``events`` holds all staged rows with their ``topic``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    floor_to_hour,
    micros_between,
    seconds_between,
)
from tunelake.functions.nulls import filled
from tunelake.operators.combine import join_aggregate
from tunelake.operators.ordered import with_preceding_aggregate
from tunelake.operators.timeline import fill_gaps
from tunelake.schemas import EVENT_KEY

PERCENTILES = (50, 95, 99)
LATENCY_TARGET_MS = 5000
BASELINE_DAYS = 7


def hourly_volume(events: DataFrame) -> DataFrame:
    """Compute row count and mean and peak per-second rates by topic and hour. Duplicates count, since they add load."""
    per_second = (
        events.filter(filled("ts"))
        .groupBy("topic", floor_time("ts", SECOND).alias("second"))
        .count()
    )
    return per_second.groupBy("topic", floor_to_hour("second").alias("event_hour")).agg(
        F.sum("count").alias("events"),
        (F.sum("count") / (HOUR // SECOND)).alias("per_second"),
        F.max("count").alias("peak_per_second"),
    )


def volume_anomalies(events: DataFrame) -> DataFrame:
    """Compute the z-score of each hour's distinct event count against the same hour on the previous seven days.

    The standard deviation is clamped to at least 1, so that a single event can't trigger an alert in a quiet hour.
    """
    deduplicated = events.select("topic", *EVENT_KEY).filter(filled("ts")).distinct()
    counts = deduplicated.groupBy("topic", floor_to_hour("ts").alias("event_hour")).agg(
        F.count("*").alias("events")
    )
    baseline_window = (
        Window.partitionBy("topic", F.hour("event_hour"))
        .orderBy("event_hour")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    with_baseline = fill_gaps(counts, ["topic"], "event_hour", HOUR).withColumns(
        {
            "days": F.count("*").over(baseline_window),
            "expected": F.avg("events").over(baseline_window),
            "deviation": F.stddev_samp("events").over(baseline_window),
        }
    )
    return with_baseline.filter(F.col("days") == BASELINE_DAYS).selectExpr(
        "topic",
        "event_hour",
        "events",
        "expected",
        "(events - expected) / greatest(deviation, 1) AS score",
    )


def _latencies(events: DataFrame) -> DataFrame:
    timestamped = events.filter(filled("ts", "processed_time"))
    return timestamped.selectExpr(
        "topic",
        "processed_time",
        "unix_millis(processed_time) - unix_millis(ts) AS latency",
    )


def daily_latency(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-staging latency in milliseconds, per topic and processing date.

    Rows are aggregated into a latency histogram, and the percentiles are derived from its cumulative counts.
    """
    group_keys = ["topic", "processed_date"]
    by_latency = (
        _latencies(events)
        .withColumn("processed_date", F.to_date("processed_time"))
        .groupBy(*group_keys, "latency")
    )
    histogram = by_latency.agg(F.count("*").alias("rows"))
    daily_totals = histogram.groupBy(*group_keys).agg(F.sum("rows").alias("events"))
    cumulative_counts = with_preceding_aggregate(
        histogram, group_keys, ["latency"], F.shiftright("latency", 10), F.sum, "rows"
    )
    cumulative_percent = F.expr("(coalesce(preceding, 0) + rows) * 100 div events")
    return (
        join_aggregate(cumulative_counts, daily_totals, group_keys)
        .groupBy(*group_keys, "events")
        .agg(
            *(
                F.min(F.when(cumulative_percent >= p, F.col("latency"))).alias(
                    f"p{p}_ms"
                )
                for p in PERCENTILES
            ),
            F.max("latency").alias("max_ms"),
            F.sum(
                F.when(F.col("latency") > LATENCY_TARGET_MS, F.col("rows")).otherwise(0)
            ).alias("over_five_seconds"),
        )
    )


def estimated_hourly_latency(events: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Approximate latency percentiles per topic and processing hour, with a relative rank error of ``1 / accuracy``."""
    estimates = F.percentile_approx("latency", [p / 100 for p in PERCENTILES], accuracy)
    hourly = (
        _latencies(events)
        .groupBy("topic", floor_to_hour("processed_time").alias("processed_hour"))
        .agg(F.count("*").alias("events"), estimates.alias("estimates"))
    )
    percentile_columns = {
        f"p{p}_ms": F.col("estimates")[index] for index, p in enumerate(PERCENTILES)
    }
    return hourly.withColumns(percentile_columns).drop("estimates")


def staging_stalls(events: DataFrame, longest_pause: int = 15 * MINUTE) -> DataFrame:
    """Find gaps of more than ``longest_pause`` microseconds after a staged row, per topic.

    An ongoing gap has a null ``resumed_at`` and is measured up to the latest row of any topic. No such gap fits
    inside a time bucket of width ``longest_pause``, so only each bucket's first and last row are needed.
    """
    buckets = events.groupBy("topic", floor_time("processed_time", longest_pause)).agg(
        F.min("processed_time").alias("first_staged"),
        F.max("processed_time").alias("stalled_at"),
    )
    resumed_at = F.lead("first_staged").over(
        Window.partitionBy("topic").orderBy("first_staged")
    )
    return (
        buckets.select("topic", "stalled_at", resumed_at.alias("resumed_at"))
        .withColumn(
            "until",
            F.coalesce("resumed_at", F.max("stalled_at").over(Window.partitionBy())),
        )
        .filter(micros_between("stalled_at", "until") > longest_pause)
        .select(
            "topic",
            "stalled_at",
            "resumed_at",
            seconds_between("stalled_at", "until").alias("seconds"),
        )
    )
