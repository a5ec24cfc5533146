"""Consumer lag and consumption rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import SECOND, ceil_time, floor_to_hour, micros_between
from tunelake.operators.ordered import collapse_runs, with_next
from tunelake.plans.monitoring.series import (
    COMMITTED_OFFSET,
    CONSUMER_LAG,
    END_OFFSET,
    LOOKBACK,
    SCRAPE_INTERVAL,
    SERIES_KEY,
    label,
    deduplicate_samples,
    latest_per_scrape_interval,
    filter_valid_samples,
    metric_value,
)


def _partition_labels() -> list[Column]:
    return [
        label("consumergroup"),
        label("topic"),
        label("partition", "partition_label"),
    ]


def _committed_offset_samples(samples: DataFrame, metric: str) -> DataFrame:
    """Deduplicate a metric's samples, dropping the negative values that exporters send before a group's first commit."""
    return deduplicate_samples(
        filter_valid_samples(samples, metric).filter("value >= 0"), *SERIES_KEY
    )


def lag_by_topic(samples: DataFrame) -> DataFrame:
    """Sum the reported lag across partitions per scrape interval, consumer group and topic."""
    return (
        latest_per_scrape_interval(samples, CONSUMER_LAG)
        .groupBy("slot", label("consumergroup"), label("topic"))
        .agg(F.sum("value").alias("lag"), F.count("*").alias("series_count"))
    )


def lag_by_partition(samples: DataFrame) -> DataFrame:
    """Return each partition's reported lag and the lag derived from its log end offset and committed offset."""
    per_group = (
        latest_per_scrape_interval(samples, CONSUMER_LAG, COMMITTED_OFFSET, END_OFFSET)
        .groupBy("slot", *_partition_labels())
        .agg(
            F.max(metric_value(CONSUMER_LAG)).alias("lag"),
            F.max(metric_value(COMMITTED_OFFSET)).alias("committed_offset"),
            F.max(metric_value(END_OFFSET)).alias("end_offset"),
        )
    )
    # The log end offset has no consumer group label, so propagate it to every group that reads the partition.
    log_end_offset = F.max("end_offset").over(
        Window.partitionBy("slot", "topic", "partition_label")
    )
    return (
        per_group.withColumn("end_offset", log_end_offset)
        .filter("lag IS NOT NULL")
        .withColumn(
            "offset_lag",
            F.expr(
                "CASE WHEN committed_offset >= 0 THEN end_offset - committed_offset END"
            ),
        )
    )


def consumption_rate(samples: DataFrame, window: int = LOOKBACK) -> DataFrame:
    """Compute messages per second over a trailing window, per consumer group and topic, at every scrape interval.

    A decreasing offset is treated as a counter reset, so the new value is the increase. A series' rate is
    its increase divided by the time between its first and last sample in the window, without extrapolation.
    Both are sums over consecutive sample pairs, so each pair is exploded into the windows that contain it.
    """
    pairs = with_next(
        _committed_offset_samples(samples, COMMITTED_OFFSET),
        SERIES_KEY,
        ["ts"],
        floor_to_hour("ts"),
        ["ts", "value"],
    )
    deltas = pairs.select(
        "labels",
        F.expr(
            "CASE WHEN next.value < value THEN next.value ELSE next.value - value END"
        ).alias("rise"),
        micros_between("ts", "next.ts").alias("micros"),
        F.unix_micros(ceil_time("next.ts", SCRAPE_INTERVAL)).alias("first_window"),
        (F.unix_micros("ts") + window - 1).alias("last_window"),
    ).filter("first_window <= last_window")
    rates = (
        deltas.withColumn(
            "instant",
            F.explode(
                F.sequence("first_window", "last_window", F.lit(SCRAPE_INTERVAL))
            ),
        )
        .groupBy("labels", "instant")
        .agg((F.sum("rise") / (F.sum("micros") / SECOND)).alias("rate"))
    )
    return rates.groupBy(
        F.timestamp_micros("instant").alias("eval_time"),
        label("consumergroup"),
        label("topic"),
    ).agg(
        F.sum("rate").alias("messages_per_second"), F.count("*").alias("series_count")
    )


def rising_lag_episodes(samples: DataFrame, min_samples: int = 5) -> DataFrame:
    """Find runs of at least ``min_samples`` samples in which a partition's lag strictly increased."""
    runs = collapse_runs(
        _committed_offset_samples(samples, CONSUMER_LAG),
        SERIES_KEY,
        ["ts", "value"],
        floor_to_hour("ts"),
        lambda previous, current: current["value"] > previous["value"],
    )
    return runs.filter(F.col("length") >= min_samples).select(
        *_partition_labels(),
        F.col("first.ts").alias("started_at"),
        F.col("last.ts").alias("peaked_at"),
        F.col("first.value").alias("start_lag"),
        F.col("last.value").alias("peak_lag"),
        F.col("length").alias("samples"),
    )
