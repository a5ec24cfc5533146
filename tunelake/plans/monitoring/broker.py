"""Broker partition load and event-to-broker latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import floor_to_hour
from tunelake.plans.staging.parsing import parse_events
from tunelake.schemas import TOPIC_NAMES, TOPIC_PARTITION

DELAY_TARGET_MS = 100


def partition_load(messages: DataFrame) -> DataFrame:
    """Count messages and payload bytes per partition and arrival hour.

    ``imbalance`` measures skew: the partition's message count divided by the mean over all of the topic's
    partitions seen in the log. Idle partitions are zero-filled for hours in which the topic had messages.
    Each partition is read by one task, so the busiest partition limits ingest throughput.
    """
    hourly_load = messages.groupBy(
        *TOPIC_PARTITION, floor_to_hour("broker_ts").alias("arrival_hour")
    ).agg(
        F.count("*").alias("messages"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("payload_bytes"),
    )
    partition_hours = (
        hourly_load.select(*TOPIC_PARTITION)
        .distinct()
        .join(hourly_load.select("topic", "arrival_hour").distinct(), "topic")
    )
    zero_filled = partition_hours.join(
        hourly_load, partition_hours.columns, "left"
    ).fillna(0, ["messages", "payload_bytes"])
    mean_messages = F.avg("messages").over(Window.partitionBy("topic", "arrival_hour"))
    return zero_filled.withColumn("imbalance", F.col("messages") / mean_messages)


def arrival_delay(messages: DataFrame) -> DataFrame:
    """Summarise event-to-broker delay in milliseconds per topic and arrival hour. This latency is upstream of ingest.

    ``over_target`` counts delays above 100 ms, and ``ahead_of_clock`` counts negative delays caused by
    client clock skew.
    """
    events = parse_events(messages.filter(F.col("topic").isin(TOPIC_NAMES)), {}).filter(
        "ts IS NOT NULL"
    )
    delay_ms = F.unix_millis("broker_ts") - F.col("ts_ms")
    return events.groupBy(
        "topic", floor_to_hour("broker_ts").alias("arrival_hour")
    ).agg(
        F.count("*").alias("messages"),
        F.avg(delay_ms).alias("mean_ms"),
        F.max(delay_ms).alias("max_ms"),
        F.count_if(delay_ms > DELAY_TARGET_MS).alias("over_target"),
        F.count_if(delay_ms < 0).alias("ahead_of_clock"),
    )
