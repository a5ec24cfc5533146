"""Monitoring samples as time series. A series is one metric with one set of labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.clock import MINUTE, SECOND, ceil_time, floor_time, add_micros
from tunelake.functions.numbers import is_finite
from tunelake.schemas import METRIC_SAMPLES
from tunelake.sinks.tables import TableSpec, by_date

SERIES_KEY = ("metric", "labels")

METRIC_HISTORY = TableSpec(
    "monitoring",
    "metric_samples",
    METRIC_SAMPLES,
    by_date("ts", "sample_date"),
    delivered=True,
)

# Time between two scrapes, and how long a sample remains valid before it goes stale.
SCRAPE_INTERVAL = 15 * SECOND
LOOKBACK = 5 * MINUTE

# Metric names, as published by the Kafka and Flink exporters.
CONSUMER_LAG = "kafka_consumergroup_lag"
COMMITTED_OFFSET = "kafka_consumergroup_current_offset"
END_OFFSET = "kafka_topic_partition_current_offset"
RUNNING_JOBS = "flink_jobmanager_numRunningJobs"
RECORDS_PER_SECOND = "flink_taskmanager_job_task_operator_numRecordsOutPerSecond"
RECORDS_TOTAL = "flink_taskmanager_job_task_operator_numRecordsOut"
CPU_LOAD = "flink_{role}_Status_JVM_CPU_Load"
HEAP_USED = "flink_{role}_Status_JVM_Memory_Heap_Used"
MANAGED_USED = "flink_{role}_Status_Flink_Memory_Managed_Used"
DIRECT_USED = "flink_taskmanager_Status_JVM_Memory_Direct_MemoryUsed"
IN_POOL_USAGE = "flink_taskmanager_job_task_buffers_inPoolUsage"
OUT_POOL_USAGE = "flink_taskmanager_job_task_buffers_outPoolUsage"
SCRAPE_UP = "up"
MANAGER, WORKER = "jobmanager", "taskmanager"


def label(name: str, alias: str | None = None) -> Column:
    """Return the value of the label ``name``, or null if the series has no such label."""
    index = F.array_position("labels.name", name).cast("int") - 1
    return F.get("labels.value", index).alias(alias or name)


def label_text() -> Column:
    """Format a series' labels as ``name=value,name=value``."""
    return F.expr(
        "array_join(transform(labels, pair -> concat(pair.name, '=', pair.value)), ',') AS label_text"
    )


def metric_value(*metrics: str) -> Column:
    """Return ``value`` for rows of the given metrics and null otherwise. Used to pivot metrics into columns."""
    return F.when(F.col("metric").isin(*metrics), F.col("value"))


def filter_valid_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return the finite samples of ``metrics`` (default: all), dropping incomplete labels and sorting the rest by name."""
    selected = samples.filter(F.col("metric").isin(*metrics)) if metrics else samples
    labels = F.expr(
        "sort_array(filter(labels, pair -> pair.name IS NOT NULL AND pair.value IS NOT NULL))"
    )
    return selected.filter(is_finite("value")).withColumn("labels", labels)


def deduplicate_samples(samples: DataFrame, *keys: Column | str) -> DataFrame:
    """Deduplicate samples by key and timestamp, keeping the maximum value."""
    return samples.groupBy(*keys, "ts").agg(F.max("value").alias("value"))


def latest(samples: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``ts`` and ``value`` of the latest sample per key, breaking ties by maximum value.

    Spark uses a sort-based aggregation here, which is fastest with a time key first and the labels last.
    """
    latest_samples = samples.groupBy(*keys).agg(
        F.max(F.struct("ts", "value")).alias("newest")
    )
    return latest_samples.select("*", "newest.*").drop("newest")


def latest_per_scrape_interval(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return each series' latest sample per scrape interval (``slot``). Empty intervals are not forward-filled."""
    return latest(
        filter_valid_samples(samples, *metrics),
        floor_time("ts", SCRAPE_INTERVAL).alias("slot"),
        *SERIES_KEY,
    )


def minute_grid(samples: DataFrame) -> DataFrame:
    """Resample every series to whole minutes, using the latest sample within a five-minute lookback.

    Each minute's last sample is exploded to the next five grid points, which avoids grouping a whole series.
    """
    last_in_minute = latest(
        filter_valid_samples(samples),
        ceil_time("ts", MINUTE).alias("minute"),
        *SERIES_KEY,
    )
    grid_points = F.array(
        *(add_micros("minute", offset) for offset in range(0, LOOKBACK, MINUTE))
    )
    labelled = last_in_minute.select("metric", label_text(), "minute", "ts", "value")
    candidates = labelled.withColumn("eval_time", F.explode(grid_points))
    resampled = latest(candidates, "eval_time", "metric", "label_text")
    return resampled.selectExpr(
        "metric", "label_text", "eval_time", "ts AS sample_ts", "value"
    )
