"""Queries for the monitoring panels, each computed from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.monitoring import broker, consumers, series, traffic, workers
from tunelake.sources.tables import read_events, read_table


def consumer_lag_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer lag over time per group and topic."""
    return consumers.lag_by_topic(read_table(spark, data_dir, "metric_samples"))


def consumer_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported and offset-derived lag over time per partition."""
    return consumers.lag_by_partition(read_table(spark, data_dir, "metric_samples"))


def consumption_rate_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages consumed per second over a trailing five-minute window."""
    return consumers.consumption_rate(read_table(spark, data_dir, "metric_samples"))


def rising_lag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of continuously increasing consumer lag."""
    return consumers.rising_lag_episodes(read_table(spark, data_dir, "metric_samples"))


def source_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source operator throughput: in total, by operator and by worker."""
    return workers.source_throughput(read_table(spark, data_dir, "metric_samples"))


def process_cpu_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU and memory usage per process over time."""
    return workers.process_cpu_memory(read_table(spark, data_dir, "metric_samples"))


def cluster_jobs_and_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running job count and total worker memory over time."""
    return workers.cluster_jobs_and_memory(
        read_table(spark, data_dir, "metric_samples")
    )


def worker_back_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network memory, buffer usage and the number of back-pressured tasks per worker over time."""
    return workers.back_pressure(read_table(spark, data_dir, "network_samples"))


def job_outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingest outages and their recovery times."""
    return workers.job_outages(read_table(spark, data_dir, "metric_samples"))


def scrape_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly scrape success rate per process."""
    return workers.scrape_availability(read_table(spark, data_dir, "metric_samples"))


def metric_minute_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every monitoring series resampled to one-minute intervals."""
    return series.minute_grid(read_table(spark, data_dir, "metric_samples"))


def event_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, mean rate and peak rate per event type and hour."""
    return traffic.hourly_volume(read_events(spark, data_dir))


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score of each hour's volume against the same hour on the previous seven days."""
    return traffic.volume_anomalies(read_events(spark, data_dir))


def ingest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily percentiles of event-to-staging latency."""
    return traffic.daily_latency(read_events(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate hourly percentiles of event-to-staging latency."""
    return traffic.estimated_hourly_latency(read_events(spark, data_dir))


def staging_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than 15 minutes in which no rows were staged for a topic."""
    return traffic.staging_stalls(read_events(spark, data_dir))


def partition_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly load and skew across each topic's partitions."""
    return broker.partition_load(read_table(spark, data_dir, "topic_messages"))


def broker_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event-to-broker latency."""
    return broker.arrival_delay(read_table(spark, data_dir, "topic_messages"))
