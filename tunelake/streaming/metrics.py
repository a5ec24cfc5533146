"""Streaming ingestion of monitoring samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.execution import run_concurrently
from tunelake.functions.clock import add_micros
from tunelake.plans.monitoring.series import (
    LOOKBACK,
    METRIC_HISTORY,
    SERIES_KEY,
    label_text,
    latest,
    filter_valid_samples,
)
from tunelake.schemas import columns
from tunelake.sinks.changes import AggregateSpec
from tunelake.streaming.job import ForeachBatchJob


class LatestMetrics(ForeachBatchJob):
    """Store the history of all finite samples and the latest sample per series by sample time."""

    name = "latest_metrics"
    LATEST = AggregateSpec(
        "monitoring",
        "latest_samples",
        columns("metric string, label_text string, ts timestamp, value double"),
        fold=lambda samples: latest(samples, "metric", "label_text"),
    )

    def transform(self, samples: DataFrame) -> DataFrame:
        return filter_valid_samples(samples)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        get_table = self.warehouse.table
        delivery_id = self.delivery(batch_id)
        latest_samples = latest(batch_df, *SERIES_KEY).select(
            "metric", label_text(), "ts", "value"
        )
        run_concurrently(
            self.spark,
            lambda: get_table(METRIC_HISTORY).deliver(batch_df, delivery_id),
            lambda: get_table(self.LATEST).merge(latest_samples, delivery_id),
        )

    def result(self) -> DataFrame:
        """Return the active series: those with a sample less than five minutes older than the latest overall."""
        latest_samples = self.warehouse.table(self.LATEST).read()
        return latest_samples.filter(
            F.col("ts")
            > latest_samples.agg(add_micros(F.max("ts"), -LOOKBACK)).scalar()
        )
