"""Record ingestion throughput and consumer lag as metric samples."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from tunelake.plans.monitoring import series
from tunelake.plans.monitoring.series import METRIC_HISTORY
from tunelake.sinks.tables import Warehouse
from tunelake.sources.messages import MessageSource
from tunelake.streaming.ingest import MESSAGE_COUNTS, SINKS

INPUT_RATE = "ingest_input_rows_per_second"
PROCESSING_RATE = "ingest_processed_rows_per_second"
BATCH_SECONDS = "ingest_batch_seconds"


class HealthRecorder(StreamingQueryListener):
    """Records the ingest query's progress events as metric samples.

    Throughput, offsets, lag and running jobs use the metric names that the monitoring panels
    already chart, so the same panels work for both this job and scraped samples.
    """

    def __init__(self, warehouse: Warehouse, source: MessageSource, job: str):
        self._spark = warehouse.spark
        self._source = source
        self._job = job
        self._query_name = warehouse.checkpoint(job)
        self._table = warehouse.table(METRIC_HISTORY)
        self._totals: Counter[str] = Counter()
        self._run: UUID | None = None
        self._finished = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name:
            self._run = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId == self._run and MESSAGE_COUNTS in progress.observedMetrics:
            self._table.deliver(
                self._rates(progress).union(self._backlog(progress)),
                f"{self._run}-{progress.batchId}",
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId != self._run:
            return
        try:
            if self._totals:
                self._table.deliver(
                    self._rows([self._sample(series.RUNNING_JOBS, 0)]),
                    f"{self._run}-end",
                )
        finally:
            self._finished.set()

    def wait(self, timeout_seconds: float) -> None:
        """Block until the query's final event has been recorded. Return immediately if the query never started."""
        if self._run and not self._finished.wait(timeout_seconds):
            raise TimeoutError(
                f"the samples of {self._job} were still incomplete after {timeout_seconds:g} seconds"
            )

    def _rates(self, progress: StreamingQueryProgress) -> DataFrame:
        message_counts = progress.observedMetrics[MESSAGE_COUNTS].asDict()
        self._totals.update(message_counts)
        seconds = max(progress.batchDuration, 1) / 1000
        samples = [
            self._sample(series.RUNNING_JOBS, 1),
            self._sample(INPUT_RATE, progress.inputRowsPerSecond),
            self._sample(PROCESSING_RATE, progress.processedRowsPerSecond),
            self._sample(BATCH_SECONDS, seconds),
        ]
        for topic, count in message_counts.items():
            samples.append(
                self._sample(
                    series.RECORDS_PER_SECOND,
                    count / seconds,
                    operator_name=f"Source:_{topic}",
                )
            )
            samples.append(
                self._sample(
                    series.RECORDS_TOTAL,
                    self._totals[topic],
                    operator_name=f"Source:_{topic}",
                )
            )
        return self._rows(samples)

    def _backlog(self, progress: StreamingQueryProgress) -> DataFrame:
        labels = {"topic": F.col("topic"), "partition": F.col("partition_id")}
        samples = F.array(
            self._sample(series.END_OFFSET, F.col("log_end"), **labels),
            self._sample(
                series.COMMITTED_OFFSET,
                F.col("committed"),
                consumergroup=self._job,
                **labels,
            ),
            self._sample(
                series.CONSUMER_LAG,
                F.expr("log_end - committed"),
                consumergroup=self._job,
                **labels,
            ),
        )
        return self._source.positions(self._spark, progress).select(F.inline(samples))

    def _sample(
        self, metric: str, value: Column | float, **labels: Column | str
    ) -> Column:
        all_labels = {
            "job": self._job,
            "instance": self._spark.sparkContext.appName,
            **labels,
        }
        label_columns = {
            name: F.lit(all_labels[name]).cast("string") for name in sorted(all_labels)
        }
        pairs = (
            F.struct(F.lit(name).alias("name"), column.alias("value"))
            for name, column in label_columns.items()
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            F.array(*pairs).alias("labels"),
            F.current_timestamp().alias("ts"),
            F.lit(value).cast("double").alias("value"),
        )

    def _rows(self, samples: list[Column]) -> DataFrame:
        return self._spark.tvf.inline(F.array(*samples))


@contextmanager
def recording_health(
    warehouse: Warehouse,
    source: MessageSource,
    sink: str = "tables",
    patience_seconds: float = 600,
) -> Iterator[None]:
    """Record metrics for the ingest query that starts and terminates inside the ``with`` block.

    Listener events arrive asynchronously, so exiting waits up to ``patience_seconds`` for them.
    """
    recorder = HealthRecorder(warehouse, source, SINKS[sink].name)
    warehouse.spark.streams.addListener(recorder)
    try:
        yield
    finally:
        try:
            recorder.wait(patience_seconds)
        finally:
            warehouse.spark.streams.removeListener(recorder)
