"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tunelake.functions.clock import instant
from tunelake.plans.staging.compaction import compact_log
from tunelake.schemas import Columns, Topic
from tunelake.sinks.tables import Table, TableSpec, Warehouse
from tunelake.sources.replay import Replay

CHECKPOINT_INTERVAL = "10 seconds"

# Number of a batch's most recent hours that get their own range filter. Older hours share a single range.
_MAX_RANGE_FILTER_HOURS = 8


class StreamJob(ABC):
    """A single streaming query that resumes from its own checkpoint on restart."""

    name: ClassVar[str]

    # Input event topics, in argument order. If empty, the job takes a single non-event stream.
    topics: ClassVar[tuple[Topic, ...]] = ()

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that connects the input streams to the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, *streams: DataFrame, interval: str | None = CHECKPOINT_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If None, process the available data and stop.

        The checkpoint path is used as the query name to distinguish the same job across warehouses.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = self.warehouse.checkpoint(self.name)
        return (
            self.writer(*streams)
            .trigger(**trigger)
            .start(queryName=checkpoint, checkpointLocation=checkpoint)
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(*streams, interval=None).awaitTermination()

    def replay(self, history: Replay) -> None:
        """Replay historical data, restarting from the checkpoint between steps."""
        for step in range(history.steps):
            self.catch_up(*history.streams(step))


class ForeachBatchJob(StreamJob):
    """A job that writes micro-batches with ``foreachBatch``. Spark retries the last batch after a failure."""

    output_mode: ClassVar[str] = "append"

    # Log tables written only by this job, and how often to compact them (hourly at the default trigger interval).
    logs: ClassVar[tuple[TableSpec, ...]] = ()
    batches_per_compaction = 360

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Filters and projections here are pushed down to the source."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.batches_per_compaction == 0:
            for spec in self.logs:
                compact_log(self.warehouse.table(spec), self.delivery(batch_id))
        self.store(batch_df, batch_id)

    def delivery(self, batch_id: int) -> str:
        """Return the current batch's delivery ID, which is stable across restarts and unique across checkpoints."""
        return f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def scan_log_ranges(
    log_table: Table, timestamps: DataFrame, length: int = 1
) -> DataFrame:
    """Scan an hourly partitioned log for the ranges of ``length`` microseconds starting at each ``ts``.

    A range must not cross an hour boundary. Only the matching partitions are listed, and the range
    filters are pushed down as literals, so even earlier files of the current hour are skipped.
    The result may include rows that fall between the requested ranges.
    """
    micros = F.unix_micros("ts")
    hours = (
        log_table.with_partition(timestamps)
        .groupBy("partition")
        .agg(F.min(micros), F.max(micros) + length)
        .collect()
    )
    ranges = sorted((start, end) for _, start, end in hours if start is not None)
    if older_ranges := ranges[:-_MAX_RANGE_FILTER_HOURS]:
        ranges[:-_MAX_RANGE_FILTER_HOURS] = [(older_ranges[0][0], older_ranges[-1][1])]
    predicate = F.isnull("ts")
    for start, end in ranges:
        predicate |= (F.col("ts") >= instant(start)) & (F.col("ts") < instant(end))
    return log_table.scan([hour.partition for hour in hours]).filter(predicate)


class BatchState:
    """A small amount of state persisted from one micro-batch to the next.

    Writes alternate between two tables, so a retried batch can still read the previous batch's state.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: Columns):
        self._turns = [
            warehouse.table(TableSpec("control", f"{name}_{parity}", schema))
            for parity in ("even", "odd")
        ]

    def before(self, batch_id: int) -> DataFrame:
        previous_state = self._turns[(batch_id - 1) % 2].read()
        return previous_state if batch_id else previous_state.limit(0)

    def leave(self, state_df: DataFrame, batch_id: int) -> None:
        self._turns[batch_id % 2].replace(state_df)
