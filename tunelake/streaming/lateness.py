"""Watermarked event-time windows and late data handling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake import files
from tunelake.execution import cached, run_concurrently
from tunelake.functions.clock import MINUTE, SECOND, floor_time, add_micros
from tunelake.operators.combine import create_single_row_df, union_by_name
from tunelake.operators.ordered import with_preceding_aggregate
from tunelake.plans.staging.parsing import parse_events
from tunelake.schemas import MESSAGE_KEY, TOPICS, TOPIC_NAMES, TOPIC_PARTITION, columns
from tunelake.sinks.tables import TableSpec, Warehouse, by_date, by_month
from tunelake.sources.messages import offset_block
from tunelake.streaming.job import ForeachBatchJob, BatchState

# Watermark delay: the allowed lateness relative to the maximum event time seen.
WATERMARK_SECONDS = 5


class MinuteCounts(ForeachBatchJob):
    """Count events per topic and minute, emitting each window once after the watermark passes it.

    Spark silently drops rows for closed windows, so the query also passes all input rows through.
    The job tracks the watermark to write exactly the dropped rows to a side table.
    """

    name = "minute_counts"
    topics = TOPICS
    INPUT = columns(
        "topic string, session_id bigint, item_in_session int, ts timestamp, processed_time timestamp"
    )
    COUNTS = TableSpec(
        "live",
        "minute_counts",
        columns("topic string, window_start timestamp, on_time bigint"),
        by_month("window_start"),
        delivered=True,
    )
    LATE_ROWS = TableSpec(
        "live",
        "late_rows",
        INPUT,
        by_date("processed_time", "arrival_date"),
        delivered=True,
    )
    logs = (COUNTS, LATE_ROWS)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._watermarks = BatchState(
            warehouse,
            "minute_watermarks",
            columns("closing_ms bigint, closed_ms bigint"),
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        events = union_by_name(streams).select(*self.INPUT).filter("ts IS NOT NULL")
        window_counts = (
            events.withWatermark("ts", f"{WATERMARK_SECONDS} seconds")
            .groupBy("topic", F.window("ts", "1 minute"))
            .count()
            .selectExpr("topic", "window.start AS window_start", "count AS on_time")
        )
        return union_by_name([window_counts, events])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A batch closes windows up to its own watermark and drops late rows using the previous batch's watermark.
        closing_ms, closed_ms = self._watermarks.before(batch_id).first() or (0, 0)
        is_late = (
            F.unix_millis(add_micros(floor_time("ts", MINUTE), MINUTE)) <= closed_ms
        )
        next_watermark = F.greatest(
            F.lit(closing_ms), F.unix_millis(F.max("ts")) - WATERMARK_SECONDS * 1000
        )
        with cached(batch_df):
            watermark, num_windows, num_late_rows = batch_df.agg(
                next_watermark, F.count("on_time"), F.count_if(is_late)
            ).first()
            watermarks = create_single_row_df(
                self.spark, closing_ms=watermark, closed_ms=closing_ms
            )
            writes = [partial(self._watermarks.leave, watermarks, batch_id)]
            if num_windows:
                writes.append(
                    partial(
                        self._publish,
                        batch_df.filter("on_time IS NOT NULL"),
                        self.delivery(batch_id),
                    )
                )
            if num_late_rows:
                side_table = self.warehouse.table(self.LATE_ROWS)
                writes.append(
                    partial(
                        side_table.deliver,
                        batch_df.filter(is_late),
                        self.delivery(batch_id),
                    )
                )
            run_concurrently(self.spark, *writes)

    def _publish(self, window_counts: DataFrame, delivery_id: str) -> None:
        self.warehouse.table(self.COUNTS).deliver(
            window_counts.hint("rebalance"), delivery_id
        )

    def finish(self) -> None:
        """Flush the open windows from the state store. Call only after the input has permanently ended."""
        if not files.exists(
            self.spark, f"{self.warehouse.checkpoint(self.name)}/state"
        ):
            return
        state_df = self.spark.read.format("statestore").load(
            self.warehouse.checkpoint(self.name)
        )
        open_windows = state_df.selectExpr(
            "key.topic", "key.window.start AS window_start", "value.count AS on_time"
        )
        self._publish(open_windows, "end-of-input")

    def result(self) -> DataFrame:
        late_rows = self.warehouse.table(self.LATE_ROWS).read()
        late_counts = late_rows.select(
            "topic",
            floor_time("ts", MINUTE).alias("window_start"),
            F.lit(1).alias("late"),
        )
        all_counts = union_by_name(
            [self.warehouse.table(self.COUNTS).read(), late_counts]
        ).fillna(0)
        return all_counts.groupBy("topic", "window_start").agg(
            F.expr("sum(on_time + late) AS events"),
            F.sum("on_time").alias("on_time"),
            F.sum("late").alias("late"),
        )


class LateMessages(ForeachBatchJob):
    """Record messages at or behind their partition's watermark, which is updated per message.

    The input stream must be in offset order within each partition.
    """

    name = "late_messages"
    _MESSAGE = columns(
        "topic string, partition_id bigint, msg_offset bigint, ts timestamp"
    )
    LATE = TableSpec(
        "live",
        "late_messages",
        _MESSAGE
        | columns("watermark timestamp, behind_ms bigint, missed_window boolean"),
        by_date("watermark", "watermark_date"),
        delivered=True,
    )
    logs = (LATE,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._fronts = BatchState(warehouse, "partition_fronts", self._MESSAGE)

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            parse_events(messages.filter(F.col("topic").isin(TOPIC_NAMES)), {})
            .select(*MESSAGE_KEY, "ts")
            .dropna()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # One state row per partition summarizes all earlier batches. It sorts first, so it is never flagged as late.
        messages = self._fronts.before(batch_id).unionByName(batch_df)
        partition_maxima = messages.groupBy(*TOPIC_PARTITION).agg(
            *(F.max(name).alias(name) for name in ("msg_offset", "ts"))
        )
        late_messages = (
            with_preceding_aggregate(
                messages, TOPIC_PARTITION, ["msg_offset"], offset_block(), F.max, "ts"
            )
            .withColumn(
                "watermark", add_micros("preceding", -WATERMARK_SECONDS * SECOND)
            )
            .filter("ts <= watermark")
            .withColumn("behind_ms", F.unix_millis("watermark") - F.unix_millis("ts"))
            .withColumn(
                "missed_window",
                add_micros(floor_time("ts", MINUTE), MINUTE) <= F.col("watermark"),
            )
        )
        with cached(batch_df):
            self._fronts.leave(partition_maxima, batch_id)
            self.warehouse.table(self.LATE).deliver(
                late_messages, self.delivery(batch_id)
            )

    def result(self) -> DataFrame:
        return self.warehouse.table(self.LATE).read()
