"""A recovery drill that uses real messages and storage to verify that ingestion neither drops nor duplicates data."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.execution import materialize
from tunelake.plans.staging.parsing import parse_events
from tunelake.plans.staging.tables import read_ingested
from tunelake.schemas import TOPIC_NAMES, TOPIC_PARTITION, Topic
from tunelake.sinks.tables import Warehouse
from tunelake.sources.replay import Replay
from tunelake.streaming.ingest import IngestToTables


class _CrashingIngest(IngestToTables):
    """Simulates a worst-case crash: after a batch is written to only some tables and before it is checkpointed."""

    crashed = False

    def store_topic(self, messages: DataFrame, topic: Topic, batch_id: int) -> None:
        if topic.name != TOPIC_NAMES[-1]:
            super().store_topic(messages, topic, batch_id)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        self.crashed = True
        raise RuntimeError("planned crash of the recovery drill")


def run_recovery_drill(warehouse: Warehouse, messages: DataFrame) -> None:
    """Ingest a third of the messages and stop, crash on the second third, then restart and finish."""
    replay = Replay.by_time(messages, column="broker_ts", steps=3)
    IngestToTables(warehouse).catch_up(*replay.streams(0))
    crashing_job = _CrashingIngest(warehouse)
    try:
        crashing_job.catch_up(*replay.streams(1))
    except StreamingQueryException:
        if not crashing_job.crashed:
            raise
    IngestToTables(warehouse).catch_up(*replay.streams(2))


def _summarise_offsets(df: DataFrame) -> DataFrame:
    return df.groupBy(*TOPIC_PARTITION).agg(
        F.count("*").alias("staged_rows"),
        F.count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def reconcile(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Return staged row counts and offsets per partition. Raise if they do not match the valid source messages."""
    staged_df = materialize(_summarise_offsets(read_ingested(warehouse)))
    expected_df = _summarise_offsets(
        parse_events(messages.filter(F.col("topic").isin(TOPIC_NAMES)), {})
    )
    mismatched_df = (
        staged_df.union(expected_df)
        .groupBy(staged_df.columns)
        .count()
        .filter("count = 1")
    )
    if examples := mismatched_df.select(*TOPIC_PARTITION).distinct().take(5):
        raise RuntimeError(
            f"staging differs from the source in {[tuple(row) for row in examples]}"
        )
    return staged_df
