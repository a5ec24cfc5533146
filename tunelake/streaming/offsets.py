"""Commit ingest offsets to a consumer group so that external monitors can track progress."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.schemas import TOPIC_NAMES, TOPIC_PARTITION, columns
from tunelake.sinks.changes import AggregateSpec
from tunelake.sinks.tables import Warehouse
from tunelake.sources.messages import MessageSource

DEFAULT_GROUP = "staging-ingest"


def _max_committed_offsets(commits: DataFrame) -> DataFrame:
    return commits.groupBy("consumergroup", *TOPIC_PARTITION).agg(
        F.max("committed_offset").alias("committed_offset")
    )


COMMITS = AggregateSpec(
    "control",
    "offset_commits",
    columns(
        "consumergroup string, topic string, partition_id bigint, committed_offset bigint"
    ),
    fold=_max_committed_offsets,
)


@dataclass(frozen=True)
class ConsumerGroup:
    """A consumer group's committed offsets. Used only for monitoring; the job resumes from its checkpoint."""

    warehouse: Warehouse
    source: MessageSource
    name: str = DEFAULT_GROUP

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit each partition's next offset to the table and the broker. Call after the batch is written."""
        offsets = batch_df.groupBy(*TOPIC_PARTITION).agg(
            (F.max("msg_offset") + 1).alias("committed_offset")
        )
        self.warehouse.table(COMMITS).merge(
            offsets.withColumn("consumergroup", F.lit(self.name))
        )
        # Collects only one row per partition. Send the table's offsets because they never decrease.
        self.source.commit(self.warehouse.spark, self.name, self.committed().collect())

    def committed(self) -> DataFrame:
        return (
            self.warehouse.table(COMMITS)
            .read()
            .filter(F.col("consumergroup") == self.name)
            .drop("consumergroup")
        )

    def lag(self, messages: DataFrame) -> DataFrame:
        """Return consumer lag (end offset minus committed offset) per partition; null before its first commit."""
        event_messages = messages.filter(F.col("topic").isin(TOPIC_NAMES))
        end_offsets = event_messages.groupBy(*TOPIC_PARTITION).agg(
            (F.max("msg_offset") + 1).alias("end_offset")
        )
        return end_offsets.join(self.committed(), list(TOPIC_PARTITION), "left").select(
            F.lit(self.name).alias("consumergroup"),
            *TOPIC_PARTITION,
            "committed_offset",
            "end_offset",
            F.expr("end_offset - committed_offset AS lag"),
        )
