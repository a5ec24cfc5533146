"""The bronze layer: staging tables deduplicated to one row per event."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.execution import map_concurrently
from tunelake.operators.ranking import deduplicate_by_key
from tunelake.plans.loads import IncrementalLoad, run_incremental_load
from tunelake.schemas import EVENT_KEY, TOPICS, Topic, columns
from tunelake.sinks.tables import TableSpec, Warehouse, by_date

# Sort orders for deduplication: keep the row that was staged first, or the one that reached the broker first.
STAGING_ORDER = ("processed_time", "level")
BROKER_ORDER = ("broker_ts", "partition_id", "msg_offset")

# The shuffle partition count divided by this gives the number of buckets, and thus files, per date.
_TASKS_PER_BUCKET = 8


def bronze_table(topic: Topic) -> TableSpec:
    return TableSpec("bronze", topic.name, topic.staged, by_date("ts"))


def bronze_table_with_counts(topic: Topic) -> TableSpec:
    """Return the bronze table spec with ``event_date`` and the ``copies`` count, which only a full build computes."""
    return replace(
        bronze_table(topic),
        columns=topic.staged | columns("copies bigint, event_date date"),
    )


def build_bronze(
    warehouse: Warehouse,
    staged: Mapping[str, DataFrame],
    order_by: Sequence[str] = STAGING_ORDER,
) -> None:
    """Overwrite each topic's bronze table with the first occurrence of every event.

    Rows are shuffled and sorted once, by date and a hash bucket of the event key, then written without reshuffling.
    """
    num_buckets = max(
        int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
        // _TASKS_PER_BUCKET,
        1,
    )
    shuffle_keys = {
        "event_date": F.to_date("ts"),
        "bucket": F.pmod(F.xxhash64(*EVENT_KEY), F.lit(num_buckets)),
    }

    def build_table(topic: Topic) -> None:
        partitioned = (
            staged[topic.name].withColumns(shuffle_keys).repartition(*shuffle_keys)
        )
        deduplicated = deduplicate_by_key(
            partitioned, [*shuffle_keys, *EVENT_KEY], order_by
        )
        warehouse.table(bronze_table_with_counts(topic)).replace(
            deduplicated, gather=False
        )

    map_concurrently(warehouse.spark, build_table, TOPICS)


def first_arrivals(events: DataFrame, topic: Topic) -> DataFrame:
    return deduplicate_by_key(events, EVENT_KEY, [*STAGING_ORDER, *topic.repaired])


def merge_into_bronze(
    warehouse: Warehouse,
    topic: Topic,
    staged: DataFrame,
    receipts: DataFrame | None = None,
) -> bool:
    """Insert new events staged since the last merge, checking only their date partitions for duplicates."""

    def insert_new_events(load: IncrementalLoad) -> None:
        warehouse.table(bronze_table(topic)).insert_missing(
            first_arrivals(load.new, topic), EVENT_KEY
        )

    return run_incremental_load(
        warehouse, f"bronze_{topic.name}", staged, insert_new_events, receipts
    )
