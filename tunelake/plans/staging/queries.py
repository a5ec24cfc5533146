"""Entry points that run each staging job on a directory of source tables, writing to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.execution import map_concurrently
from tunelake.operators.combine import union_by_name, union_topics
from tunelake.plans.staging import bronze, compaction, lookups, tables
from tunelake.plans.staging.quarantine import QUARANTINE, quarantine
from tunelake.schemas import (
    AUTHS,
    DERIVED_COLUMNS,
    EVENT_KEY,
    LISTENS,
    PAGE_VIEWS,
    TOPICS,
    TOPIC_NAMES,
    Topic,
)
from tunelake.sinks.tables import Warehouse
from tunelake.sources.csv_files import parse_csv_contents
from tunelake.sources.replay import cumulative_snapshots, split_time_ranges
from tunelake.sources.tables import read_table, read_tables


def _stage(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    tables.backfill(
        warehouse, read_table(spark, data_dir, "topic_messages"), topic, "archive"
    )
    staged = warehouse.table(tables.ingested_table(topic)).read()
    return staged.select(
        "partition_id", "msg_offset", *topic.fields, "ts_ms", *DERIVED_COLUMNS
    )


def stage_listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the listen events staging table from raw messages."""
    return _stage(spark, data_dir, LISTENS)


def stage_page_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the page view events staging table from raw messages."""
    return _stage(spark, data_dir, PAGE_VIEWS)


def stage_auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the auth events staging table from raw messages."""
    return _stage(spark, data_dir, AUTHS)


def create_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up staging, import existing events, rerun the setup as every later job does, and profile the tables."""
    warehouse = Warehouse.scratch(spark)

    def import_events(topic: Topic) -> None:
        warehouse.table(tables.staging_table(topic)).deliver(
            read_table(spark, data_dir, topic.name), "import"
        )

    tables.set_up_staging(warehouse)
    map_concurrently(spark, import_events, TOPICS)
    tables.set_up_staging(warehouse)
    return tables.describe_staging(warehouse)


def compact_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging in four batches with interleaved compaction, replay the first, and return partition statistics."""
    warehouse = Warehouse.scratch(spark)
    tables.set_up_staging(warehouse)
    events = {topic: read_table(spark, data_dir, topic.name) for topic in TOPICS}
    batches = {
        topic: list(enumerate(split_time_ranges(df, "processed_time", 4)))
        for topic, df in events.items()
    }

    def load_batches(batch_slice: slice) -> None:
        def load_topic(topic: Topic) -> None:
            for batch_id, (start, end) in batches[topic][batch_slice]:
                batch_df = events[topic].filter(
                    (F.col("processed_time") >= start) & (F.col("processed_time") < end)
                )
                warehouse.table(tables.staging_table(topic)).deliver(
                    batch_df, f"load-{batch_id}"
                )

        map_concurrently(spark, load_topic, TOPICS)

    load_batches(slice(0, 3))
    compaction.compact_staging(warehouse)
    load_batches(slice(3, 4))
    compaction.compact_staging(warehouse)
    compaction.compact_staging(warehouse)
    load_batches(slice(0, 1))
    return compaction.describe_partitions(warehouse)


def repair_artist_song_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repaired copies of the plays and page views, and return each name before and after repair."""
    warehouse = Warehouse.scratch(spark)
    staged = {
        topic: read_table(spark, data_dir, topic.name)
        for topic in (LISTENS, PAGE_VIEWS)
    }
    map_concurrently(
        spark,
        lambda topic: tables.write_repaired_copy(warehouse, staged[topic], topic),
        staged,
    )
    return tables.summarise_name_repairs(
        union_by_name(df.select("artist", "song") for df in staged.values())
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that fail ingest validation and return them with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    quarantine(warehouse, read_table(spark, data_dir, "topic_messages"))
    return warehouse.table(QUARANTINE).read()


def load_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song catalogue and state codes from CSV files, and return the union of the two tables."""
    warehouse = Warehouse.scratch(spark)
    files = read_table(spark, data_dir, "lookup_files")

    def load_table(name: str) -> DataFrame:
        records = parse_csv_contents(
            files.filter(F.col("lookup_name") == name), lookups.LOOKUPS[name]
        )
        lookups.load_lookup(warehouse, name, records)
        return (
            warehouse.table(lookups.lookup_table(name))
            .read()
            .select(F.lit(name).alias("lookup_name"), "*")
        )

    return union_by_name(map_concurrently(spark, load_table, lookups.LOOKUPS))


def bronze_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three bronze tables and return each event with its row count before deduplication."""
    warehouse = Warehouse.scratch(spark)
    bronze.build_bronze(warehouse, read_tables(spark, data_dir, *TOPIC_NAMES))
    bronze_dfs = {
        topic.name: warehouse.table(bronze.bronze_table_with_counts(topic)).read()
        for topic in TOPICS
    }
    return union_topics(bronze_dfs).select(
        "topic", *EVENT_KEY, "level", "processed_time", "copies"
    )


def bronze_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge page views into bronze, and count total and late-arriving events per date."""
    warehouse = Warehouse.scratch(spark)
    page_views = read_table(spark, data_dir, PAGE_VIEWS.name)
    for snapshot in [*cumulative_snapshots(page_views), page_views]:
        bronze.merge_into_bronze(warehouse, PAGE_VIEWS, snapshot)
    bronze_df = warehouse.table(bronze.bronze_table(PAGE_VIEWS)).scan()
    return bronze_df.groupBy("event_date").agg(
        F.count("*").alias("events"),
        F.count_if(F.to_date("processed_time") > F.col("event_date")).alias(
            "late_events"
        ),
        F.max("processed_time").alias("last_processed"),
    )
