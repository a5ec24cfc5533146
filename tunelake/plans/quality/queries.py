"""Entry points that run each data quality audit on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.quality import catalogue, events, messages, star
from tunelake.plans.warehouse.adhoc import (
    build_lazy_star_schema,
    load_sources_and_dimensions,
)
from tunelake.plans.warehouse.models import DIM_SONGS, DIM_USERS, WIDE_STREAMS
from tunelake.sources.tables import read_table, read_tables


def payload_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types observed in each topic."""
    return messages.audit_payload_fields(read_table(spark, data_dir, "topic_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and duplicate payloads per topic partition."""
    return messages.audit_topic_offsets(read_table(spark, data_dir, "topic_messages"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges that were ingested once, duplicated, lost or are still pending."""
    return messages.audit_deliveries(
        **read_tables(spark, data_dir, "topic_messages", "ingest_receipts")
    )


def listen_page_view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile plays with their corresponding page views per day."""
    return events.reconcile_plays(
        **read_tables(spark, data_dir, "listen_events", "page_view_events")
    )


def page_traffic_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic and HTTP error rates per page and method."""
    return events.page_traffic_errors(read_table(spark, data_dir, "page_view_events"))


def fact_unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays excluded from the dashboard because they have no match in a dimension."""
    return star.unmatched_keys(build_lazy_star_schema(spark, data_dir)["fact_streams"])


def star_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each dimension for duplicate, unused and missing keys, counting the facts that fan out or are orphaned."""
    tables = build_lazy_star_schema(spark, data_dir)
    return star.key_integrity(**{name: tables[name] for name in WIDE_STREAMS.inputs})


def dim_users_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose history is ambiguous or inconsistent with their plays."""
    tables = load_sources_and_dimensions(spark, data_dir, [DIM_USERS])
    return star.user_history_findings(tables["dim_users"], tables["listen_events"])


def unmatched_song_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalogue entries for played songs with no catalogue match."""
    tables = load_sources_and_dimensions(spark, data_dir, [DIM_SONGS])
    return catalogue.song_suggestions(tables["listen_events"], tables["dim_songs"])


def catalogue_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster song IDs that refer to the same song."""
    return catalogue.duplicate_clusters(read_table(spark, data_dir, "songs"))
