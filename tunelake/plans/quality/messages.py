"""Data quality audits for the broker log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.execution import materialize
from tunelake.functions.payloads import JSON_KINDS, json_kind, parse_single_value
from tunelake.operators.combine import union_by_name
from tunelake.operators.ordered import collapse_runs, with_next
from tunelake.schemas import MESSAGE_KEY, TOPICS, TOPIC_NAMES, TOPIC_PARTITION, json_key
from tunelake.sources.messages import offset_block


def audit_payload_fields(messages: DataFrame) -> DataFrame:
    """Count messages by value type per topic and top-level JSON key, and flag the keys in the topic's schema."""
    type_counts = (
        messages.filter(F.col("topic").isin(TOPIC_NAMES))
        .select("topic", parse_single_value(F.col("payload")).alias("json"))
        .lateralJoin(messages.sparkSession.tvf.variant_explode(F.col("json").outer()))
        .filter("key IS NOT NULL")
        .groupBy(
            "topic",
            F.col("key").alias("json_key"),
            F.schema_of_variant("value").alias("type"),
        )
        .count()
        .withColumn("kind", json_kind(F.col("type")))
    )
    declared_keys = [
        f"{topic.name}.{json_key(name)}" for topic in TOPICS for name in topic.fields
    ]
    return type_counts.groupBy("topic", "json_key").agg(
        F.concat_ws(".", "topic", "json_key").isin(declared_keys).alias("declared"),
        F.sum("count").alias("messages"),
        *(
            F.expr(f"sum(if(kind = '{kind}', count, 0)) AS {kind}_values")
            for kind in JSON_KINDS
        ),
    )


def audit_topic_offsets(messages: DataFrame) -> DataFrame:
    """Report, per partition, offset gaps and messages that duplicate an earlier payload in the topic.

    Payloads are compared by SHA-256 to avoid shuffling them. Each distinct payload has exactly one first
    occurrence, so a partition's resent count is its non-null payloads minus its first occurrences.
    """
    offsets = messages.select(*MESSAGE_KEY, F.isnotnull("payload").alias("filled"))
    gap_size = F.coalesce(F.col("next.msg_offset") - F.col("msg_offset") - 1, F.lit(0))
    offset_stats = (
        with_next(
            offsets, TOPIC_PARTITION, ["msg_offset"], offset_block(), ["msg_offset"]
        )
        .groupBy(*TOPIC_PARTITION)
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(gap_size > 0).alias("holes"),
            F.sum(gap_size).alias("missing_offsets"),
            F.max(gap_size).alias("largest_hole"),
            F.count_if("filled").alias("filled"),
        )
    )
    original_counts = (
        messages.filter("payload IS NOT NULL")
        .groupBy("topic", F.unhex(F.sha2("payload", 256)))
        .agg(
            F.min_by("partition_id", F.struct("broker_ts", "partition_id")).alias(
                "partition_id"
            )
        )
        .groupBy(*TOPIC_PARTITION)
        .agg(F.count("*").alias("originals"))
    )
    joined = offset_stats.join(original_counts, list(TOPIC_PARTITION), "left")
    return joined.withColumn("resent", F.expr("filled - coalesce(originals, 0)")).drop(
        "filled", "originals"
    )


def audit_deliveries(
    topic_messages: DataFrame, ingest_receipts: DataFrame
) -> DataFrame:
    """Reconcile the broker log with ingest receipts, returning maximal offset ranges with the same ``finding``.

    A message is 'once' or 'doubled' depending on its number of distinct receipt timestamps. Without a receipt it is
    'lost' if its partition has a receipt for a later offset, otherwise 'pending'. A receipt without a message is
    'unknown'. Lost ranges should be replayed; doubled and unknown ranges should be cleaned up.
    """
    logged_offsets = topic_messages.select(*MESSAGE_KEY, F.lit(True).alias("logged"))
    high_water_marks = materialize(
        ingest_receipts.groupBy(*TOPIC_PARTITION).agg(
            F.max("msg_offset").alias("front")
        )
    )
    finding = (
        F.when(F.isnull("logged"), "unknown")
        .when(F.col("deliveries") == 1, "once")
        .when(F.col("deliveries") > 1, "doubled")
        .when(F.col("msg_offset") < F.col("front"), "lost")
        .otherwise("pending")
    )
    classified_offsets = (
        union_by_name([logged_offsets, ingest_receipts])
        .filter(F.col("topic").isin(TOPIC_NAMES))
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.max("logged").alias("logged"),
            F.size(F.collect_set("processed_time")).alias("deliveries"),
        )
        .join(high_water_marks, list(TOPIC_PARTITION), "left")
        .withColumn("finding", finding)
    )
    offset_ranges = collapse_runs(
        classified_offsets,
        TOPIC_PARTITION,
        ["msg_offset", "finding"],
        offset_block(),
        lambda previous, current: current["finding"] == previous["finding"],
        totals=["deliveries"],
    )
    bounds = ("first.msg_offset AS first_offset", "last.msg_offset AS last_offset")
    return offset_ranges.selectExpr(
        *TOPIC_PARTITION, *bounds, "first.finding", "length AS positions", "deliveries"
    )
