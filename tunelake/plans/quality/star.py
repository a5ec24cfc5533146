"""Data quality audits for the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.nulls import filled
from tunelake.operators.combine import union_by_name
from tunelake.plans.warehouse.facts import FACT_KEYS
from tunelake.plans.warehouse.users import (
    NATURAL_KEY,
    drop_zero_length_periods,
    is_valid_on,
)


def unmatched_keys(fact_streams: DataFrame) -> DataFrame:
    """Count, per day, the nulls in each foreign key and the facts that the wide table drops for any null key."""
    null_checks = {f"no_{key.removesuffix('_key')}": F.isnull(key) for key in FACT_KEYS}
    return (
        fact_streams.groupBy(F.to_date("ts").alias("event_date"))
        .agg(
            F.count("*").alias("fact_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in null_checks.items()
            ),
            F.count_if(F.greatest(*null_checks.values())).alias("dropped"),
        )
        .withColumn("dropped_share", F.col("dropped") / F.col("fact_rows"))
    )


def key_integrity(
    fact_streams: DataFrame,
    dim_datetime: DataFrame,
    dim_artists: DataFrame,
    dim_songs: DataFrame,
    dim_locations: DataFrame,
    dim_users: DataFrame,
) -> DataFrame:
    """Check key uniqueness and referential integrity per dimension, in a single scan with no joins.

    ``multiplied_facts`` fan out in the wide table because their dimension key is duplicated. ``orphan_facts``
    are dropped from it because their key is missing from the dimension, e.g. after rebuilding only that dimension.
    """
    dim_keys = {
        "dim_datetime": dim_datetime.select("date_key"),
        "dim_users": drop_zero_length_periods(dim_users).select("user_key"),
        "dim_locations": dim_locations.select("location_key"),
        "dim_artists": dim_artists.select("artist_key"),
        "dim_songs": dim_songs.selectExpr("song_id AS song_key"),
    }
    dim_rows = union_by_name(
        keys.toDF("key").withColumn("dimension", F.lit(name))
        for name, keys in dim_keys.items()
    )
    foreign_keys = fact_streams.select(
        *(F.col(keys.columns[0]).alias(name) for name, keys in dim_keys.items())
    )
    key_counts = (
        union_by_name(
            [
                dim_rows.withColumn("held", F.lit(True)),
                foreign_keys.unpivot([], None, "dimension", "key").dropna(),
            ]
        )
        .groupBy("dimension", "key")
        .agg(
            F.count("held").alias("entries"),
            F.count_if(F.isnull("held")).alias("facts"),
        )
    )
    # Add a placeholder row per dimension so that empty dimensions still appear in the result.
    placeholders = fact_streams.sparkSession.tvf.explode(F.lit(list(dim_keys))).toDF(
        "dimension"
    )
    return (
        union_by_name([key_counts, placeholders])
        .groupBy("dimension")
        .agg(
            F.expr("count_if(entries > 0) AS keys"),
            F.expr("count_if(entries > 1) AS repeated_keys"),
            F.expr("count_if(facts = 0) AS unused_keys"),
            F.expr("sum(if(entries > 1, facts, 0)) AS multiplied_facts"),
            F.expr("sum(if(entries = 0, facts, 0)) AS orphan_facts"),
        )
    )


def user_history_findings(dim_users: DataFrame, listen_events: DataFrame) -> DataFrame:
    """Find users with overlapping or zero-length validity periods, duplicate keys, or plays assigned the wrong level."""
    history = dim_users.filter("user_id IS NOT NULL")
    history_stats = history.groupBy("user_id").agg(
        F.count("*").alias("history_rows"),
        F.count_distinct(F.struct(*NATURAL_KEY)).alias("chains"),
        F.sum("current_row").alias("current_rows"),
        F.expr("count_if(row_activation_date = row_expiration_date) AS empty_rows"),
        (F.count("*") - F.count_distinct("user_key")).alias("repeated_keys"),
    )
    daily_plays = (
        listen_events.filter(filled("user_id", "ts", "level"))
        .groupBy("user_id", F.to_date("ts").alias("played_on"), "level")
        .count()
    )
    periods = drop_zero_length_periods(history).withColumnsRenamed(
        {"user_id": "period_user", "level": "period_level"}
    )
    is_level_mismatch = F.expr(
        "user_id = period_user AND level <> period_level"
    ) & is_valid_on(F.col("played_on"))
    mismatched_plays = daily_plays.join(periods, is_level_mismatch, "left_semi")
    mismatch_counts = mismatched_plays.groupBy("user_id").agg(
        F.sum("count").alias("misattributed_plays")
    )
    return (
        history_stats.join(mismatch_counts, "user_id", "left")
        .fillna(0, "misattributed_plays")
        .filter(
            "chains > 1 OR current_rows > 1 OR empty_rows + repeated_keys + misattributed_plays > 0"
        )
    )
