"""The SCD Type 2 user dimension: each user's history of free and paid periods, at daily granularity.

Plays are grouped by *natural key* (user ID, name and gender). A *run* is a maximal sequence of a key's
consecutive plays with the same level (gaps and islands). There is one row per run and registration value.

A hot key, such as a shared account or logged-out visitors, can cause heavy skew, so runs are first detected
per time bucket: an hour, or part of a high-volume hour. A bucket's interior runs are complete and expire on
their start date. Only the first and last run of each bucket enter the window over the whole natural key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunelake.functions.keys import surrogate_key
from tunelake.functions.nulls import filled
from tunelake.operators.ordered import with_stretch

NATURAL_KEY = ("user_id", "first_name", "last_name", "gender")
SOURCE_COLUMNS = (*NATURAL_KEY, "level", "registration", "ts")

# Sentinel expiration date for rows that are still valid.
OPEN_END_DATE = "9999-12-31"


def _history_window(bucket_col: str) -> WindowSpec:
    return Window.partitionBy(*NATURAL_KEY, bucket_col).orderBy(
        "ts", "level", F.asc_nulls_last("registration")
    )


def _first_seen_per_run(
    df: DataFrame, bucket_col: str, is_run_start: Column
) -> DataFrame:
    """Number the runs per natural key and bucket, keeping the earliest timestamp per run and registration."""
    return (
        df.withColumn("starts", F.when(is_run_start, 1).otherwise(0))
        .withColumn(
            "run",
            F.sum("starts").over(
                _history_window(bucket_col).rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*NATURAL_KEY, bucket_col, "run", "level", "registration")
        .agg(F.min("ts").alias("ts"))
        .withColumn(
            "in_last_run",
            F.col("run")
            == F.max("run").over(Window.partitionBy(*NATURAL_KEY, bucket_col)),
        )
    )


def dim_users(listen_events: DataFrame) -> DataFrame:
    """Build the user history, with the exact timestamp of each row's first play in ``first_seen``."""

    def has_changed(name: str, bucket_col: str) -> Column:
        return F.col(name) != F.lag(name).over(_history_window(bucket_col))

    bucketed_plays = with_stretch(
        listen_events.select(*SOURCE_COLUMNS).filter(filled("ts", "level")), ["user_id"]
    ).distinct()
    hourly_runs = _first_seen_per_run(
        bucketed_plays.withColumnRenamed("stretch", "hour"),
        "hour",
        has_changed("level", "hour"),
    )
    is_interior_run = (F.col("run") > 0) & ~F.col("in_last_run")
    runs = _first_seen_per_run(
        hourly_runs.withColumn(
            "enclosing_hour", F.when(is_interior_run, F.col("hour"))
        ),
        "enclosing_hour",
        has_changed("level", "enclosing_hour")
        | (
            has_changed("run", "enclosing_hour")
            & ~has_changed("hour", "enclosing_hour")
        ),
    )
    is_boundary_run = F.col("enclosing_hour").isNull()
    start_date = F.to_date("ts")
    next_start_date = F.coalesce(
        F.lead(start_date).over(_history_window("enclosing_hour")),
        F.lit(OPEN_END_DATE).cast("date"),
    )
    return runs.select(
        surrogate_key(F.col("user_id"), start_date, F.col("level")).alias("user_key"),
        *NATURAL_KEY,
        "level",
        "registration",
        start_date.alias("row_activation_date"),
        F.when(is_boundary_run, next_start_date)
        .otherwise(start_date)
        .alias("row_expiration_date"),
        (is_boundary_run & F.col("in_last_run")).cast("int").alias("current_row"),
        F.col("ts").alias("first_seen"),
    )


def drop_zero_length_periods(users: DataFrame) -> DataFrame:
    """Keep rows valid for at least one day: at most one per natural key and day, however often the level changes."""
    return users.filter("row_activation_date < row_expiration_date")


def is_valid_on(day: Column) -> Column:
    return (F.col("row_activation_date") <= day) & (day < F.col("row_expiration_date"))


def resolve_overlapping_periods(users: DataFrame) -> DataFrame:
    """Reduce the dimension to one ``user_key`` per user and day.

    If a user's periods overlap, use the latest activation date, breaking ties by the smallest ``user_key``.
    """
    period_starts = (
        drop_zero_length_periods(users)
        .groupBy("user_id", "row_activation_date")
        .agg(F.min("user_key").alias("user_key"))
    )
    next_start_date = F.lead("row_activation_date").over(
        Window.partitionBy("user_id").orderBy("row_activation_date")
    )
    return period_starts.withColumn(
        "row_expiration_date",
        F.coalesce(next_start_date, F.lit(OPEN_END_DATE).cast("date")),
    )
