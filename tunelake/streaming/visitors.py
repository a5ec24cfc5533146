"""Streaming jobs for page view events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.execution import cached
from tunelake.functions.clock import HOUR, MINUTE, floor_time, instant, micros_between
from tunelake.functions.nulls import filled
from tunelake.operators.combine import join_aggregate, filter_new_rows
from tunelake.schemas import PAGE_VIEWS, PLAY_PAGE, columns
from tunelake.sinks.changes import KeyedSpec
from tunelake.sinks.tables import TableSpec, by_hour, parse_partition_values
from tunelake.streaming.job import ForeachBatchJob, scan_log_ranges


class UserProfiles(ForeachBatchJob):
    """Track each user's latest subscription level and location by event time, regardless of arrival order."""

    name = "user_profiles"
    topics = (PAGE_VIEWS,)
    output_mode = "update"
    PROFILES = KeyedSpec(
        "live",
        "user_profiles",
        columns(
            """user_id bigint, level string, state string, city string, first_seen timestamp, last_seen timestamp,
            last_paid_at timestamp"""
        ),
        key=("user_id",),
    )

    def transform(self, page_view_events: DataFrame) -> DataFrame:
        profiles = (
            page_view_events.filter(filled("user_id", "ts", "level"))
            .groupBy("user_id")
            .agg(
                F.max(
                    F.struct(F.col("ts").alias("last_seen"), "level", "state", "city")
                ).alias("latest"),
                F.min("ts").alias("first_seen"),
                F.max(F.when(F.col("level") == "paid", F.col("ts"))).alias(
                    "last_paid_at"
                ),
            )
        )
        return profiles.select("user_id", "latest.*", "first_seen", "last_paid_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.table(self.PROFILES).upsert(batch_df, self.delivery(batch_id))

    def result(self) -> DataFrame:
        return self.warehouse.table(self.PROFILES).read()


class ActivityPeriods(ForeachBatchJob):
    """Sessionize each user's distinct page views into activity periods with a 30-minute inactivity gap.

    An arbitrarily late view can extend a period or merge two, so a watermark cannot be used. New views
    are pre-aggregated into 30-minute buckets, which keeps row counts low even for shared accounts, and
    then merged with the user's stored periods that end late enough to be affected.
    """

    name = "activity_periods"
    topics = (PAGE_VIEWS,)
    idle_limit = 30 * MINUTE
    VIEWS = TableSpec(
        "live",
        "period_views",
        columns(
            "user_id bigint, session_id bigint, item_in_session int, ts timestamp, page string"
        ),
        by_hour("ts"),
        delivered=True,
    )
    PERIODS = KeyedSpec(
        "live",
        "activity_periods",
        columns(
            "user_id bigint, started_at timestamp, ended_at timestamp, page_views bigint, plays bigint"
        ),
        by_hour("ended_at"),
        key=("user_id", "ended_at"),
    )
    logs = (VIEWS,)

    def transform(self, page_view_events: DataFrame) -> DataFrame:
        return page_view_events.select(*self.VIEWS.columns).filter(
            filled("user_id", "ts")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update periods and log new views. Both tables are read as of before this batch, so retries are idempotent."""
        log_table = self.warehouse.table(self.VIEWS)
        delivery_id = self.delivery(batch_id)
        with cached(batch_df.distinct()) as deduped_views:
            existing_views = scan_log_ranges(log_table, deduped_views).filter(
                F.col("delivery") != delivery_id
            )
            with cached(
                filter_new_rows(deduped_views, existing_views, deduped_views.columns)
            ) as new_views:
                min_ts_micros = new_views.agg(F.unix_micros(F.min("ts"))).first()[0]
                if min_ts_micros is not None:
                    self._extend_periods(
                        new_views, min_ts_micros - self.idle_limit, delivery_id
                    )
                    log_table.deliver(new_views, delivery_id, gather=True)

    def _extend_periods(
        self, new_views: DataFrame, reach: int, delivery_id: str
    ) -> None:
        table = self.warehouse.table(self.PERIODS)
        partitions = [
            name
            for name in table.partitions()
            if int(parse_partition_values(name)[0]) >= reach // HOUR
        ]
        candidate_periods = table.read(partitions, before=delivery_id).filter(
            F.col("ended_at") >= instant(reach)
        )
        existing_periods = join_aggregate(
            candidate_periods,
            new_views.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        )
        new_periods = new_views.groupBy(
            "user_id", floor_time("ts", self.idle_limit)
        ).agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("page_views"),
            F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        )
        with cached(existing_periods):
            table.replace_keys(
                existing_periods,
                self._merge(
                    existing_periods.union(new_periods.select(existing_periods.columns))
                ),
                delivery_id,
            )

    def _merge(self, periods: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("started_at")
        max_previous_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            periods.withColumn(
                "after_pause",
                micros_between(max_previous_end, "started_at") > self.idle_limit,
            )
            .withColumn("period", F.count_if("after_pause").over(user_window))
            .groupBy("user_id", "period")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("page_views").alias("page_views"),
                F.sum("plays").alias("plays"),
            )
        )

    def result(self) -> DataFrame:
        return self.warehouse.table(self.PERIODS).read()
