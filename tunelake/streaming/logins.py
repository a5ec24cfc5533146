"""Streaming jobs for login events.

Both jobs evaluate a short time range around an event and must accept arbitrarily late data, so a
stream-stream join or windowed aggregation could never evict its state. Instead, they append events
to a log table, and each batch recomputes only the results near its own events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.execution import cached
from tunelake.functions.clock import MINUTE, floor_time, seconds_between, add_micros
from tunelake.functions.nulls import filled
from tunelake.operators.combine import join_aggregate, union_by_name
from tunelake.operators.timeline import count_in_range
from tunelake.schemas import AUTHS, LISTENS, columns
from tunelake.sinks.changes import KeyedSpec
from tunelake.sinks.tables import Table, TableSpec, by_date, by_hour
from tunelake.streaming.job import ForeachBatchJob, scan_log_ranges

_EVENT_COLUMNS = columns("session_id bigint, item_in_session int, ts timestamp")


def _read_nearby_events(
    log_table: Table, batch_df: DataFrame, bucket_micros: int, changing: Sequence[int]
) -> DataFrame:
    """Read distinct logged events in the same session as a batch event and in the same or an adjacent time bucket.

    ``changing`` lists the bucket offsets, relative to the batch event, whose events are flagged as ``affected``.
    """
    bucket = floor_time("ts", bucket_micros)
    buckets = (
        batch_df.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .select(
            "session_id",
            "step",
            add_micros(bucket, F.col("step") * bucket_micros).alias("ts"),
        )
        .withColumn("affected", F.col("step").isin(*changing))
    )
    session_buckets = buckets.groupBy("session_id", F.col("ts").alias("block")).agg(
        F.bool_or("affected").alias("affected")
    )
    logged_events = (
        scan_log_ranges(log_table, buckets, bucket_micros)
        .select(*log_table.spec.columns)
        .withColumn("block", bucket)
    )
    return join_aggregate(
        logged_events, session_buckets, ["session_id", "block"]
    ).distinct()


class LoginToPlay(ForeachBatchJob):
    """Match each successful login to its session's plays in the next ten minutes, regardless of arrival order."""

    name = "login_to_play"
    topics = (AUTHS, LISTENS)
    span = 10 * MINUTE
    EVENTS = TableSpec(
        "live",
        "logins_and_plays",
        _EVENT_COLUMNS | columns("is_login boolean"),
        by_hour("ts"),
        delivered=True,
    )
    MATCHES = KeyedSpec(
        "live",
        "login_to_play",
        columns(
            "session_id bigint, auth_ts timestamp, first_play_ts timestamp, wait_seconds double, plays bigint"
        ),
        by_date("auth_ts"),
        key=("session_id", "auth_ts"),
    )
    logs = (EVENTS,)

    def transform(self, auth_events: DataFrame, listen_events: DataFrame) -> DataFrame:
        logins = auth_events.filter("success").selectExpr(
            "session_id", "ts", "true AS is_login"
        )
        plays = listen_events.selectExpr(*_EVENT_COLUMNS, "false AS is_login")
        return union_by_name([plays, logins]).filter(filled("session_id", "ts"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        log_table = self.warehouse.table(self.EVENTS)
        with cached(batch_df):
            log_table.deliver(batch_df, self.delivery(batch_id), gather=True)
            events = _read_nearby_events(
                log_table, batch_df, self.span, changing=(-1, 0)
            ).selectExpr(
                "session_id",
                "ts",
                "affected AND is_login AS is_anchor",
                "NOT is_login AS is_point",
            )
            matches = (
                count_in_range(events, ["session_id"], 0, self.span)
                .toDF("session_id", "auth_ts", "plays", "first_play_ts")
                .withColumn("wait_seconds", seconds_between("auth_ts", "first_play_ts"))
            )
            self.warehouse.table(self.MATCHES).upsert(matches, self.delivery(batch_id))

    def result(self) -> DataFrame:
        return self.warehouse.table(self.MATCHES).read()


class FailedLoginAlerts(ForeachBatchJob):
    """Emit an alert for each failed login that brings its session to three or more failures within five minutes."""

    name = "failed_login_alerts"
    topics = (AUTHS,)
    span = 5 * MINUTE
    threshold = 3
    FAILURES = TableSpec(
        "live", "failed_logins", _EVENT_COLUMNS, by_hour("ts"), delivered=True
    )
    ALERTS = KeyedSpec(
        "live",
        "failed_login_alerts",
        columns(
            "session_id bigint, alert_ts timestamp, first_failure_ts timestamp, failures bigint"
        ),
        by_date("alert_ts"),
        key=("session_id", "alert_ts"),
    )
    logs = (FAILURES,)

    def transform(self, auth_events: DataFrame) -> DataFrame:
        return (
            auth_events.filter("NOT success")
            .select(*_EVENT_COLUMNS)
            .filter(filled("session_id", "ts"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        log_table = self.warehouse.table(self.FAILURES)
        with cached(batch_df):
            log_table.deliver(batch_df, self.delivery(batch_id), gather=True)
            failures = _read_nearby_events(
                log_table, batch_df, self.span, changing=(0, 1)
            ).selectExpr(
                "session_id", "ts", "affected AS is_anchor", "true AS is_point"
            )
            alerts = (
                count_in_range(failures, ["session_id"], 1 - self.span, 0)
                .toDF("session_id", "alert_ts", "failures", "first_failure_ts")
                .filter(F.col("failures") >= self.threshold)
            )
            self.warehouse.table(self.ALERTS).upsert(alerts, self.delivery(batch_id))

    def result(self) -> DataFrame:
        return self.warehouse.table(self.ALERTS).read()
