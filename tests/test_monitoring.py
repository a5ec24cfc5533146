"""Tests that health reports detect the failures they monitor for."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.rows import at, frame, make_message, sample
from tunelake.plans.monitoring.broker import partition_load
from tunelake.plans.monitoring.series import DIRECT_USED, IN_POOL_USAGE, OUT_POOL_USAGE
from tunelake.plans.monitoring.traffic import staging_stalls
from tunelake.plans.monitoring.workers import back_pressure, scrape_availability
from tunelake.plans.quality.messages import audit_deliveries


def test_partition_skew_includes_idle_partitions(spark):
    balanced = [
        make_message(0, "{}", partition=partition_id) | {"broker_ts": at(1)}
        for partition_id in range(3)
    ]
    skewed = [
        make_message(offset, "{}") | {"broker_ts": at(1, 1)} for offset in range(1, 91)
    ]
    load = partition_load(frame(spark, "topic_messages", balanced + skewed)).filter(
        F.col("arrival_hour") == at(1, 1)
    )
    assert_rows_equal(
        load.drop("topic", "arrival_hour"),
        [(0, 90, 180, 3.0), (1, 0, 0, 0.0), (2, 0, 0, 0.0)],
    )


def test_topic_that_never_resumes_has_open_ended_stall(spark):
    active_rows = [("live", at(1, second=second)) for second in range(0, 21_601, 900)]
    staged = spark.createDataFrame(
        [("dead", at(1)), ("dead", at(1, 1)), *active_rows], ["topic", "processed_time"]
    )
    stalls = staging_stalls(staged)
    assert_rows_equal(
        stalls, [("dead", at(1), at(1, 1), 3600.0), ("dead", at(1, 1), None, 18_000.0)]
    )


def test_scrapes_without_samples_count_as_missed(spark):
    scrapes = [
        sample("up", ts, value, job="j", instance="x")
        for ts, value in [(at(1), 1), (at(1, 2, 0, 15), 0)]
    ]
    expected = [
        (at(1, 0), 240, 1, 239, 0, 1 / 240, None),
        (at(1, 1), 240, 0, 240, 0, 0.0, None),
        (at(1, 2), 2, 1, 1, 1, 0.0, at(1, 2, 0, 15)),
    ]
    assert_rows_equal(
        scrape_availability(frame(spark, "metric_samples", scrapes)).drop(
            "job", "instance"
        ),
        expected,
    )


def test_back_pressure_counts_task_with_two_full_buffer_pools_once(spark):
    pool_usage = [
        (IN_POOL_USAGE, "b", 0.9),
        (OUT_POOL_USAGE, "b", 1),
        (OUT_POOL_USAGE, "a", 1),
        (IN_POOL_USAGE, "c", 0.8),
    ]
    samples = [
        sample(metric, at(1), usage, instance="x", task_name=task)
        for metric, task, usage in pool_usage
    ]
    samples.append(sample(DIRECT_USED, at(1, second=29), 64, instance="x"))
    expected = [
        (at(1), "x", None, None, 0.9, 1.0, "a", 2),
        (at(1, second=15), "x", None, 64.0, None, None, None, 0),
    ]
    assert_rows_equal(back_pressure(frame(spark, "network_samples", samples)), expected)


def test_delivery_audit_reports_every_status(spark):
    messages = [
        make_message(offset, None)
        for offset in (1, 50_000, 50_001, 50_002, 50_004, 90_000)
    ]
    receipts = [(1, 1), (1, 1), (50_000, 1), (50_001, 1), (50_001, 2), (50_003, 1)]
    delivered = [
        make_message(offset, None) | {"processed_time": at(day)}
        for offset, day in receipts
    ]
    audit = audit_deliveries(
        frame(spark, "topic_messages", messages),
        frame(spark, "ingest_receipts", delivered),
    )
    expected = [
        (1, 50_000, "once", 2, 2),
        (50_001, 50_001, "doubled", 1, 2),
        (50_002, 50_002, "lost", 1, 0),
        (50_003, 50_003, "unknown", 1, 1),
        (50_004, 90_000, "pending", 2, 0),
    ]
    assert_rows_equal(audit.drop("topic", "partition_id"), expected)
