"""Tests for streaming tables with late events, restarts and replayed batches."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import (
    assert_rows_equal,
    connect,
    get_expected_rows,
    list_parquet_files,
    run_with_injected_crashes,
    unreadable,
)
from tests.rows import at, make_event, frame, make_message, sample
from tunelake import cli
from tunelake.operators.combine import union_by_name
from tunelake.plans.monitoring.series import METRIC_HISTORY
from tunelake.plans.warehouse.dimensions import dim_songs
from tunelake.sinks.tables import Warehouse
from tunelake.sources.replay import Replay
from tunelake.streaming import queries
from tunelake.streaming.lateness import LateMessages, MinuteCounts
from tunelake.streaming.logins import FailedLoginAlerts, LoginToPlay
from tunelake.streaming.metrics import LatestMetrics
from tunelake.streaming.plays import DeduplicatedPlays, LivePlayCounts, TrendingSongs
from tunelake.streaming.recommendations import (
    LISTENING_HISTORY,
    LiveRecommendations,
    prepare_serving,
)
from tunelake.streaming.visitors import ActivityPeriods, UserProfiles


def assign_arrival_steps(spark, table, *steps):
    """Build a DataFrame of the table's rows, with each row's arrival step in a `step` column."""
    return union_by_name(
        frame(spark, table, rows).withColumn("step", F.lit(step))
        for step, rows in enumerate(steps)
    )


def run_with_crash_recovery(job, *tables, steps=2):
    """Replay the steps and return the result. In the last step, crash and restart after each write, then after all writes."""
    replay = Replay(tables, steps=steps)
    last_step = steps - 1
    for step in range(last_step):
        job.catch_up(*replay.streams(step))

    def store_then_fail(batch, batch_id, store=job.store):
        store(batch, batch_id)
        raise RuntimeError("all stored")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="all stored"
    ):
        patch.setattr(job, "store", store_then_fail)
        run_with_injected_crashes(lambda: job.catch_up(*replay.streams(last_step)))
    job.catch_up(*replay.streams(last_step))
    return job.result()


def test_replay_emits_each_row_once_and_keeps_equal_timestamps_in_one_step(spark):
    plays = frame(
        spark,
        "listen_events",
        [make_event(at(1 + i // 4), session_id=i) for i in range(30)],
    )
    replay = Replay.by_time(plays)
    snapshots = [
        spark.read.parquet(*replay.paths(step)) for step in range(replay.steps)
    ]
    row_counts = [df.count() for df in snapshots]
    assert (
        0 < row_counts[0] < row_counts[1] < row_counts[2]
        and row_counts[0] % 4 == row_counts[1] % 4 == 0
    )
    assert_rows_equal(snapshots[-1], plays)


def test_duplicates_are_dropped_regardless_of_lateness(spark, warehouse):
    first_batch = [
        make_event(at(1), level="paid"),
        make_event(None, processed_time=at(1)),
        make_event(at(20)),
    ]
    late_batch = [make_event(ts, processed_time=at(30)) for ts in (at(1), None, at(2))]
    bronze = run_with_crash_recovery(
        DeduplicatedPlays(warehouse),
        assign_arrival_steps(spark, "listen_events", first_batch, late_batch),
    )
    assert_rows_equal(
        bronze, frame(spark, "listen_events", first_batch + late_batch[2:])
    )


def test_late_play_is_counted_once_in_its_event_hour(spark, warehouse):
    plays = assign_arrival_steps(
        spark,
        "listen_events",
        [make_event(at(1, 0, 30)), make_event(at(20))],
        [make_event(at(1), level="paid")],
    )
    expected = [(at(1), "Oda", 2, 1, at(1, 0, 30)), (at(20), "Oda", 1, 0, at(20))]
    assert_rows_equal(
        run_with_crash_recovery(LivePlayCounts(warehouse), plays), expected
    )
    assert not Path(warehouse.checkpoint(LivePlayCounts.name), "state").exists()


def test_late_play_can_remove_all_trending_songs_from_a_window(spark, warehouse):
    plays = assign_arrival_steps(
        spark, "listen_events", [make_event(at(2, 0, 5))], [make_event(at(1, 23, 5))]
    )
    charts = run_with_crash_recovery(TrendingSongs(warehouse), plays)
    window_ends = [at(1, 23, 15), at(1, 23, 30), at(1, 23, 45), at(2)]
    assert_rows_equal(
        charts, [(window_end, 1, "Oda", "One", 1, 0, 1) for window_end in window_ends]
    )


def test_older_page_view_does_not_overwrite_profile(spark, warehouse):
    views = assign_arrival_steps(
        spark,
        "page_view_events",
        [make_event(at(9))],
        [make_event(at(1), level="paid", city="Elm")],
    )
    assert_rows_equal(
        run_with_crash_recovery(UserProfiles(warehouse), views),
        [(1, "free", "AB", "Ash", at(1), at(9), at(1))],
    )


def test_late_page_view_merges_activity_periods_across_midnight(spark, warehouse):
    first_batch = [
        make_event(at(1, 23, 30)),
        make_event(at(2, 0, 30)),
        make_event(at(2, 1, 0, 0.001)),
    ]
    views = assign_arrival_steps(
        spark,
        "page_view_events",
        first_batch,
        [make_event(at(2), page="Home"), first_batch[0]],
    )
    expected = [
        (1, at(1, 23, 30), at(2, 0, 30), 3, 2),
        (1, at(2, 1, 0, 0.001), at(2, 1, 0, 0.001), 1, 1),
    ]
    assert_rows_equal(
        run_with_crash_recovery(ActivityPeriods(warehouse), views), expected
    )


def test_activity_period_extended_past_midnight_leaves_no_stale_row(spark, warehouse):
    views = assign_arrival_steps(
        spark,
        "page_view_events",
        [make_event(at(1, 23, 50))],
        [make_event(at(2, 0, 10))],
    )
    assert_rows_equal(
        run_with_crash_recovery(ActivityPeriods(warehouse), views),
        [(1, at(1, 23, 50), at(2, 0, 10), 2, 2)],
    )


def test_log_is_compacted_between_batches_and_replay_stays_idempotent(spark, warehouse):
    first_batch, second_batch = (
        [make_event(at(1, hour, minute)) for hour in (2, 9)] for minute in (0, 10)
    )
    views = assign_arrival_steps(
        spark,
        "page_view_events",
        first_batch,
        second_batch,
        [first_batch[0], make_event(at(1, 9, 35)), make_event(at(1, 10))],
    )
    job = ActivityPeriods(warehouse)
    job.batches_per_compaction = 2
    expected = [(1, at(1, 2), at(1, 2, 10), 2, 2), (1, at(1, 9), at(1, 10), 4, 4)]
    assert_rows_equal(run_with_crash_recovery(job, views, steps=3), expected)
    log = warehouse.table(job.VIEWS)
    assert log.read().count() == 6
    assert sorted(
        file.parent.name == "delivery=compacted" for file in list_parquet_files(log)
    ) == [False, False, True, True]


@pytest.mark.parametrize(
    "kind", [DeduplicatedPlays, TrendingSongs, LoginToPlay, FailedLoginAlerts]
)
def test_log_compaction_does_not_change_job_results(spark, warehouse, kind):
    steps = [
        [
            make_event(at(1, 2, 30, second), success=second == 0)
            for second in range(batch_size)
        ]
        for batch_size in (2, 3, 5)
    ]
    replay = Replay(
        [assign_arrival_steps(spark, topic.name, *steps) for topic in kind.topics],
        steps=3,
    )
    compacting_job = kind(warehouse)
    single_batch_job = kind(Warehouse.scratch(spark))
    compacting_job.batches_per_compaction = 2
    compacting_job.replay(replay)
    single_batch_job.catch_up(*replay.streams(2))
    assert_rows_equal(compacting_job.result(), single_batch_job.result())
    assert [len(list_parquet_files(warehouse.table(spec))) for spec in kind.logs] == [2]


@pytest.mark.parametrize(
    "kind",
    [DeduplicatedPlays, TrendingSongs, ActivityPeriods, LoginToPlay, FailedLoginAlerts],
)
def test_batch_skips_files_from_earlier_hours_of_same_day(spark, warehouse, kind):
    steps = [
        [
            make_event(at(1, hour, 30, second), success=second == 0)
            for second in range(4)
        ]
        for hour in (2, 9)
    ]
    replay = Replay(
        [assign_arrival_steps(spark, topic.name, *steps) for topic in kind.topics],
        steps=2,
    )
    job = kind(warehouse)
    job.catch_up(*replay.streams(0))
    rows_per_step = job.result().count()
    with unreadable(Path(warehouse.root).rglob("*.parquet")):
        job.catch_up(*replay.streams(1))
    assert job.result().count() == 2 * rows_per_step > 0


def test_logins_and_plays_join_regardless_of_arrival_order(spark, warehouse):
    logins = [
        make_event(at(1, 23, 55), session_id=session, success=True)
        for session in (1, 2, 3)
    ]
    plays = [
        make_event(at(2, 0, 5)),
        make_event(at(1, 23, 55), session_id=2),
        make_event(at(2, 0, 5, 0.001), session_id=3),
    ]
    matches = run_with_crash_recovery(
        LoginToPlay(warehouse),
        assign_arrival_steps(spark, "auth_events", logins[:1], logins[1:]),
        assign_arrival_steps(spark, "listen_events", plays[1:], plays[:1]),
    )
    assert_rows_equal(
        matches.select("session_id", "wait_seconds", "plays"),
        [(1, 600.0, 1), (2, 0.0, 1), (3, None, 0)],
    )


def test_late_failed_login_triggers_alert_on_subsequent_failure(spark, warehouse):
    late_failure, *on_time_failures = (
        make_event(at(1, 0, minute), success=False) for minute in (1, 2, 5, 7)
    )
    alerts = run_with_crash_recovery(
        FailedLoginAlerts(warehouse),
        assign_arrival_steps(
            spark, "auth_events", on_time_failures, [late_failure, late_failure]
        ),
    )
    assert_rows_equal(alerts, [(1, at(1, 0, 5), at(1, 0, 1), 3)])


def test_late_sample_is_appended_to_history_without_overwriting_latest_value(
    spark, warehouse
):
    first_batch = [
        sample("up", at(1, 0, 9), 1, a="1", b="2"),
        sample("stale", at(1, 0, 4), 1),
    ]
    late_batch = [
        sample("up", at(1, 0, 8), 7, b="2", a="1"),
        sample("up", at(1, 0, 10), float("nan"), a="1", b="2"),
    ]
    latest_metrics = run_with_crash_recovery(
        LatestMetrics(warehouse),
        assign_arrival_steps(spark, "metric_samples", first_batch, late_batch),
    )
    assert_rows_equal(latest_metrics, [("up", "a=1,b=2", at(1, 0, 9), 1.0)])
    history = warehouse.table(METRIC_HISTORY)
    assert history.read().count() == 3
    assert cli.main(["compact", "-w", warehouse.root, "--samples"]) == 0
    assert (history.read().count(), len(list_parquet_files(history))) == (3, 1)


def test_each_partition_keeps_its_watermark_across_restarts(spark, warehouse):
    first_batch = [make_message(0, {"ts": at(1, 0, 1, 5)})]
    second_batch = [
        make_message(offset, {"ts": at(1, 0, 1, ms / 1000)})
        for offset, ms in ((1, 1), (2, 0), (3, -1))
    ]
    messages = assign_arrival_steps(
        spark,
        "topic_messages",
        first_batch,
        [*second_batch, make_message(9, {"ts": at(1)}, partition=1)],
    )
    late_messages = run_with_crash_recovery(LateMessages(warehouse), messages)
    assert_rows_equal(
        late_messages.select("msg_offset", "behind_ms", "missed_window"),
        [(2, 0, False), (3, 1, True)],
    )


def test_closed_minute_window_keeps_on_time_count_and_tracks_late_rows(
    spark, warehouse
):
    first_batch = [
        make_event(at(1)),
        make_event(at(1, 0, 1)),
        make_event(at(1, 0, 2, 4.999)),
    ]
    plays = assign_arrival_steps(
        spark,
        "listen_events",
        first_batch,
        [make_event(at(1, second=59.999)), make_event(at(1, 0, 1, 30))],
    )
    job = MinuteCounts(warehouse)
    closed_windows = [("plays", at(1), 2, 1, 1)]
    assert_rows_equal(
        run_with_crash_recovery(job, plays.withColumn("topic", F.lit("plays"))),
        closed_windows,
    )
    job.finish()
    assert_rows_equal(
        job.result(),
        [
            *closed_windows,
            ("plays", at(1, 0, 1), 2, 2, 0),
            ("plays", at(1, 0, 2), 1, 1, 0),
        ],
    )


def test_minute_counts_account_for_every_row(spark, data_dir):
    arrivals = {
        row[:2]: row[2:]
        for row in get_expected_rows(connect(data_dir), "minute_arrivals")
    }
    minute_counts = queries.stream_minute_counts(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in minute_counts],
        [(*key, events) for key, (events, _) in arrivals.items()],
    )
    assert all(
        row.on_time + row.late == row.events and 0 <= row.late <= arrivals[row[:2]][1]
        for row in minute_counts
    )
    assert any(row.late for row in minute_counts)


def test_live_recommendations_exclude_played_songs_and_cover_new_users(
    spark, warehouse
):
    songs = [
        {"song_id": title, "artist_name": "Oda", "title": title} for title in "ABC"
    ]
    history = [
        make_event(at(1), user_id=user, song=song)
        for user, song in [(1, "A"), (2, "B"), (2, "C"), (4, "A")]
    ]
    prepare_serving(
        warehouse,
        frame(spark, "listen_events", history),
        dim_songs(frame(spark, "songs", songs)),
    )
    second_batch = [
        make_event(at(3), user_id=3, song="C"),
        make_event(at(3), user_id=2, song="A"),
    ]
    plays = assign_arrival_steps(
        spark, "listen_events", [make_event(at(2), song="B")], second_batch
    )
    recommendations = run_with_crash_recovery(LiveRecommendations(warehouse), plays)
    assert_rows_equal(
        recommendations.select("user_id", "song_id"),
        [(1, "C"), (3, "A"), (3, "B"), (4, "B"), (4, "C")],
    )
    history_table = warehouse.table(LISTENING_HISTORY)
    history_table.compact()
    assert_rows_equal(
        history_table.read().groupBy("user_id").count(),
        [(1, 2), (2, 3), (3, 1), (4, 1)],
    )
