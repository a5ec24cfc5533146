"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

from tests.compare import assert_rows_equal, connect, get_expected_rows
from tests.rows import at, make_event, frame
from tunelake.plans.dashboard import estimates
from tunelake.plans.dashboard import queries as dashboard
from tunelake.plans.monitoring import queries as monitoring


def assert_close_counts(estimated, exact):
    """Assert that rows match except for the last column, an approximate distinct count.

    All counts must be within 15% of the exact value and 95% of them within 5%, with extra tolerance for small counts.
    """
    assert_rows_equal([row[:-1] for row in estimated], [row[:-1] for row in exact])
    exact_counts = {row[:-1]: row[-1] for row in exact}
    errors = [
        (abs(row[-1] - exact_counts[row[:-1]]), exact_counts[row[:-1]])
        for row in estimated
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 1) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_artist_listeners(spark, data_dir):
    estimated = dashboard.approx_artist_listeners(spark, data_dir).collect()
    assert_close_counts(
        estimated, get_expected_rows(connect(data_dir), "exact_artist_listeners")
    )


def test_artist_listeners_when_cardinality_exceeds_sketch_size(spark):
    plays_df = spark.range(600_000).selectExpr("'Oda' AS artist", "id div 2 AS user_id")
    assert_close_counts(
        estimates.artist_listeners(plays_df).collect(), [("Oda", 600_000, 300_000)]
    )


def test_active_users_rollup(spark, data_dir):
    estimated = dashboard.approx_active_users_rollup(spark, data_dir).collect()
    assert_close_counts(
        estimated, get_expected_rows(connect(data_dir), "exact_active_users")
    )


def test_reprocessing_a_day_overwrites_only_its_sketch(spark, warehouse):
    def store_sketches(*page_views):
        estimates.store_user_sketches(
            warehouse, frame(spark, "page_view_events", page_views)
        )

    store_sketches(make_event(at(6)), make_event(at(7)))
    store_sketches(make_event(at(7)), make_event(at(7), user_id=2))
    rollup_df = estimates.roll_up_users(warehouse.table(estimates.USER_SKETCHES).read())
    assert_rows_equal(
        rollup_df.filter("grain = 'week'"), [("free", "week", at(6).date(), 3, 2)]
    )


def test_heavy_songs(spark, data_dir):
    exact = get_expected_rows(connect(data_dir), "exact_song_plays")
    heavy_hitters = [
        (artist, song, plays, total)
        for artist, song, plays, total in exact
        if plays * 200 >= total
    ]
    assert heavy_hitters
    assert_rows_equal(dashboard.approx_heavy_songs(spark, data_dir), heavy_hitters)


def test_heavy_hitter_is_not_evicted_by_long_tail(spark):
    plays_df = spark.range(40_000, numPartitions=3).selectExpr(
        "'Oda' AS artist", "string(greatest(id, 199)) AS song"
    )
    assert_rows_equal(estimates.heavy_songs(plays_df), [("Oda", "199", 200, 40_000)])


def test_latency_percentiles(spark, data_dir):
    latencies = defaultdict(list)
    for topic, processed_time, latency in get_expected_rows(
        connect(data_dir), "event_latencies"
    ):
        latencies[
            topic, processed_time.replace(minute=0, second=0, microsecond=0)
        ].append(latency)
    estimated = monitoring.approx_latency_percentiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in estimated],
        [(*group, len(values)) for group, values in latencies.items()],
    )
    for topic, hour, event_count, *percentiles in estimated:
        assert percentiles == sorted(percentiles)
        sorted_latencies = sorted(latencies[topic, hour])
        for quantile, value in zip((0.50, 0.95, 0.99), percentiles):
            min_rank = bisect_left(sorted_latencies, value) + 1
            max_rank = bisect_right(sorted_latencies, value)
            tolerance = event_count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * event_count
                <= max_rank + tolerance
            )
