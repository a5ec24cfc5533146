"""Tests for the ML models, evaluated on holdout periods."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, connect, get_expected_rows
from tests.rows import at, make_event, frame
from tunelake.plans.learning import churn, forecast, queries, recommender, segments
from tunelake.plans.warehouse.dimensions import dim_songs
from tunelake.sources.tables import read_table, read_tables


def split_songs_by_user(data_dir):
    """Return each user's played songs, split into the training period and the final holdout week."""
    train_songs = defaultdict(set)
    test_songs = defaultdict(set)
    for user, song, held_out in get_expected_rows(connect(data_dir), "heard_songs"):
        (test_songs if held_out else train_songs)[user].add(song)
    return dict(train_songs), test_songs


def validate_recommendations(rows, train_songs):
    """Assert that recommendations are complete, ranked and not already played, then return the song IDs per user."""
    catalogue = set().union(*train_songs.values())
    rows_by_user = defaultdict(list)
    for row in sorted(rows):
        rows_by_user[row.user_id].append(row)
    assert rows_by_user.keys() == train_songs.keys()
    for user, user_rows in rows_by_user.items():
        _, ranks, songs, scores = map(list, zip(*user_rows))
        assert ranks == list(range(1, min(10, len(catalogue - train_songs[user])) + 1))
        assert len(set(songs) & catalogue - train_songs[user]) == len(songs)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {
        user: {row.song_id for row in user_rows}
        for user, user_rows in rows_by_user.items()
    }


def test_recommendations_have_comparable_hit_rate_and_higher_coverage_than_baseline(
    spark, warehouse, large_dir
):
    plays, songs = read_tables(spark, large_dir, "listen_events", "songs").values()
    report = recommender.recommend_and_score(warehouse, plays, dim_songs(songs))
    train_songs, test_songs = split_songs_by_user(large_dir)
    recommendations = validate_recommendations(
        warehouse.table(recommender.RECOMMENDATIONS).read().collect(), train_songs
    )

    listener_counts = Counter(
        song for played in train_songs.values() for song in played
    )
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline = {
        user: set(islice((song for song in popular_songs if song not in played), 10))
        for user, played in train_songs.items()
    }
    relevant = {
        user: new_songs
        for user in train_songs
        if (
            new_songs := (test_songs[user] - train_songs[user]) & listener_counts.keys()
        )
    }
    hit_rate, baseline_hit_rate = (
        np.mean([bool(relevant[user] & recs[user]) for user in relevant])
        for recs in (recommendations, baseline)
    )
    assert report == pytest.approx(
        {
            "test_users": len(relevant),
            "hit_rate": hit_rate,
            "baseline_hit_rate": baseline_hit_rate,
        }
    )
    assert len(relevant) >= 200 and hit_rate >= 0.9 * baseline_hit_rate
    assert len(set().union(*recommendations.values())) > len(
        set().union(*baseline.values())
    )


def test_recommendations_on_edge_case_data(spark, odd_dir):
    validate_recommendations(
        queries.song_recommendations(spark, odd_dir).collect(),
        split_songs_by_user(odd_dir)[0],
    )


@pytest.mark.parametrize("history_days", [365, 27])
def test_churn_scores_separate_churned_from_retained_users(
    spark, warehouse, large_dir, history_days
):
    views = read_table(spark, large_dir, "page_view_events")
    start = views.agg(F.max("ts")).first()[0] - timedelta(days=history_days)
    report = churn.predict_and_score(warehouse, views.where(F.col("ts") > start))
    scored = warehouse.table(churn.CHURN_SCORES).read().collect()
    churned_scores, retained_scores = (
        [row.churn_score for row in scored if row.churned == label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(churned_scores, retained_scores)).mean() + 1) / 2
    assert min(len(churned_scores), len(retained_scores)) >= 100 and auc >= 0.65
    assert report["area_under_roc"] == pytest.approx(auc, abs=1e-3)


def test_churn_outcomes(spark, data_dir):
    scored = queries.listener_churn_scores(spark, data_dir).collect()
    assert_rows_equal(
        [row[:-1] for row in scored],
        get_expected_rows(connect(data_dir), "churn_outcomes"),
    )
    assert all(0 <= row.churn_score <= 1 for row in scored)


def test_churn_scores_ignore_events_after_cutoff(spark, medium_dir):
    views = read_table(spark, medium_dir, "page_view_events").dropna(subset=["user_id"])
    max_ts = views.agg(F.max("ts")).first()[0]
    truncated_views = views.where(
        (F.col("ts") <= max_ts - timedelta(days=14)) | (F.col("ts") == max_ts)
    )
    assert_rows_equal(
        churn.churn_scores(truncated_views).drop("churned"),
        churn.churn_scores(views).drop("churned"),
    )


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    profiles = queries.listener_segments(spark, large_dir).toPandas()
    features = profiles.filter(like="mean_")
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(profiles["segment"]).mean()
    assert list(centroids.index) == list(range(8))
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[np.arange(len(scaled_features)), profiles["segment"]]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.9
    assert assigned_distances.sum() <= 0.4 * (scaled_features**2).to_numpy().sum()


def test_segment_profiles(spark, data_dir):
    profiles = queries.listener_segments(spark, data_dir).collect()
    assert_rows_equal(
        [row[:-1] for row in profiles],
        get_expected_rows(connect(data_dir), "listener_profiles"),
    )
    assert {row.segment for row in profiles} <= set(range(8))


@pytest.mark.parametrize("listeners", [1, 2])
def test_fewer_listeners_than_segments(spark, listeners):
    song = {"artist_name": "Oda", "loudness": -5.0, "duration": 100.0}
    songs = [
        song | {"song_id": f"S{user}", "title": str(user), "tempo": 90.0 + user}
        for user in range(listeners)
    ]
    plays = [
        make_event(at(1), user_id=user, song=str(user)) for user in range(listeners)
    ]
    actual = segments.listener_segments(
        frame(spark, "listen_events", plays), dim_songs(frame(spark, "songs", songs))
    )
    assert len({row.segment for row in actual.collect()}) == listeners


def test_forecast_outperforms_mean_baseline(spark, warehouse, large_dir):
    report = forecast.forecast_and_score(
        warehouse, **read_tables(spark, large_dir, "listen_events", "state_codes")
    )
    hourly = (
        warehouse.table(forecast.FORECASTS)
        .read()
        .toPandas()
        .groupby("event_hour")[["plays", "forecast"]]
        .sum()
    )
    start = hourly.index.min()
    history = [
        (hour, plays)
        for _, hour, plays in get_expected_rows(connect(large_dir), "state_hour_plays")
        if hour < start
    ]
    mean_plays = sum(plays for _, plays in history) / (
        (start - min(history)[0]) / timedelta(hours=1)
    )
    mae, baseline_mae = (
        (hourly["plays"] - prediction).abs().mean()
        for prediction in (hourly["forecast"], mean_plays)
    )
    assert report == pytest.approx({"error": mae, "baseline_error": baseline_mae})
    assert hourly["plays"].sum() >= 5000 and mae <= 0.8 * baseline_mae


def test_forecast_covers_every_known_state_and_hour(spark, data_dir):
    forecasts = queries.hourly_plays_forecast(spark, data_dir).collect()
    assert_rows_equal(
        [row[:-1] for row in forecasts],
        get_expected_rows(connect(data_dir), "last_week_plays"),
    )
    assert all(0 <= row.forecast < math.inf for row in forecasts)


def test_forecast_has_no_leakage_from_holdout_week(spark):
    def run_forecast(plays):
        states = frame(
            spark, "state_codes", [{"state_code": "AB", "state_name": "Abland"}]
        )
        return forecast.forecast_last_week(
            frame(spark, "listen_events", plays), states
        ).drop("plays")

    history = [make_event(at(day, day % 3)) for day in range(1, 21)]
    assert_rows_equal(
        run_forecast(history + [make_event(at(18, 7, minute)) for minute in range(50)]),
        run_forecast(history),
    )
