"""Listener segmentation based on the audio features of played songs."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.execution import materialize_with_metrics
from tunelake.functions.numbers import is_finite
from tunelake.plans.warehouse.facts import with_catalogue_names

AUDIO_FEATURES = ("tempo", "loudness", "duration")


def listener_segments(
    listen_events: DataFrame, dim_songs: DataFrame, segments: int = 8, seed: int = 1
) -> DataFrame:
    """Average audio features over each user's distinct songs and assign a k-means ``segment`` on the standardised means."""
    valid_songs = dim_songs.filter(
        F.least(
            *(
                F.coalesce(is_finite(feature), F.lit(False))
                for feature in AUDIO_FEATURES
            )
        )
    )
    user_songs = (
        with_catalogue_names(listen_events)
        .select("user_id", "artist_name", "title")
        .dropna()
        .distinct()
    )
    mean_columns = [f"mean_{feature}" for feature in AUDIO_FEATURES]
    profiles, metrics = materialize_with_metrics(
        user_songs.join(valid_songs, ["artist_name", "title"])
        .groupBy("user_id")
        .agg(
            *(
                F.avg(feature).alias(column)
                for feature, column in zip(AUDIO_FEATURES, mean_columns)
            )
        ),
        **{
            column: F.struct(F.avg(column), F.stddev_pop(column))
            for column in mean_columns
        },
    )
    scaling_stats = {
        column: metrics[column]
        for column in mean_columns
        if metrics[column] and metrics[column][1]
    }
    if not scaling_stats:
        return profiles.withColumn("segment", F.lit(0))
    standardised = F.array(
        *(
            (F.col(column) - mean) / stddev
            for column, (mean, stddev) in scaling_stats.items()
        )
    )
    features_df = profiles.withColumn("features", array_to_vector(standardised))
    model = KMeans(
        k=segments, seed=seed, maxIter=30, tol=1e-2, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
