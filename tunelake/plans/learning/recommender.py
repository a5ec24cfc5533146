"""Song recommendations from learned taste clusters.

Users are clustered into a few *tastes* by the artists that they play, using a multinomial mixture model.
Each cluster ranks all songs by their popularity within it, and a user is recommended the top songs of
their cluster that they haven't heard. For a user who has heard h songs, the top ten unheard songs are
within the first h + 10, so the results are exact without scoring any user against the whole catalogue.

Throughout this module, ``history`` holds distinct rows of user_id, song_id and artist_name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.execution import (
    materialize,
    materialize_with_metrics,
    release_materialized,
    run_concurrently,
)
from tunelake.functions.clock import DAY, instant
from tunelake.functions.nulls import filled
from tunelake.operators.combine import join_aggregate, repeat_rows
from tunelake.operators.ordered import with_position
from tunelake.operators.ranking import top_n_per_key
from tunelake.plans.learning.scores import report_scores
from tunelake.plans.warehouse.facts import with_catalogue_names
from tunelake.schemas import columns
from tunelake.sinks.changes import KeyedSpec
from tunelake.sinks.tables import Warehouse

RECOMMENDATIONS_PER_USER = 10
TASTE_CLUSTERS = range(8)
EM_ITERATIONS = 5

# Pseudo-counts that smooth each cluster's artist and song distributions towards global popularity.
ARTIST_SMOOTHING, SONG_SMOOTHING = 300, 1000

RECOMMENDATIONS = KeyedSpec(
    "serving",
    "recommendations",
    columns("user_id bigint, rank int, song_id string, score double"),
    key=("user_id",),
)


@dataclass(frozen=True)
class TasteModel:
    """A fitted taste cluster model.

    Attributes:
        artists: Each artist's log-likelihood ``fit_N`` per cluster.
        listeners: The cluster assigned to each user in the training data.
        shelves: The song ranking of each cluster.
    """

    artists: DataFrame
    listeners: DataFrame
    shelves: DataFrame


def _exprs_per_taste(template: str, totals: Sequence[float] = ()) -> list[Column]:
    """Build one SQL expression per cluster, substituting its index for ``{k}`` and its entry of ``totals`` for ``{total}``."""
    return [
        F.expr(template.format(k=k, total=f"double({total})"))
        for k, total in zip_longest(TASTE_CLUSTERS, totals)
    ]


def _argmax_taste(scores: list[Column]) -> Column:
    return (
        (F.array_position(F.array(*scores), F.greatest(*scores)) - 1)
        .cast("int")
        .alias("taste")
    )


def match_plays_to_catalogue(
    listen_events: DataFrame, dim_songs: DataFrame
) -> DataFrame:
    """Return the plays of known users and songs, using the same join keys as the fact table."""
    plays = with_catalogue_names(listen_events.filter(filled("user_id", "ts")))
    return plays.join(dim_songs, ["artist_name", "title"]).select(
        "user_id", "ts", "song_id", "artist_name"
    )


def _update_memberships(
    weighted_user_artists: DataFrame, artist_counts: DataFrame, totals: Sequence[float]
) -> DataFrame:
    """Recompute each user's membership weights as the normalised likelihood of their artists under each cluster.

    A user's own weight is excluded (leave-one-out), or rare artists would lock them into their initial cluster.
    """
    log_likelihood_template = (
        "sum(ln((in_{k} - w_{k} + prior) / ({total} - w_{k} * artists))) AS fit_{k}"
    )
    return (
        join_aggregate(weighted_user_artists, artist_counts, ["artist_name"])
        .groupBy("user_id", "artists")
        .agg(*_exprs_per_taste(log_likelihood_template, totals))
        .withColumn("best", F.greatest(*_exprs_per_taste("fit_{k}")))
        .withColumn("all_odds", sum(_exprs_per_taste("exp(fit_{k} - best)")))
        .select(
            "user_id",
            "artists",
            *_exprs_per_taste("exp(fit_{k} - best) / all_odds AS w_{k}"),
        )
    )


def _fit_memberships(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit user membership weights ``w_N`` and artist log-likelihoods ``fit_N`` by expectation maximisation."""
    user_artists, metrics = materialize_with_metrics(
        history.select("user_id", "artist_name").distinct(), rows=F.count("*")
    )
    prior = (F.count("*") * (ARTIST_SMOOTHING / (metrics["rows"] or 1))).alias("prior")
    weights = (
        user_artists.groupBy("user_id")
        .agg(F.count("*").alias("artists"))
        .withColumn("start", F.pmod(F.xxhash64("user_id"), F.lit(len(TASTE_CLUSTERS))))
        .select("user_id", "artists", *_exprs_per_taste("double(start = {k}) AS w_{k}"))
    )
    cluster_sizes = F.array(*_exprs_per_taste("coalesce(sum(w_{k} * artists), 0)"))
    previous_weights = []
    for _ in range(EM_ITERATIONS):
        weights, metrics = materialize_with_metrics(weights, sizes=cluster_sizes)
        release_materialized(*previous_weights)
        previous_weights = [weights]
        totals = [size + ARTIST_SMOOTHING for size in metrics["sizes"]]
        weighted_user_artists = user_artists.join(weights, "user_id")
        artist_counts = weighted_user_artists.groupBy("artist_name").agg(
            prior, *_exprs_per_taste("sum(w_{k}) AS in_{k}")
        )
        weights = _update_memberships(weighted_user_artists, artist_counts, totals)
    return weights, artist_counts.select(
        "artist_name",
        *_exprs_per_taste("ln((in_{k} + prior) / {total}) AS fit_{k}", totals),
    )


def _rank_songs_per_taste(song_scores: DataFrame) -> DataFrame:
    """Add each song's ``position`` within its cluster, ordered by descending score."""
    return materialize(
        with_position(song_scores, ["taste"], [F.desc("score"), "song_id"])
    )


def train(history: DataFrame) -> TasteModel:
    """Fit the taste model. A song's score in a cluster is its smoothed share of that cluster's listens."""
    weights, artist_log_likelihoods = _fit_memberships(history)
    user_tastes = materialize(
        weights.select("user_id", _argmax_taste(_exprs_per_taste("w_{k}")))
    )
    listens = (
        history.select("user_id", "song_id").distinct().join(user_tastes, "user_id")
    )
    song_counts, metrics = materialize_with_metrics(
        listens.groupBy("song_id").agg(
            F.count("*").alias("listeners"),
            *_exprs_per_taste("count_if(taste = {k}) AS in_{k}"),
        ),
        sizes=F.array(*_exprs_per_taste("coalesce(sum(in_{k}), 0)")),
    )
    counts_with_prior = song_counts.withColumn(
        "prior", F.col("listeners") * (SONG_SMOOTHING / (sum(metrics["sizes"]) or 1))
    )
    scores = _exprs_per_taste(
        "(in_{k} + prior) / {total}",
        [size + SONG_SMOOTHING for size in metrics["sizes"]],
    )
    rankings = _rank_songs_per_taste(
        counts_with_prior.select(
            "song_id", F.posexplode(F.array(*scores)).alias("taste", "score")
        )
    )
    return TasteModel(artist_log_likelihoods, user_tastes, rankings)


def assign_tastes(history: DataFrame, artist_log_likelihoods: DataFrame) -> DataFrame:
    """Assign each user the maximum-likelihood cluster for their artists. Used for new users and changed histories."""
    log_likelihoods = (
        history.select("user_id", "artist_name")
        .distinct()
        .join(artist_log_likelihoods, "artist_name", "left")
    )
    return log_likelihoods.groupBy("user_id").agg(
        _argmax_taste(_exprs_per_taste("coalesce(sum(fit_{k}), 0)"))
    )


def recommend_unheard_songs(
    rankings: DataFrame, user_tastes: DataFrame, history: DataFrame
) -> DataFrame:
    """For each user in ``user_tastes`` (user_id, taste), return their cluster's top songs that they haven't heard."""
    history_sizes = user_tastes.join(history.groupBy("user_id").count(), "user_id")
    candidates = repeat_rows(
        history_sizes, F.col("count") + RECOMMENDATIONS_PER_USER, "position"
    ).join(rankings, ["taste", "position"])
    unheard = candidates.join(history, ["user_id", "song_id"], "left_anti")
    return top_n_per_key(
        unheard, ["user_id"], ["position"], RECOMMENDATIONS_PER_USER
    ).select(*RECOMMENDATIONS.columns)


def recommend_popular_songs(history: DataFrame) -> DataFrame:
    """Return the popularity baseline: each user's unheard songs with the most listeners."""
    global_taste = F.lit(0).alias("taste")
    ranking = _rank_songs_per_taste(
        history.groupBy("song_id").agg(
            global_taste, F.count_distinct("user_id").alias("score")
        )
    )
    return recommend_unheard_songs(
        ranking, history.select("user_id", global_taste).distinct(), history
    )


def compute_hit_rates(
    history: DataFrame, held_out: DataFrame, **recommendation_sets: DataFrame
) -> DataFrame:
    """Compute the hit rate of each of ``recommendation_sets`` on the held-out plays.

    A held-out play is relevant if its user and song both appear in ``history`` but the song is new to that user.
    The hit rate is the share of users with relevant plays who were recommended at least one of those songs.
    """
    join_keys = ["user_id", "song_id"]
    relevant = (
        held_out.select(join_keys).distinct().join(history, join_keys, "left_anti")
    )
    relevant = join_aggregate(
        relevant, history.select("song_id").distinct(), ["song_id"], "left_semi"
    )
    for name, recommendations in recommendation_sets.items():
        relevant = relevant.join(
            recommendations.select(*join_keys, F.lit(1).alias(name)), join_keys, "left"
        )
    user_hits = relevant.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in recommendation_sets)
    )
    hit_rates = [
        F.try_divide(F.count(name), F.count("*")).alias(name)
        for name in recommendation_sets
    ]
    known_user_hits = user_hits.join(
        history.select("user_id").distinct(), "user_id", "left_semi"
    )
    return known_user_hits.agg(F.count("*").alias("test_users"), *hit_rates)


def recommend_and_score(
    warehouse: Warehouse,
    listen_events: DataFrame,
    dim_songs: DataFrame,
    held_out_days: int = 7,
) -> dict[str, float | None]:
    """Train on all but the last ``held_out_days``, overwrite the serving table, and report held-out hit rates."""
    max_ts_micros = listen_events.agg(F.unix_micros(F.max("ts"))).first()[0] or 0
    is_training = F.col("ts") <= instant(max_ts_micros - held_out_days * DAY)
    plays = materialize(
        match_plays_to_catalogue(listen_events, dim_songs)
        .withColumn("known", is_training)
        .drop("ts")
        .distinct()
    )
    history = plays.filter("known").drop("known")
    model, baseline = run_concurrently(
        warehouse.spark,
        lambda: train(history),
        lambda: materialize(recommend_popular_songs(history)),
    )
    table = warehouse.table(RECOMMENDATIONS)
    table.replace(recommend_unheard_songs(model.shelves, model.listeners, history))
    hit_rates = compute_hit_rates(
        history,
        plays.filter("NOT known"),
        hit_rate=table.read(),
        baseline_hit_rate=baseline,
    )
    return report_scores(warehouse, "recommendations", hit_rates)
