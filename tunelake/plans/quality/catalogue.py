"""Data quality audits of the song catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.execution import map_concurrently, materialize
from tunelake.functions.nulls import filled
from tunelake.functions.text import clean_name, normalize_name
from tunelake.operators.combine import join_aggregate
from tunelake.operators.fuzzy import fuzzy_join
from tunelake.operators.graph import connected_components
from tunelake.plans.warehouse.facts import with_catalogue_names

_NORMALISED_NAME_COLUMNS = ["folded_artist", "folded_title"]


def _with_normalised_names(songs: DataFrame) -> DataFrame:
    return songs.withColumns(
        {
            "folded_artist": normalize_name("artist_name"),
            "folded_title": normalize_name("title"),
        }
    )


def _explode_blocking_keys(songs: DataFrame, fuzzy_column: str) -> DataFrame:
    """Emit two rows per song: one with the artist as blocking key (``exact``) and the title to fuzzy-match, and the reverse."""
    blocking_variants = F.expr(
        "stack(2, true, folded_artist, folded_title, false, folded_title, folded_artist)"
    )
    return songs.select(
        "*", blocking_variants.alias("by_artist", "exact", fuzzy_column)
    ).drop(*_NORMALISED_NAME_COLUMNS)


def song_suggestions(
    listen_events: DataFrame, dim_songs: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return played songs that are missing from the song dimension, each with its closest fuzzy match, if any.

    An entry matches if, ignoring case and surrounding spaces, either artist or title is equal and the other
    is within an edit distance of ``max_edits``. Ties are broken by artist, then title, in ascending order.
    """
    plays = with_catalogue_names(listen_events.filter(filled("artist", "song")))
    play_counts = plays.groupBy("artist_name", "title").agg(F.count("*").alias("plays"))
    unmatched = _with_normalised_names(
        play_counts.join(dim_songs, ["artist_name", "title"], "left_anti")
    )
    first_entry = F.min(F.struct("artist_name", "title", "song_id")).alias("entry")
    deduplicated_catalogue = (
        _with_normalised_names(dim_songs)
        .groupBy(_NORMALISED_NAME_COLUMNS)
        .agg(first_entry)
    )
    unmatched_songs, catalogue_entries = map_concurrently(
        dim_songs.sparkSession, materialize, [unmatched, deduplicated_catalogue]
    )
    probes = _explode_blocking_keys(
        unmatched_songs.select(_NORMALISED_NAME_COLUMNS).distinct(), "text"
    )
    best_matches = (
        fuzzy_join(
            probes,
            _explode_blocking_keys(catalogue_entries, "entry_text"),
            ["by_artist", "exact"],
            max_edits,
        )
        .selectExpr(
            "*",
            "if(by_artist, exact, text) AS folded_artist",
            "if(by_artist, text, exact) AS folded_title",
        )
        .groupBy(_NORMALISED_NAME_COLUMNS)
        .agg(F.min(F.struct("distance", "entry.*")).alias("best"))
    )
    return unmatched_songs.join(
        best_matches, _NORMALISED_NAME_COLUMNS, "left"
    ).selectExpr(
        "artist_name AS artist",
        "title AS song",
        "plays",
        "best.song_id AS suggested_song_id",
        "best.artist_name AS suggested_artist",
        "best.title AS suggested_title",
        "best.distance",
    )


def duplicate_clusters(songs: DataFrame) -> DataFrame:
    """Return every song id with the id (minimum song id) and size of its duplicate cluster.

    Ids are linked if they share an artist and title, ignoring quotes, case and surrounding spaces, and clusters
    are the connected components. One edge from each id to the minimum id with the same name is sufficient.
    """
    cleaned = songs.withColumns(
        {name: clean_name(name) for name in ("artist_name", "title")}
    )
    normalised = (
        _with_normalised_names(cleaned)
        .filter("folded_artist <> '' AND folded_title <> ''")
        .select("song_id", *_NORMALISED_NAME_COLUMNS)
    )
    id_bounds = normalised.groupBy(_NORMALISED_NAME_COLUMNS).agg(
        F.min("song_id").alias("target"), F.max("song_id").alias("greatest")
    )
    edges = join_aggregate(
        normalised.withColumnRenamed("song_id", "source"),
        id_bounds.filter("target < greatest"),
        _NORMALISED_NAME_COLUMNS,
    )
    components = connected_components(edges).toDF("song_id", "cluster_id")
    duplicate_counts = components.groupBy("cluster_id").agg(
        F.count("*").alias("joined")
    )
    clustered = songs.select("song_id").distinct().join(components, "song_id", "left")
    labelled = clustered.withColumn("cluster_id", F.coalesce("cluster_id", "song_id"))
    return join_aggregate(
        labelled, duplicate_counts, ["cluster_id"], "left"
    ).selectExpr("song_id", "cluster_id", "1 + coalesce(joined, 0) AS cluster_size")
