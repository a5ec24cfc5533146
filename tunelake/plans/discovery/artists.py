"""Artist similarity and ranking derived from listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.execution import materialize
from tunelake.functions.nulls import filled
from tunelake.functions.text import clean_name
from tunelake.operators.cooccurrence import find_top_neighbours
from tunelake.operators.graph import page_rank
from tunelake.operators.ordered import with_next, with_stretch


def _session_plays(listen_events: DataFrame) -> DataFrame:
    plays = listen_events.select(
        "session_id", "ts", clean_name("artist").alias("artist")
    )
    return plays.filter("session_id IS NOT NULL AND artist <> ''")


def similar_artists(
    listen_events: DataFrame, limit: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Return each artist's top neighbours by session co-occurrence, with the Jaccard similarity of their sessions."""
    basket_items = _session_plays(listen_events).selectExpr(
        "session_id AS basket", "artist AS item"
    )
    neighbours = find_top_neighbours(basket_items, limit, min_sessions)
    return neighbours.withColumnsRenamed(
        {"item": "artist", "shared": "shared_sessions"}
    )


def flow_rank(listen_events: DataFrame) -> DataFrame:
    """Compute artist PageRank over transitions between consecutive plays. ``inflow`` counts incoming transitions."""
    plays = with_stretch(
        _session_plays(listen_events).filter(filled("ts")), ["session_id"]
    ).distinct()
    transitions = materialize(
        with_next(plays, ["session_id"], ["ts", "artist"], F.col("stretch"), ["artist"])
        .groupBy(
            F.col("artist").alias("source"),
            F.nullif("next.artist", "artist").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(transitions).withColumnRenamed("node", "artist_name")
