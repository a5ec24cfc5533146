"""Artist reports, each computed from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.discovery import artists
from tunelake.sources.tables import read_table


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten neighbours by session co-occurrence."""
    return artists.similar_artists(read_table(spark, data_dir, "listen_events"))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank on the artist-to-artist transition graph."""
    return artists.flow_rank(read_table(spark, data_dir, "listen_events"))
