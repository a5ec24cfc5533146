"""Model queries. Each model is trained on a directory of source tables and served from a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.plans.learning import churn, forecast, recommender, segments
from tunelake.plans.warehouse.adhoc import load_sources_and_dimensions
from tunelake.plans.warehouse.models import DIM_SONGS
from tunelake.sinks.tables import Warehouse
from tunelake.sources.tables import read_table, read_tables


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed songs per listener, holding out the last week from training."""
    warehouse = Warehouse.scratch(spark)
    tables = load_sources_and_dimensions(spark, data_dir, [DIM_SONGS])
    recommender.recommend_and_score(
        warehouse, tables["listen_events"], tables["dim_songs"]
    )
    return warehouse.table(recommender.RECOMMENDATIONS).read()


def listener_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted and actual churn for the last two weeks."""
    warehouse = Warehouse.scratch(spark)
    churn.predict_and_score(warehouse, read_table(spark, data_dir, "page_view_events"))
    return warehouse.table(churn.CHURN_SCORES).read()


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listeners into eight segments by the tempo, loudness and duration of the songs they play."""
    tables = load_sources_and_dimensions(spark, data_dir, [DIM_SONGS])
    return segments.listener_segments(tables["listen_events"], tables["dim_songs"])


def hourly_plays_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly plays per state for the last week."""
    warehouse = Warehouse.scratch(spark)
    forecast.forecast_and_score(
        warehouse, **read_tables(spark, data_dir, "listen_events", "state_codes")
    )
    return warehouse.table(forecast.FORECASTS).read()
