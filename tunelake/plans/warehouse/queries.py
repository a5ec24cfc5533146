"""Warehouse jobs that read a directory of source tables and write to a temporary warehouse."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.plans.warehouse import incremental, models
from tunelake.plans.warehouse.adhoc import load_sources_and_dimensions
from tunelake.plans.warehouse.models import Model
from tunelake.sinks.tables import Warehouse
from tunelake.sources.replay import cumulative_snapshots
from tunelake.sources.tables import read_table, read_tables


def _build(
    spark: SparkSession, data_dir: str, layers: Sequence[Sequence[Model]]
) -> dict[str, DataFrame]:
    return models.build_models(
        Warehouse.scratch(spark), read_tables(spark, data_dir, *models.SOURCES), layers
    )


def _with_calendar_columns(plays: DataFrame) -> DataFrame:
    """Add the calendar columns that loads filter on. Ingest derives them from ``ts``, but a source may lack them."""
    return plays.withColumns(
        {part: F.expr(f"{part}(ts)") for part in ("year", "month", "day")}
    )


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the artist dimension."""
    return _build(spark, data_dir, [[models.DIM_ARTISTS]])["dim_artists"]


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the song dimension."""
    return _build(spark, data_dir, [[models.DIM_SONGS]])["dim_songs"]


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the location dimension."""
    return _build(spark, data_dir, [[models.DIM_LOCATIONS]])["dim_locations"]


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 user dimension of free and paid periods."""
    return _build(spark, data_dir, [[models.DIM_USERS]])["dim_users"]


def fact_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the dimensions and then the fact table."""
    return _build(spark, data_dir, [models.DIMENSIONS, [models.FACT_STREAMS]])[
        "fact_streams"
    ]


def wide_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the star schema and then the wide table."""
    return _build(spark, data_dir, models.LAYERS)["wide_streams"]


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven models and return summary statistics for their tables."""
    return models.describe_models(_build(spark, data_dir, models.LAYERS))


def warehouse_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one warehouse for each of the last two processing dates and return the logged row counts."""
    warehouse = Warehouse.scratch(spark)
    sources = read_tables(spark, data_dir, *models.SOURCES)
    last_day = (
        sources["listen_events"].agg(F.to_date(F.max("processed_time"))).first()[0]
    )
    for run_date in (
        (last_day - datetime.timedelta(days=1), last_day) if last_day else ()
    ):
        models.refresh(warehouse, sources, run_date)
    return warehouse.table(models.REFRESH_LOG).read()


def dim_locations_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension incrementally."""
    warehouse = Warehouse.scratch(spark)
    plays, state_codes = read_tables(
        spark, data_dir, "listen_events", "state_codes"
    ).values()
    for snapshot in [*cumulative_snapshots(plays), plays]:
        incremental.update_locations(warehouse, snapshot, state_codes)
    return warehouse.table(incremental.LOCATIONS).read()


def dim_users_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension incrementally, correcting past periods for late-arriving plays."""
    warehouse = Warehouse.scratch(spark)
    plays = _with_calendar_columns(read_table(spark, data_dir, "listen_events"))
    for snapshot in [*cumulative_snapshots(plays), plays]:
        incremental.update_users(warehouse, snapshot)
    return (
        warehouse.table(incremental.USERS)
        .read()
        .select(*models.DIM_USERS.table.columns)
    )


def fact_streams_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table incrementally, restating facts whose user validity period changes."""
    warehouse = Warehouse.scratch(spark)
    static_tables = load_sources_and_dimensions(
        spark, data_dir, [models.DIM_DATETIME, models.DIM_ARTISTS, models.DIM_SONGS]
    )
    plays = _with_calendar_columns(static_tables["listen_events"])
    for snapshot in [*cumulative_snapshots(plays), plays]:
        incremental.update_facts(warehouse, snapshot, static_tables)
    return (
        warehouse.table(incremental.FACTS)
        .read()
        .select(*models.FACT_STREAMS.table.columns)
    )
