"""Compute the star schema on the fly, for reports that run on source tables without a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tunelake.execution import map_concurrently, materialize
from tunelake.plans.warehouse import facts, models
from tunelake.plans.warehouse.models import Model
from tunelake.sources.tables import read_tables


def load_sources_and_dimensions(
    spark: SparkSession,
    data_dir: str,
    dimension_models: Sequence[Model] = models.DIMENSIONS,
    reshape: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
) -> Mapping[str, DataFrame]:
    """Return the source tables and requested dimensions by name, applying ``reshape`` to each dimension.

    Dimensions that grow with the data are materialized so the planner has accurate sizes for joins.
    """
    sources = read_tables(spark, data_dir, *models.SOURCES)

    def build_dimension(model: Model) -> tuple[str, DataFrame]:
        df = reshape(model.name, model.compute(spark, sources))
        return model.name, materialize(df) if model.inputs else df

    return sources | dict(map_concurrently(spark, build_dimension, dimension_models))


def build_lazy_star_schema(
    spark: SparkSession, data_dir: str
) -> Mapping[str, DataFrame]:
    """Return the sources, dimensions and fact table. The facts are lazy, so reports compute only what they use."""
    tables = load_sources_and_dimensions(spark, data_dir)
    return {**tables, "fact_streams": models.FACT_STREAMS.compute(spark, tables)}


def build_lazy_wide_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table as a lazy DataFrame built directly from the listen events."""
    tables = load_sources_and_dimensions(spark, data_dir, reshape=facts.by_lookup)
    wide_df = facts.wide_from_plays(
        **{name: tables[name] for name in models.FACT_STREAMS.inputs}
    )
    return wide_df.select(*models.WIDE_STREAMS.table.columns)
