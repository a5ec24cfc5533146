"""Helpers for unions, joins and row generation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_ARRAY_SIZE = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_topics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables, adding each table's name as a ``topic`` column."""
    return union_by_name(
        df.select(F.lit(name).alias("topic"), "*") for name, df in tables.items()
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literals or constant expressions, without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def repeat_rows(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row ``times`` times (at least once), indexed from 0 in ``index_col``, without a large array."""
    block_end = F.least("last_number", F.col("block") + _MAX_ARRAY_SIZE - 1)
    return (
        df.withColumn("last_number", times - 1)
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), "last_number", F.lit(_MAX_ARRAY_SIZE))),
        )
        .withColumn(index_col, F.explode(F.sequence("block", block_end)))
        .drop("last_number", "block")
    )


def _filter_by_keys(
    df: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.selectExpr(*(f"`{name}` AS `other_{name}`" for name in key))
    return df.join(
        other_keys,
        F.expr(" AND ".join(f"`{name}` <=> `other_{name}`" for name in key)),
        how,
    )


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, key, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key doesn't exist in ``other``, using null-safe equality."""
    return _filter_by_keys(df, other, key, "left_anti")


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply :func:`anti_join`, optimized for a small incoming batch and a large existing table.

    Existing keys are first semi-joined to the incoming ones, so a small batch is broadcast and the
    existing table is never shuffled.
    """
    return anti_join(incoming, semi_join(existing.select(*key), incoming, key), key)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping key, allowing skewed partitions to be split.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. An
    aggregate is already partitioned by its key, so it needs a rebalance hint to force that shuffle.
    """
    return df.join(agg_df.hint("rebalance"), list(key), how)
