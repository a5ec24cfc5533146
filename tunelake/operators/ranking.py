"""Deduplication and top-N per key, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order`` (nulls last), and add the key's row count as ``copies``.

    Uses an aggregation rather than a window, so each task deduplicates its own rows before the shuffle.
    """
    value_cols_sql = ", ".join(f"`{name}`" for name in df.columns if name not in key)
    sort_key_sql = ", ".join(f"`{name}` IS NULL, `{name}`" for name in order)
    deduplicated = df.groupBy(*key).agg(
        F.expr(f"min_by(struct({value_cols_sql}), struct({sort_key_sql}))").alias(
            "kept"
        ),
        F.count("*").alias("copies"),
    )
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in key else f"kept.`{name}`" for name in df.columns),
        "copies",
    )


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows per key by ``order``, and add their row number as ``rank``.

    Spark pushes the window group limit below the shuffle, so no task receives a large group in full.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= limit)
