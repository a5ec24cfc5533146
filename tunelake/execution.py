"""Helpers for scratch directories, materialization, caching and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tunelake import files
from tunelake.session import is_local

Item = TypeVar("Item")
Result = TypeVar("Result")

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory that all executors can access and that is deleted when the application exits."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = Path(tempfile.gettempdir()).as_uri()
    return files.create_temp_dir(
        spark, f"{base_dir.rstrip('/')}/tunelake-{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics for deciding whether to broadcast the result.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    rows.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _materialized_paths[materialized_df] = scratch_dir
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        if (scratch_dir := _materialized_paths.pop(df, None)) is not None:
            files.remove_owned_dir(df.sparkSession, scratch_dir)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same job."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate for a DataFrame, derived from its input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item concurrently, waiting for all to finish even if one fails."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently."""
    return map_concurrently(spark, lambda action: action(), actions)
