"""Spark session creation and configuration."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

# Required for correct results: dates and hours are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Optimize skewed joins even if it adds a shuffle, and use a hash join to avoid sorting when AQE finds a small side.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM doesn't JIT-compile methods above this size, which would leave the widest projections interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep streaming state off-heap and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Additional defaults for local mode, where task scheduling, file listing and renames are cheap.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Let streaming queries share Python workers and generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Applied only to sessions that this library starts, because these settings are static or would affect other writers.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a configured Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    defaults = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        defaults |= LOCAL_SETTINGS | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        # Let Python workers import this package even if it isn't installed. On a cluster, it ships via --py-files.
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).parents[1])
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
