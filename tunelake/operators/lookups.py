"""Lookup joins against multiple tables of any size that shuffle the input rows only once.

A chain of regular joins shuffles all rows, including the columns joined so far, for every table that
is too large to broadcast, and once more to write them by day. Here the rows are partitioned once into
*batches* of adjacent days, and each lookup table's entries are replicated to the batches that need them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.execution import can_broadcast

# Target number of rows per join task. Each task holds the matching lookup entries in memory.
BATCH_ROWS = 500_000


class DayBatches:
    """Rows batched by the date of ``ts``, with one partition per batch.

    The days are split into equal-sized buckets (``share``) by a hash of ``ts`` and the ``spread`` column.
    Each bucket is one batch unless duplicate rows make it too large, in which case it is split and its
    lookup entries are replicated to every part. A few input columns are rescanned for each large table,
    so the input should be materialized or cached.
    """

    def __init__(self, rows: DataFrame, spread: str):
        self._columns = rows.columns
        self._rows = _with_bucket(rows, spread)
        bucket_sizes = self._rows.groupBy("share").count().toArrow().sort_by("share")
        batch_counts = [
            max(round(size / BATCH_ROWS), 1)
            for size in bucket_sizes["count"].to_pylist()
        ]
        *batch_offsets, self._batches = accumulate(batch_counts, initial=0)
        self._shares = _build_broadcast_lookup(
            rows,
            share=bucket_sizes["share"].to_pylist(),
            first_batch=batch_offsets,
            parts=batch_counts,
        )

    def rows(self) -> DataFrame:
        """Return the input rows, partitioned by an added ``batch`` column."""
        with_offsets = self._rows.join(self._shares, "share")
        return self._dealt(
            with_offsets, self._columns, F.spark_partition_id() % F.col("parts")
        )

    def entries(
        self, table: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Prepare ``table`` for a join that doesn't reshuffle the batches, and return it with the join keys.

        A small table is broadcast. A large one is co-partitioned so each ``batch`` gets the rows it may need.
        """
        if can_broadcast(table):
            return F.broadcast(table), list(key)
        # Track the buckets that need a key in a bitmask, so a task shuffles the key once for up to 64 buckets.
        bucket_masks = self._rows.groupBy(
            *key, F.expr("share - share % 64 AS first_share")
        ).agg(F.expr("bit_or(shiftleft(1L, int(share % 64))) AS wanted_by"))
        replicated = (
            table.join(bucket_masks, list(key))
            .withColumn("bit", F.explode(F.expr("sequence(0, 63)")))
            .filter("bit_get(wanted_by, bit) = 1")
            .join(self._shares, F.expr("share = first_share + bit"))
            .withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
        )
        return self._dealt(replicated, table.columns, F.col("part")).hint(
            "shuffle_hash"
        ), ["batch", *key]

    def look_up(
        self, rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``table`` to :meth:`rows`, or to the result of an earlier lookup, using an inner or left join."""
        return rows.join(*self.entries(table, key), how)

    def _dealt(
        self, rows: DataFrame, columns: Sequence[str], part: Column
    ) -> DataFrame:
        with_batch = rows.select(
            *columns, (F.col("first_batch") + part).cast("int").alias("batch")
        )
        return with_batch.repartitionById(max(self._batches, 1), "batch")


def _with_bucket(rows: DataFrame, spread: str) -> DataFrame:
    """Add ``share``, the row's range bucket when ordered by day and then by hash within each day."""
    day = F.unix_date(F.to_date("ts"))
    daily_counts = (
        rows.groupBy(day.alias("day")).count().toArrow().sort_by("day").to_pydict()
    )
    *day_offsets, total_rows = accumulate(daily_counts["count"], initial=0)
    num_buckets = max(
        math.ceil(total_rows / BATCH_ROWS),
        min(len(day_offsets), rows.sparkSession.sparkContext.defaultParallelism),
    )
    day_ranges = _build_broadcast_lookup(
        rows,
        day_number=daily_counts["day"],
        day_start=day_offsets,
        day_rows=daily_counts["count"],
    )
    position = F.col("day_start") + F.pmod(F.xxhash64("ts", spread), "day_rows")
    bucket = F.floor(position * num_buckets / max(total_rows, 1))
    return rows.join(day_ranges, day.eqNullSafe(F.col("day_number"))).select(
        *rows.columns, bucket.alias("share")
    )


def _build_broadcast_lookup(
    df: DataFrame, **columns: Sequence[int | None]
) -> DataFrame:
    """Build a per-day or per-bucket broadcast table from integer columns, using the Spark session of ``df``."""
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    return F.broadcast(df.sparkSession.createDataFrame(table))
