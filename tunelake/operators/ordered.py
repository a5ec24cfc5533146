"""Ordered window calculations over groups of any size.

A regular window sends an entire group to one task. These operators first process *chunks* of a
group, such as one per hour, and then pass only one or two rows per chunk through a window over the
whole group. ``chunk`` must be non-null and non-decreasing with respect to ``order``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.execution import estimate_size_bytes, materialize
from tunelake.functions.clock import HOUR, floor_time, floor_to_hour
from tunelake.operators.combine import union_by_name

# Approximate maximum number of rows that a task should sort for a single key.
CHUNK_ROWS = 1_000_000


def with_stretch(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``stretch``, the start of the row's ``ts`` bucket: an hour, halved until the key's rows fit in a task.

    Runs a count first to find skewed hours, unless the input is too small to contain any.
    """
    if estimate_size_bytes(rows) <= 8 * CHUNK_ROWS:
        return rows.withColumn("stretch", floor_to_hour("ts"))
    keyed = rows.withColumn("key_hour", F.xxhash64(*key, floor_to_hour("ts")))
    skewed_hours = keyed.groupBy("key_hour").count().filter(F.col("count") > CHUNK_ROWS)
    # An hour in microseconds can be halved ten times without a remainder.
    width_expr = f"shiftright({HOUR}, int(least(ceil(log2(count / {CHUNK_ROWS})), 10))) AS stretch_micros"
    with_width = keyed.join(
        materialize(skewed_hours.selectExpr("key_hour", width_expr)), "key_hour", "left"
    )
    return with_width.select(
        *rows.columns,
        floor_time("ts", F.coalesce("stretch_micros", F.lit(HOUR))).alias("stretch"),
    )


def with_next(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    lead_cols: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``lead_cols`` from the group's next row, or null for the last row.

    ``order`` must be unique within each group.
    """
    next_row = F.lead(F.struct(*lead_cols))
    chunk_window = Window.partitionBy(*key, "chunk").orderBy(*order)
    with_lead = rows.withColumn("chunk", chunk).withColumns(
        {
            "next": next_row.over(chunk_window),
            "opens_chunk": F.row_number().over(chunk_window) == 1,
        }
    )
    is_boundary = F.col("opens_chunk") | F.col("next").isNull()
    next_across_chunks = F.coalesce(
        "next", next_row.over(Window.partitionBy(*key).orderBy(*order))
    )
    boundary_rows = with_lead.filter(is_boundary).withColumn("next", next_across_chunks)
    return (
        with_lead.filter(~is_boundary)
        .unionByName(boundary_rows)
        .drop("chunk", "opens_chunk")
    )


def with_preceding_aggregate(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column,
    agg_func: Callable[[str], Column],
    value: str,
) -> DataFrame:
    """Add ``preceding``, the sum, min or max of ``value`` over the group's earlier rows, or null for the first row.

    Each chunk is prefixed with a seed row that holds the aggregate of all earlier chunks.
    """
    chunked = rows.withColumn("chunk", chunk)
    earlier_chunks = (
        Window.partitionBy(*key)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        chunked.groupBy(*key, "chunk")
        .agg(agg_func(value).alias(value))
        .withColumns(
            {value: agg_func(value).over(earlier_chunks), "is_row": F.lit(False)}
        )
    )
    earlier_rows = (
        Window.partitionBy(*key, "chunk")
        .orderBy("is_row", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    combined = union_by_name([chunked.withColumn("is_row", F.lit(True)), seed_rows])
    aggregated = combined.withColumn("preceding", agg_func(value).over(earlier_rows))
    return aggregated.filter("is_row").drop("chunk", "is_row")


def with_position(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, using Spark's range partitions as similarly sized chunks."""
    partitioned = materialize(
        rows.repartitionByRange(*key, *order).withColumn(
            "range", F.spark_partition_id()
        )
    )
    counted = with_preceding_aggregate(
        partitioned.withColumn("one", F.lit(1)),
        key,
        order,
        F.col("range"),
        F.sum,
        "one",
    )
    return counted.select(
        *rows.columns, F.coalesce("preceding", F.lit(0)).alias("position")
    )


def collapse_runs(
    rows: DataFrame,
    key: Sequence[str],
    fields: Sequence[str],
    chunk: Column,
    is_same_run: Callable[[Column, Column], Column],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of consecutive rows that satisfy ``is_same_run(previous, current)``.

    This is a gaps-and-islands aggregation. Rows are ordered by ``fields``, which must be unique within
    each group, and passed to ``is_same_run`` as structs of those fields. The result has the key, the
    run's ``first`` and ``last`` struct, its ``length``, and the sum of each column in ``totals``.
    """
    chunk_window = Window.partitionBy(*key, "chunk")

    def merge_runs(runs: DataFrame) -> DataFrame:
        ordered_window = chunk_window.orderBy("first")
        extends_previous = F.col("may_join") & is_same_run(
            F.lag("last").over(ordered_window), F.col("first")
        )
        flagged = runs.withColumn("starts", F.when(extends_previous, 0).otherwise(1))
        with_run_id = flagged.withColumn(
            "run",
            F.sum("starts").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        bounds = F.min("first").alias("first"), F.max("last").alias("last")
        sums = (F.sum(name).alias(name) for name in ("length", *totals))
        return with_run_id.groupBy(*key, "chunk", "run").agg(*bounds, *sums)

    row = F.struct(*fields)
    initial_run_cols = {
        "chunk": chunk,
        "first": row,
        "last": row,
        "length": F.lit(1),
        "may_join": F.lit(True),
    }
    chunk_runs = merge_runs(rows.withColumns(initial_run_cols))
    # Only a chunk's first and last runs can cross its boundary, so move them to the group's null chunk to merge.
    is_interior = (F.col("run") > 1) & (F.col("run") < F.max("run").over(chunk_window))
    regrouped = chunk_runs.withColumns(
        {"chunk": F.when(is_interior, F.col("chunk")), "may_join": F.col("run") == 1}
    )
    return merge_runs(regrouped).drop("chunk", "run")
