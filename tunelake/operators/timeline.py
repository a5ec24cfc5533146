"""Time-series operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    floor_to_hour,
    micros_between,
    add_micros,
)
from tunelake.operators.combine import repeat_rows
from tunelake.operators.ordered import with_preceding_aggregate, with_stretch


def fill_gaps(
    counts: DataFrame, key: Sequence[str], period_col: str, step_micros: int
) -> DataFrame:
    """Add a zero-filled row for each missing period between a key's first and last period.

    ``counts`` has one row per key and ``period_col``, a date or timestamp that advances by ``step_micros``,
    so the window size is bounded by the number of periods regardless of event volume.
    """
    start = F.col(period_col).cast("timestamp")
    next_start = F.lead(start).over(Window.partitionBy(*key).orderBy(period_col))
    expanded = repeat_rows(
        counts,
        F.coalesce(F.floor(micros_between(start, next_start) / step_micros), F.lit(1)),
        "step",
    )
    measures = [name for name in counts.columns if name not in (*key, period_col)]
    return expanded.select(
        *key,
        add_micros(start, F.col("step") * step_micros)
        .cast(counts.schema[period_col].dataType)
        .alias(period_col),
        *(
            F.when(F.col("step") == 0, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )


def count_in_range(
    events: DataFrame, key: Sequence[str], start: int, end: int
) -> DataFrame:
    """For each distinct anchor, count the points with the same key from ``start`` to ``end`` microseconds after it.

    ``events`` has the key, ``ts``, ``is_anchor`` and ``is_point``. Both bounds are inclusive. The result
    has the key, the anchor's ``ts``, the number of ``points`` and their earliest timestamp, ``first_point``.

    To avoid a range join, time is split into blocks of the same width as the range. Each range then
    covers the tail of one block and the head of the next, and both parts come from running totals.
    """
    width = end - start + 1
    range_start = add_micros("ts", start)

    def make_marker(side: int, block: Column, timestamp: Column) -> Column:
        return F.struct(
            F.lit(side).alias("side"), block.alias("block"), timestamp.alias("at")
        )

    start_marker = make_marker(-1, floor_time(range_start, width), range_start)
    point_marker = make_marker(0, floor_time("ts", width), F.col("ts"))
    end_marker = make_marker(
        1, add_micros(floor_time(range_start, width), width), add_micros("ts", end)
    )
    markers = (
        events.groupBy(*key, "ts")
        .agg(
            F.bool_or("is_anchor").alias("is_anchor"),
            F.count_if("is_point").alias("points"),
        )
        .select("*", F.inline(F.array(start_marker, point_marker, end_marker)))
        .filter("if(side = 0, points > 0, is_anchor)")
        .selectExpr(
            "*", "if(side = 0, points, 0) AS weight", "if(side = 0, ts, NULL) AS point"
        )
    )
    block_window = Window.partitionBy(*key, "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward = block_window.orderBy("at", "side")
    backward = block_window.orderBy(F.desc("at"), F.desc("side"))
    aggregates = {"points": F.sum("weight"), "first_point": F.min("point")}
    is_range_end = F.col("side") == 1
    partials = markers.withColumns(
        {
            name: F.when(is_range_end, agg.over(forward)).otherwise(agg.over(backward))
            for name, agg in aggregates.items()
        }
    )
    return (
        partials.filter("side <> 0")
        .groupBy(*key, "ts")
        .agg(F.sum("points").alias("points"), F.min("first_point").alias("first_point"))
    )


def hourly_peak_overlap(intervals: DataFrame) -> DataFrame:
    """Return each hour's ``peak`` number of concurrent intervals (``starts <= t < ends``) and when it first occurs.

    Intervals are clipped to each hour they overlap, which makes the hours independent. Start and end events
    are summed per timestamp and accumulated in one-minute chunks, so even a busy hour is processed in parallel.
    """
    hours = F.sequence(
        floor_to_hour("starts"),
        floor_to_hour(add_micros("ends", -1)),
        F.expr("INTERVAL 1 HOUR"),
    )
    start_event = F.struct(
        F.greatest("starts", "hour").alias("at"), F.lit(1).alias("change")
    )
    end_event = F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change"))
    deltas = (
        intervals.withColumn("hour", F.explode(hours))
        .select("hour", F.inline(F.array(start_event, end_event)))
        .filter(F.col("at") < add_micros("hour", HOUR))
        .groupBy("hour", "at")
        .agg(F.sum("change").alias("change"))
    )
    running_totals = with_preceding_aggregate(
        deltas, ["hour"], ["at"], floor_time("at", MINUTE), F.sum, "change"
    )
    concurrency = running_totals.withColumn(
        "open", F.expr("coalesce(preceding, 0) + change")
    )
    return concurrency.groupBy("hour").agg(
        F.max("open").alias("peak"),
        F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_at"),
    )


def funnel_depth(events: DataFrame, key: Sequence[str], num_steps: int) -> DataFrame:
    """Return each key's funnel ``depth``: how many of steps 1, 2, ... occur in order at strictly increasing times.

    ``events`` has the key, ``step`` and ``ts``. Greedily matching each step to its earliest eligible event
    is optimal. Whichever step is pending at the start of a time bucket, only a few of the bucket's events
    can be matched, so the rest are dropped before the key's buckets are combined.
    """

    def match_steps(
        df: DataFrame, group_cols: Sequence[str], entry_steps: range
    ) -> DataFrame:
        """Add ``at_E_S`` columns: the time step S is matched if step E is pending at the start of the group."""
        group_window = Window.partitionBy(*group_cols)
        for offset in range(num_steps):
            step_times = {}
            for entry_step in (
                entry_step
                for entry_step in entry_steps
                if entry_step + offset <= num_steps
            ):
                step = entry_step + offset
                is_after_previous = (
                    F.col("ts") > F.col(f"at_{entry_step}_{step - 1}")
                    if offset
                    else F.lit(True)
                )
                candidate_ts = F.when(
                    (F.col("step") == step) & is_after_previous, F.col("ts")
                )
                step_times[f"at_{entry_step}_{step}"] = F.min(candidate_ts).over(
                    group_window
                )
            df = df.withColumns(step_times)
        return df

    # Only the earliest event matters for the first step, and only the latest for the last step.
    middle_step_ts = F.when(F.col("step").between(2, num_steps - 1), F.col("ts"))
    pruned = (
        events.groupBy(*key, "step", middle_step_ts.alias("inner_time"))
        .agg(F.when(F.col("step") == 1, F.min("ts")).otherwise(F.max("ts")).alias("ts"))
        .transform(with_stretch, key)
    )
    bucket_matches = match_steps(pruned, [*key, "stretch"], range(1, num_steps + 1))
    is_matched = F.col("ts").isin(
        *(F.col(name) for name in bucket_matches.columns if name not in pruned.columns)
    )
    key_matches = match_steps(
        bucket_matches.filter(is_matched).select(*key, "step", "ts"), key, range(1, 2)
    )
    depth = sum(
        F.col(f"at_1_{step}").isNotNull().cast("int")
        for step in range(1, num_steps + 1)
    )
    return key_matches.groupBy(*key).agg(F.max(depth).alias("depth"))
