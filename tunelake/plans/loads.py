"""Incremental loads that use a stored high-water mark to find the rows staged since a job last ran."""

from __future__ import annotations

import datetime
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.clock import SECOND, instant
from tunelake.operators.combine import create_single_row_df
from tunelake.schemas import columns
from tunelake.sinks.tables import Table, TableSpec, Warehouse, parse_partition_date


@dataclass(frozen=True)
class IncrementalLoad:
    """Input to one load: ``new`` holds the increment, and ``so_far`` all staged rows up to and including it."""

    new: DataFrame
    so_far: DataFrame


def filter_by_min_age(staged: DataFrame, min_age_seconds: float) -> DataFrame:
    """Return rows staged at least ``min_age_seconds`` ago. Lagging behind in-flight writes avoids reprocessing."""
    return staged.filter(
        F.col("processed_time")
        <= instant(int((time.time() - min_age_seconds) * SECOND))
    )


def get_high_water_mark(table: Table) -> int | None:
    """Return the table's maximum ``processed_time`` in microseconds, or None if it is missing or empty."""
    return _max_processed_time(table.scan()) if table.exists() else None


def filter_staged_after(staged: DataFrame, high_water_mark: int | None) -> DataFrame:
    """Return rows staged after the high-water mark, if set. It is a literal so the filter is pushed down to the scan."""
    return (
        staged
        if high_water_mark is None
        else staged.filter(F.col("processed_time") > instant(high_water_mark))
    )


def filter_by_days(
    staged: DataFrame, days: Iterable[datetime.date | str | None]
) -> DataFrame:
    """Return events on the given days or with a null date. Uses only partition columns, which allows pruning."""
    partition_date = F.make_date("year", "month", "day")
    return staged.filter(
        partition_date.isNull()
        | partition_date.cast("string").isin([str(day) for day in days if day])
    )


def run_incremental_load(
    warehouse: Warehouse,
    job: str,
    staged: DataFrame,
    load_fn: Callable[[IncrementalLoad], None],
    receipts: DataFrame | None = None,
) -> bool:
    """Call ``load_fn`` with the rows above the job's high-water mark, if any, and return whether it was called.

    Rows are timestamped when their write begins, so a slow delivery may appear after the mark has passed it.
    Given the table's ``receipts``, which must be listed before ``staged``, the job tracks consumed deliveries,
    rewinds to the start of any unconsumed one, and looks for new rows only in partitions that received some.
    This state is committed only after ``load_fn`` succeeds, so an interrupted load is retried and
    ``load_fn`` must be idempotent.
    """
    mark_table = warehouse.table(
        TableSpec("control", f"{job}_mark", columns("processed_time timestamp"))
    )
    consumed_table = warehouse.table(
        TableSpec("control", f"{job}_deliveries", columns("delivery string"))
    )
    lower_bound = get_high_water_mark(mark_table)
    pending = staged
    if receipts is not None and lower_bound is not None:
        unconsumed = receipts.join(consumed_table.read(), "delivery", "left_anti")
        lower_bound = unconsumed.agg(
            F.least(F.min("earliest") - 1, F.lit(lower_bound))
        ).first()[0]
        changed_partitions = (
            receipts.filter(F.col("latest") > lower_bound)
            .select(F.explode("partitions"))
            .distinct()
        )
        pending = filter_by_days(
            staged,
            (parse_partition_date(name) for (name,) in changed_partitions.collect()),
        )
    pending = filter_staged_after(pending, lower_bound)
    if (upper_bound := _max_processed_time(pending)) is None:
        return False
    in_load = F.col("processed_time") <= instant(upper_bound)
    load_fn(IncrementalLoad(pending.filter(in_load), staged.filter(in_load)))
    mark_table.replace(
        create_single_row_df(warehouse.spark, processed_time=instant(upper_bound))
    )
    if receipts is not None:
        consumed_table.replace(receipts)
    return True


def _max_processed_time(df: DataFrame) -> int | None:
    return df.agg(F.unix_micros(F.max("processed_time"))).first()[0]
