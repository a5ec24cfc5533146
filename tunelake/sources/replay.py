"""Replay historical data to incremental and streaming jobs in arrival order.

A replay backfills the tables of a new job and verifies that incremental processing gives the same
result as a single batch run.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.execution import map_concurrently, materialize, create_scratch_dir
from tunelake.functions.clock import instant
from tunelake.operators.combine import union_by_name
from tunelake.schemas import TOPIC_PARTITION

REPLAY_STEPS = 3


def _compute_time_boundaries(
    tables: Sequence[DataFrame], column: str, steps: int
) -> list[Column]:
    """Return the timestamps that split the rows into ``steps`` ranges of similar size."""
    quantiles = [step / steps for step in range(1, steps)]
    times_df = union_by_name(df.select(column) for df in tables)
    cutoffs = (
        times_df.agg(
            F.percentile_approx(F.unix_micros(column), quantiles, 100)
        ).first()[0]
        if quantiles
        else None
    )
    return [instant(cutoff) for cutoff in cutoffs or [0] * len(quantiles)]


def split_time_ranges(
    df: DataFrame, column: str, steps: int = REPLAY_STEPS
) -> list[tuple[Column, Column]]:
    """Return consecutive ``[start, end)`` time ranges with similar row counts that cover all rows."""
    micros = F.unix_micros(column)
    percentiles = F.percentile_approx(
        micros, [step / steps for step in range(steps)], 100
    )
    start, cutoffs, end = df.agg(F.min(micros), percentiles, F.max(micros) + 1).first()
    return list(pairwise(map(instant, [start, *cutoffs[1:], end]))) if cutoffs else []


def cumulative_snapshots(df: DataFrame, steps: int = REPLAY_STEPS) -> list[DataFrame]:
    """Return ``steps`` successive point-in-time snapshots of a staging table, ending with its current state."""
    cutoffs = _compute_time_boundaries([df], "processed_time", steps)
    return [*(df.filter(F.col("processed_time") <= cutoff) for cutoff in cutoffs), df]


class Replay:
    """Replays tables as file streams. Each table is copied in a single pass to one scratch directory per step."""

    def __init__(self, tables: Sequence[DataFrame], steps: int):
        """Each table must have a zero-based ``step`` column that indicates when a row arrives."""
        self.steps = steps
        self._spark = tables[0].sparkSession
        self._schemas = [df.drop("step").schema for df in tables]
        root = create_scratch_dir(self._spark, "replay")
        self._folders = [f"{root}/{index}" for index in range(len(tables))]

        def copy_table(index: int) -> None:
            tables[index].write.partitionBy("step").parquet(self._folders[index])

        map_concurrently(self._spark, copy_table, range(len(tables)))

    @classmethod
    def by_time(
        cls,
        *tables: DataFrame,
        column: str = "processed_time",
        steps: int = REPLAY_STEPS,
    ) -> Replay:
        """Split rows into steps by a non-null timestamp column. Rows with equal timestamps share a step."""
        step = sum(
            (
                (F.col(column) > cutoff).cast("int")
                for cutoff in _compute_time_boundaries(tables, column, steps)
            ),
            F.lit(0),
        )
        return cls([df.withColumn("step", step) for df in tables], steps)

    @classmethod
    def by_offset(cls, messages: DataFrame, steps: int = REPLAY_STEPS) -> Replay:
        """Split each partition's offset range evenly across the steps."""
        offset_ranges = messages.groupBy(*TOPIC_PARTITION).agg(
            F.min("msg_offset").cast("double").alias("low"),
            F.max("msg_offset").cast("double").alias("high"),
        )
        step_expr = f"least(int({steps} * (msg_offset - low) / (high - low + 1)), {steps - 1}) AS step"
        joined_df = messages.join(materialize(offset_ranges), list(TOPIC_PARTITION))
        return cls([joined_df.selectExpr(*messages.columns, step_expr)], steps)

    @classmethod
    def last_day_apart(cls, messages: DataFrame) -> Replay:
        """Split messages into two steps; the second starts at each partition's first offset on the log's last day."""
        last_day = messages.agg(F.to_date(F.max("broker_ts"))).scalar()
        last_day_df = messages.filter(F.to_date("broker_ts") == last_day)
        cutoff_offsets = materialize(
            last_day_df.groupBy(*TOPIC_PARTITION).agg(F.min("msg_offset").alias("cut"))
        )
        joined_df = messages.join(cutoff_offsets, list(TOPIC_PARTITION), "left")
        return cls(
            [
                joined_df.selectExpr(
                    *messages.columns, "if(msg_offset >= cut, 1, 0) AS step"
                )
            ],
            steps=2,
        )

    def paths(self, step: int) -> list[str]:
        """Return one glob per table that matches the directories up to and including ``step``."""
        step_values = ",".join(map(str, range(step + 1)))
        return [f"{table_dir}/step={{{step_values}}}" for table_dir in self._folders]

    def streams(self, step: int) -> list[DataFrame]:
        """Return one stream per table, up to and including ``step``. A resumed job reads only the new files."""
        reader = self._spark.readStream
        return [
            reader.schema(schema).parquet(path)
            for schema, path in zip(self._schemas, self.paths(step))
        ]

    def files_per_step(self) -> int:
        """Return the average number of files per step."""
        replay_df = (
            self._spark.read.schema(self._schemas[0])
            .option("recursiveFileLookup", True)
            .parquet(*self._folders)
        )
        return max(len(replay_df.inputFiles()) // self.steps, 1)
