"""Merge-on-read tables that append changes, so the cost of an update depends only on its own size.

Each update is written as a numbered version in the partitions it touches, and versions are resolved on read.
Once a partition has too many versions, all but the latest are compacted into version 0. The latest is kept
separate because it is the only one that a replayed batch can overwrite.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.execution import cached
from tunelake.operators.combine import union_by_name
from tunelake.sinks.tables import SINGLE_PARTITION, Table, TableSpec

_MERGED_DELIVERY = "0_merged"


def _version_column() -> Column:
    return F.substring_index("delivery", "_", 1).cast("bigint")


def _parse_version(delivery: str) -> int:
    return int(delivery.partition("_")[0])


class ChangeTable(Table, ABC):
    """Base class for versioned, merge-on-read tables."""

    max_versions = 100

    @abstractmethod
    def _resolve(self, changes: DataFrame) -> DataFrame:
        """Merge the scanned versions into the resulting table rows."""

    def read(
        self, partitions: Iterable[str] | None = None, before: str | None = None
    ) -> DataFrame:
        """Return the current rows, excluding anything already written by the update named ``before``."""
        changes = self.scan(partitions)
        if before is not None:
            changes = changes.filter(~F.col("delivery").endswith(f"_{before}"))
        return self._declared(self._resolve(changes))

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        gather: bool = True,
    ) -> None:
        merged_df = self._arranged(df, gather).withColumn(
            "delivery", F.lit(_MERGED_DELIVERY)
        )
        if self.exists():
            target_partitions = (
                self.partitions() if partitions is None else set(partitions)
            )
            self.rewrite(
                target_partitions | self.partitions_of(df), lambda _: merged_df
            )
        else:
            self._write(merged_df, "overwrite")

    def compact(self, partitions: Iterable[str] | None = None) -> None:
        """Compact all but the latest version in each of ``partitions`` (default: all)."""
        self.recover()
        versions = self._versions(
            self.partitions() if partitions is None else partitions
        )
        latest = {
            partition: max(names, key=_parse_version)
            for partition, names in versions.items()
            if len(names) > 2
        }
        is_latest = F.concat_ws("/", self._partition_name(), "delivery").isin(
            *map("/".join, latest.items())
        )

        def merge_older_versions(changes: DataFrame) -> DataFrame:
            older_df = self._arranged(self._resolve(changes.filter(~is_latest)))
            return union_by_name(
                [
                    older_df.withColumn("delivery", F.lit(_MERGED_DELIVERY)),
                    changes.filter(is_latest),
                ]
            )

        self.rewrite(latest, merge_older_versions)

    def _record(self, changes: DataFrame, name: str | None) -> None:
        """Write a new version, or overwrite the version from an earlier attempt with the same name."""
        self.recover()
        name = name or uuid.uuid4().hex
        prepared_df = self._placed(changes)
        with (
            cached(prepared_df)
            if self.exists() and self.spec.layout != SINGLE_PARTITION
            else nullcontext()
        ):
            versions = (
                self._versions(self.partitions_of(prepared_df)) if self.exists() else {}
            )
            deliveries = set().union(*versions.values())
            attempts = [
                delivery for delivery in deliveries if delivery.endswith(f"_{name}")
            ]
            delivery = (
                attempts[0]
                if attempts
                else f"{max(map(_parse_version, deliveries), default=-1) + 1}_{name}"
            )
            rebalanced_df = prepared_df.hint(
                "rebalance", *(column.name for column in self._partitioning())
            )
            self._write(
                rebalanced_df.withColumn("delivery", F.lit(delivery)), "overwrite"
            )
        if to_compact := [
            partition
            for partition, names in versions.items()
            if len(names) >= self.max_versions
        ]:
            self.compact(to_compact)

    def _versions(self, partitions: Iterable[str]) -> dict[str, set[str]]:
        versions = defaultdict(set)
        for delivery_dir in self._stored(self.path, partitions, "/delivery=*"):
            partition, _, delivery = delivery_dir.rpartition("/delivery=")
            versions[partition].add(delivery)
        return versions


class KeyedTable(ChangeTable):
    """An upsert table that keeps the rows from the latest version of each key. Key comparison is null-safe."""

    def __init__(self, spark: SparkSession, path: str, spec: KeyedSpec):
        super().__init__(spark, path, spec)
        self._stored_columns = spec.columns | {"removed": "boolean"} | self._levels

    def upsert(self, df: DataFrame, name: str | None = None) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self._record(self._declared(df), name)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, name: str | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``keys_df`` that do not appear in it."""
        if not self.exists():
            self.upsert(df, name)
            return
        tombstones = keys_df.select(
            *(F.col(column).cast(self.spec.columns[column]) for column in self.spec.key)
        )
        self._record(
            union_by_name(
                [self._declared(df), tombstones.withColumn("removed", F.lit(True))]
            ),
            name,
        )

    def _resolve(self, changes: DataFrame) -> DataFrame:
        """Drop tombstones and superseded rows.

        Only keys changed after version 0 are aggregated, which avoids shuffling the compacted rows
        as long as few keys have changed.
        """
        key_columns = self.spec.key
        df = changes.withColumn("version", _version_column())
        by_key = df.filter("version > 0").groupBy(
            *(F.col(name).alias(f"changed_{name}") for name in key_columns)
        )
        latest_versions = by_key.agg(F.max("version").alias("latest")).hint("rebalance")
        is_superseded = " AND ".join(
            [
                *(f"`{name}` <=> `changed_{name}`" for name in key_columns),
                "version < latest",
            ]
        )
        return df.filter("removed IS NULL").join(
            latest_versions, F.expr(is_superseded), "left_anti"
        )


class AggregateTable(ChangeTable):
    """A table that combines all versions with an aggregation, such as a sum or maximum."""

    def merge(self, df: DataFrame, name: str | None = None) -> None:
        """Merge rows into the aggregates. Retrying the latest update with the same ``name`` is idempotent."""
        self._record(self._declared(df), name)

    def _resolve(self, changes: DataFrame) -> DataFrame:
        return self.spec.fold(self._declared(changes))


@dataclass(frozen=True, eq=False)
class KeyedSpec(TableSpec):
    """Specification for a :class:`KeyedTable`. The ``key`` must determine the partition."""

    delivered: bool = True
    key: tuple[str, ...] = field(kw_only=True)

    def open(self, spark: SparkSession, path: str) -> KeyedTable:
        return KeyedTable(spark, path, self)


@dataclass(frozen=True, eq=False)
class AggregateSpec(TableSpec):
    """Specification for an :class:`AggregateTable`.

    The ``fold`` aggregation must give the same result whether it is applied in one pass or incrementally.
    """

    delivered: bool = True
    fold: Callable[[DataFrame], DataFrame] = field(kw_only=True)

    def open(self, spark: SparkSession, path: str) -> AggregateTable:
        return AggregateTable(spark, path, self)
