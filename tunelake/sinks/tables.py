"""Partitioned Parquet tables under ``<root>/<SCHEMA>/<table>``.

Every write except a plain append is safe to retry after a failure, and data files are only replaced
through Spark's own overwrite. A table supports one writer at a time, although deliveries (named,
idempotent appends) with different names may run concurrently. A table can have two sidecar directories:
``<table>.receipts`` records completed deliveries, and ``<table>.rewrites`` stages the new contents of
partitions while they are being rewritten.
"""

from __future__ import annotations

import datetime
import io
import json
import re
import secrets
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tunelake import files
from tunelake.execution import cached, map_concurrently, create_scratch_dir
from tunelake.operators.combine import filter_new_rows
from tunelake.schemas import Columns, columns, to_ddl
from tunelake.session import configure

# A receipt records a delivery's name and, for events, its min and max processed_time (microseconds) and partitions.
RECEIPT_COLUMNS = columns(
    "delivery string, earliest bigint, latest bigint, partitions array<string>"
)
_RECEIPT_ARROW_SCHEMA = pa.schema(
    zip(RECEIPT_COLUMNS, [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())])
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTable(LookupError):
    """Raised when a required table has not been written yet."""


@dataclass(frozen=True)
class PartitionColumn:
    """A partition column derived from each row by a SQL expression."""

    name: str
    kind: str
    expression: str


PartitionLayout = tuple[PartitionColumn, ...]

# Layout for tables that are always fully overwritten: one directory, with one file per write task.
SINGLE_PARTITION: PartitionLayout = (PartitionColumn("edition", "string", "'current'"),)
_SINGLE_PARTITION_NAME = "edition=current"


def by_date(column: str, name: str = "event_date") -> PartitionLayout:
    return (PartitionColumn(name, "date", f"CAST(`{column}` AS date)"),)


def by_month(column: str) -> PartitionLayout:
    """Partition by month, for tables with a small, fixed number of rows per day."""
    return (PartitionColumn("month", "date", f"trunc(`{column}`, 'month')"),)


def by_hour(column: str) -> PartitionLayout:
    """Partition by hours since the epoch, for tables that streaming jobs use for lookups."""
    return (
        PartitionColumn(
            "epoch_hour", "bigint", f"floor(unix_seconds(`{column}`) / 3600)"
        ),
    )


def by_hash(*key_columns: str, num_buckets: int = 8) -> PartitionLayout:
    """Partition by hash bucket, for tables that have no time dimension and are read by key."""
    return (
        PartitionColumn(
            "bucket", "int", f"pmod(hash({', '.join(key_columns)}), {num_buckets})"
        ),
    )


def by_value(**column_types: str) -> PartitionLayout:
    """Partition by declared columns, given as ``name=type``."""
    return tuple(
        PartitionColumn(name, dtype, f"`{name}`")
        for name, dtype in column_types.items()
    )


def parse_partition_values(partition: str) -> list[str | None]:
    """Parse a partition name into its string values, with ``None`` for nulls."""
    values = (segment.partition("=")[2] for segment in partition.split("/"))
    return [None if value == _NULL_PARTITION else value for value in values]


def parse_partition_date(partition: str) -> datetime.date | None:
    """Parse the date from a date or year/month/day partition name."""
    values = parse_partition_values(partition)
    return (
        None
        if None in values
        else datetime.date(*map(int, "-".join(values).split("-")))
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's qualified name, columns and partitioning.

    ``delivered`` marks an append-only table that stores each delivery in its own subdirectory of
    each partition; see :meth:`Table.deliver`.
    """

    schema: str
    name: str
    columns: Columns
    layout: PartitionLayout = SINGLE_PARTITION
    delivered: bool = False

    def open(self, spark: SparkSession, path: str) -> Table:
        return Table(spark, path, self)


class Warehouse:
    """The root directory for all tables and the checkpoints of the jobs that write them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        return spec.open(self.spark, f"{self.root}/{spec.schema.upper()}/{spec.name}")

    def checkpoint(self, job_name: str) -> str:
        return f"{self.root}/checkpoints/{job_name}"


class Table:
    """A Parquet table. Partitions are identified by their directory, such as ``event_date=2025-01-31``."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._levels = {column.name: column.kind for column in spec.layout}
        if spec.delivered:
            self._levels["delivery"] = "string"
        self._stored_columns = spec.columns | self._levels

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def required(self) -> Table:
        """Return this table, or raise :class:`MissingTable` instead of treating a missing table as empty."""
        if not self.exists():
            raise MissingTable(f"{self.path} has not been written yet")
        return self

    def create(self) -> None:
        """Write an empty file with the declared schema if the table does not exist."""
        if not self.exists():
            self._write_empty(
                "/".join(f"{name}={_NULL_PARTITION}" for name in self._levels), "ignore"
            )

    def publish(self) -> None:
        """Register the table as the SQL view ``schema.name``. A view picks up new partitions without a table repair."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.spec.schema}")
        view_columns = self.spec.columns | {
            column.name: column.kind for column in self._partitioning()
        }
        select_list = ", ".join(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in view_columns.items()
        )
        view_name = f"{self.spec.schema}.{self.spec.name}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {select_list} FROM parquet.`{self.path}`"
        )

    def scan(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read rows with their partition columns. If ``partitions`` is given, file listing is limited to them."""
        journal_dir, rewritten = self._open_rewrite()
        if journal_dir is None:
            return self._scan_folder(self.path, partitions)
        requested = self.partitions() if partitions is None else set(partitions)
        unchanged_df = self._scan_folder(self.path, requested - rewritten)
        return unchanged_df.unionByName(
            self._scan_folder(f"{journal_dir}/rows", requested & rewritten)
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read only the declared columns. Return an empty DataFrame if the table does not exist yet."""
        return self._declared(self.scan(partitions))

    def partitions(self) -> set[str]:
        """Return the names of the existing partitions."""
        pattern = "/".join(f"{column.name}=*" for column in self.spec.layout)
        return files.find(self.spark, self.path, pattern) | self._open_rewrite()[1]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to: at most one per date, hour or bucket."""
        if self.spec.layout == SINGLE_PARTITION:
            return {_SINGLE_PARTITION_NAME}
        return set(self.with_partition(df).agg(F.collect_set("partition")).first()[0])

    def partitions_with(self, delivery: str) -> set[str]:
        """Return the partitions that contain a directory for this delivery."""
        glob = "/".join(f"{column.name}=*" for column in self.spec.layout)
        return {
            match.rpartition("/")[0]
            for match in files.find(
                self.spark, self.path, f"{glob}/delivery={delivery}"
            )
        }

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add a ``partition`` column with the name of each row's partition."""
        return self._placed(df).withColumn("partition", self._partition_name())

    def data_files(self) -> DataFrame:
        """List the ``partition``, ``delivery`` and ``bytes`` of each file in a delivered table without opening it."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        pattern = rf"/({'/'.join(f'{column.name}=[^/]*' for column in self.spec.layout)})/delivery=([^/]*)/[^/]*$"
        partition, delivery = (
            F.regexp_extract("path", pattern, group) for group in (1, 2)
        )
        parsed_df = files_df.select(
            partition, F.nullif(delivery, F.lit(_NULL_PARTITION)), "length"
        )
        return parsed_df.toDF("partition", "delivery", "bytes")

    def receipts(self) -> DataFrame:
        """Return one receipt (see :data:`RECEIPT_COLUMNS`) per completed delivery or append."""
        return self._receipts.read()

    def merge_receipts(self, at_least: int = 100) -> None:
        """Compact the individual receipt files once their count reaches ``at_least``."""
        self._receipts.recover()
        if len(files.find(self.spark, self._receipts.path, "*/receipt-*")) >= at_least:
            self._receipts.rewrite(
                [_SINGLE_PARTITION_NAME], lambda receipts: receipts.hint("rebalance")
            )

    def announce(self, df: DataFrame) -> None:
        """Write a receipt for events added by a rewrite, so that downstream loads pick them up."""
        self._write_receipt(
            uuid.uuid4().hex,
            **self._placed(df).agg(*self._receipt_contents()).first().asDict(),
        )

    def append(self, df: DataFrame) -> None:
        self._write_with_receipt(self._arranged(df), "append", uuid.uuid4().hex)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends through Spark's file sink. It must be the table's only writer."""
        writer = self._arranged(df, gather=False).writeStream
        return (
            writer.format("parquet")
            .partitionBy(*self._levels)
            .option("path", self.path)
        )

    def deliver(self, df: DataFrame, delivery: str, gather: bool = False) -> None:
        """Append rows exactly once, using ``delivery`` as the idempotency key.

        A retry completes an interrupted attempt and is a no-op after a successful one, even if its rows
        have since been compacted. Data is shuffled only if ``gather`` is set, to write one file per partition.
        """
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", delivery):
            raise ValueError(
                f"{delivery!r} can't name a delivery: use letters, digits, '_', '.' and '-'"
            )
        if not self._has_receipt(delivery):
            self.recover()
            prepared_df = self._arranged(df, gather)
            self._write_with_receipt(
                prepared_df.withColumn("delivery", F.lit(delivery)),
                "overwrite",
                delivery,
            )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite ``partitions`` (default: all) and any other partitions that ``df`` has rows for.

        Intended for data derived from other tables, which a rerun can recompute. A failed job leaves the
        previous rows in place. ``gather`` is unnecessary if the rows are already grouped by partition.
        """
        prepared_df = self._arranged(df, gather)
        existing_partitions = (
            self.partitions()
            if partitions is None
            else self._stored(self.path, partitions)
        )
        if not existing_partitions:
            self._write(prepared_df, "overwrite")
            return
        observation = Observation()
        self._write(
            prepared_df.observe(
                observation, F.collect_set(self._partition_name()).alias("names")
            ),
            "overwrite",
        )
        stale_partitions = existing_partitions.difference(observation.get["names"])
        map_concurrently(
            self.spark,
            lambda partition: self._write_empty(partition, "overwrite"),
            stale_partitions,
        )

    def rewrite(
        self, partitions: Iterable[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically replace partitions with the result of applying ``transform`` to their :meth:`scan`.

        The new rows are staged in a journal directory and committed with a single marker file. Readers then
        load these partitions from the journal until they have been copied into the table. If the copy is
        interrupted, the next writer completes it.
        """
        self.recover()
        if not (partitions := sorted(partitions)):
            return
        journal_dir = files.create_owned_dir(
            self.spark, f"{self.path}.rewrites/{uuid.uuid4().hex}"
        )
        try:
            initial_listing = self._stored(self.path, partitions, "/*")
            self._write(
                transform(self.scan(partitions)), "append", f"{journal_dir}/rows"
            )
            if self._stored(self.path, partitions, "/*") != initial_listing:
                raise RuntimeError(
                    f"another job wrote to {self.path} during its rewrite, which was given up"
                )
        except BaseException:
            files.remove_owned_dir(self.spark, journal_dir)
            raise
        commit_dir = files.create_owned_dir(self.spark, f"{journal_dir}/commit")
        files.write_note(self.spark, f"{commit_dir}/partitions", json.dumps(partitions))
        self.recover()

    def recover(self) -> None:
        """Apply a committed but unfinished rewrite, if there is one."""
        journal_dir, rewritten = self._open_rewrite()
        if journal_dir is not None:
            map_concurrently(
                self.spark,
                lambda name: self._copy_partition(f"{journal_dir}/rows", name),
                rewritten,
            )
            files.write_note(self.spark, f"{journal_dir}/finished", "")
            # Delete the commit marker first so that it never points to partially deleted data.
            files.remove_owned_dir(self.spark, f"{journal_dir}/commit")
            files.remove_owned_dir(self.spark, journal_dir)

    def insert_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append rows whose key is not in the table yet.

        The key must be unique within ``df`` and must determine the partition.
        """
        if not self.exists():
            self.append(df)
            return
        with cached(df):
            self.append(
                filter_new_rows(df, self.read(self.partitions_of(df)), key_columns)
            )

    def _open_rewrite(self) -> tuple[str | None, set[str]]:
        """Return the journal directory and partitions of a committed but unfinished rewrite, if any."""
        for commit_path in files.find(
            self.spark, f"{self.path}.rewrites", "*/commit/partitions"
        ):
            journal_dir = f"{self.path}.rewrites/{commit_path.partition('/')[0]}"
            if not files.exists(self.spark, f"{journal_dir}/finished"):
                return journal_dir, set(
                    json.loads(
                        files.read_text_file(
                            self.spark, f"{journal_dir}/commit/partitions"
                        )
                    )
                )
        return None, set()

    def _stored(
        self, root: str, partitions: Iterable[str], glob_suffix: str = ""
    ) -> set[str]:
        """Return the given partitions that exist, or the paths under them that match ``glob_suffix``."""
        names = ",".join(partitions)
        return (
            files.find(self.spark, root, f"{{{names}}}{glob_suffix}")
            if names
            else set()
        )

    def _scan_folder(self, root: str, partitions: Iterable[str] | None) -> DataFrame:
        if partitions is None:
            paths = [root] if files.exists(self.spark, root) else []
        else:
            paths = [f"{root}/{name}" for name in self._stored(root, partitions)]
        if not paths:
            return self._no_rows(self._stored_columns)
        return (
            self.spark.read.schema(to_ddl(self._stored_columns))
            .option("basePath", root)
            .parquet(*paths)
        )

    def _copy_partition(self, source_root: str, partition: str) -> None:
        df = self._scan_folder(source_root, [partition]).drop(
            *(column.name for column in self.spec.layout)
        )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(
            *(name for name in self._levels if name in df.columns)
        ).parquet(f"{self.path}/{partition}")

    def _write_with_receipt(self, df: DataFrame, mode: str, name: str) -> None:
        if "processed_time" in self.spec.columns:
            observation = Observation()
            self._write(df.observe(observation, *self._receipt_contents()), mode)
            self._write_receipt(name, **observation.get)
        else:
            self._write(df, mode)
            self._write_receipt(name)

    def _receipt_contents(self) -> list[Column]:
        micros = F.unix_micros("processed_time")
        partitions = F.collect_set(self._partition_name())
        return [
            F.min(micros).alias("earliest"),
            F.max(micros).alias("latest"),
            partitions.alias("partitions"),
        ]

    def _write_receipt(self, name: str, **fields: object) -> None:
        """Write a receipt with PyArrow to avoid launching a Spark job for a single row."""
        self._receipts.recover()
        pq.write_table(
            pa.Table.from_pylist([{"delivery": name, **fields}], _RECEIPT_ARROW_SCHEMA),
            buffer := io.BytesIO(),
        )
        files.write_note(self.spark, self._receipt_path(name), buffer.getvalue())

    def _has_receipt(self, name: str) -> bool:
        self._receipts.recover()
        if files.exists(self.spark, self._receipt_path(name)):
            return True
        compacted_files = files.find(self.spark, self._receipts.path, "*/part-*")
        return (
            bool(compacted_files)
            and not self.receipts().filter(F.col("delivery") == name).isEmpty()
        )

    def _receipt_path(self, name: str) -> str:
        return f"{self._receipts.path}/{_SINGLE_PARTITION_NAME}/receipt-{name}"

    @cached_property
    def _receipts(self) -> Table:
        return Table(
            self.spark,
            f"{self.path}.receipts",
            TableSpec(self.spec.schema, "receipts", RECEIPT_COLUMNS),
        )

    def _partitioning(self) -> PartitionLayout:
        return () if self.spec.layout == SINGLE_PARTITION else self.spec.layout

    def _partition_name(self) -> Column:
        segments = (
            f"'{c.name}=' || coalesce(string(`{c.name}`), '{_NULL_PARTITION}')"
            for c in self.spec.layout
        )
        return F.expr(" || '/' || ".join(segments))

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.spec.columns.items()
            )
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add any missing partition columns."""
        missing_columns = [
            column for column in self.spec.layout if column.name not in df.columns
        ]
        return df.selectExpr(
            "*",
            *(f"{column.expression} AS `{column.name}`" for column in missing_columns),
        )

    def _arranged(self, df: DataFrame, gather: bool = True) -> DataFrame:
        """Cast to the declared schema and add the partition columns.

        ``gather`` rebalances by partition to avoid small files; Spark splits oversized partitions.
        """
        prepared_df = self._placed(self._declared(df))
        partition_columns = [column.name for column in self._partitioning()]
        return (
            prepared_df.hint("rebalance", *partition_columns)
            if partition_columns and gather
            else prepared_df
        )

    def _write(self, df: DataFrame, mode: str, root: str | None = None) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        # Use a random attempt ID: Hadoop commits all task output under that ID, even from a killed application.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.partitionBy(*self._levels).parquet(root or self.path)

    def _write_empty(self, partition: str, mode: str) -> None:
        data_columns = {
            name: dtype
            for name, dtype in self.spec.columns.items()
            if name not in self._levels
        }
        self._no_rows(data_columns).write.mode(mode).parquet(f"{self.path}/{partition}")

    def _no_rows(self, schema: Columns) -> DataFrame:
        select_list = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
        )
        return self.spark.sql(f"SELECT {select_list} WHERE false")
