"""Helpers for comparing Spark results with expected rows and with the SQL definitions."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tunelake import definitions, files
from tunelake.schemas import SOURCE_TABLES
from tunelake.sinks.tables import Table

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the source tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
    return connection


def get_expected_rows(connection: duckdb.DuckDBPyConnection, name: str) -> list[tuple]:
    return connection.sql(definitions.sql(name)).fetchall()


def get_expected_columns(
    connection: duckdb.DuckDBPyConnection, name: str
) -> list[tuple[str, str]]:
    """Return a SQL definition's schema as (column name, Spark type) pairs."""
    result = connection.sql(definitions.sql(name))
    return list(
        zip(
            result.columns,
            (
                _SPARK_TYPES.get(str(data_type), str(data_type).lower())
                for data_type in result.types
            ),
        )
    )


def read_source_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_parquet_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


@contextmanager
def unreadable(spoiled: Iterable[Path]):
    """Temporarily corrupt the given files so that reading any of them fails."""
    contents = {file: file.read_bytes() for file in spoiled}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


def run_with_injected_crashes(action: Callable[[], object]) -> int:
    """Retry an action until it succeeds, injecting a crash right after the first write to each location.

    Returns the number of injected crashes.
    """

    def inject_crash(write: Callable, get_location: Callable[..., str]) -> Callable:
        def write_then_crash(*args):
            write(*args)
            if (
                location := re.sub("[0-9a-f]{32}", "", get_location(*args))
            ) not in crash_locations:
                crash_locations.add(location)
                raise OSError("planned crash")

        return write_then_crash

    crash_locations = set()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Table, "_write", inject_crash(Table._write, lambda table, *_: table.path)
        )
        patch.setattr(
            Table,
            "_copy_partition",
            inject_crash(Table._copy_partition, lambda table, *_: f"{table.path} copy"),
        )
        patch.setattr(
            files,
            "write_note",
            inject_crash(files.write_note, lambda _, path, text: path),
        )
        for crashes in itertools.count():
            crashes_before = len(crash_locations)
            try:
                action()
            except Exception:
                if len(crash_locations) == crashes_before:
                    raise
            else:
                return crashes


def override_source_table(
    connection: duckdb.DuckDBPyConnection, table: str, query: str
) -> None:
    """Replace a source table's view with the result of a query."""
    connection.sql(f"CREATE TABLE {table}_substitute AS {query}")
    connection.sql(f"CREATE OR REPLACE VIEW {table} AS FROM {table}_substitute")


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}")
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, allowing for rounding in floating-point sums."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_definition(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, name: str
) -> None:
    """Assert that a DataFrame has the same column names, column types and rows as a SQL definition."""
    assert actual.dtypes == get_expected_columns(
        connection, name
    ), f"{actual.dtypes} are not the columns of {name}"
    assert_rows_equal(actual, get_expected_rows(connection, name))


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
