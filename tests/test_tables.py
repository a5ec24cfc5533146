"""Tests for table writes, temporary storage and session configuration."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_rows_equal,
    settings,
    list_parquet_files,
    run_with_injected_crashes,
    unreadable,
)
from tests.rows import at
from tunelake import files
from tunelake.execution import materialize, release_materialized, run_concurrently
from tunelake.schemas import columns
from tunelake.session import configure
from tunelake.sinks.changes import ChangeTable, AggregateSpec, KeyedSpec
from tunelake.sinks.tables import (
    SINGLE_PARTITION,
    Table,
    TableSpec,
    by_date,
    by_hash,
    by_month,
)

COLUMNS = "id int, ts timestamp, note string"
LAYOUTS = {
    "whole": SINGLE_PARTITION,
    "date": by_date("ts"),
    "month": by_month("ts"),
    "hash": by_hash("id"),
}
INITIAL_ROWS = [(1, at(1), "a"), (2, at(2), "b"), (None, None, "c")]


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(values, COLUMNS)


def create_populated_table(warehouse, make_df, layout):
    table = warehouse.table(
        TableSpec("test", "notes", columns(COLUMNS), LAYOUTS[layout])
    )
    table.replace(make_df(INITIAL_ROWS))
    return table


@pytest.mark.parametrize("layout", LAYOUTS)
def test_replace_overwrites_all_existing_rows(warehouse, rows, layout):
    table = create_populated_table(warehouse, rows, layout)
    table.replace(rows(INITIAL_ROWS[1:2]))
    assert_rows_equal(table.read(), INITIAL_ROWS[1:2])
    table.replace(rows([]))
    assert_rows_equal(table.read(), [])


@pytest.mark.parametrize("layout", ["whole", "date"])
def test_failed_replace_preserves_existing_rows(warehouse, rows, layout):
    table = create_populated_table(warehouse, rows, layout)
    with pytest.raises(Exception, match="planned"):
        table.replace(
            rows(INITIAL_ROWS).withColumn(
                "note", F.expr("if(id = 2, raise_error('planned'), 'new')")
            )
        )
    assert_rows_equal(table.read(), INITIAL_ROWS)


def create_keyed_table(warehouse, make_df, layout="date"):
    table = warehouse.table(
        KeyedSpec("test", "notes", columns(COLUMNS), LAYOUTS[layout], key=("id", "ts"))
    )
    table.upsert(make_df(INITIAL_ROWS))
    return table


@pytest.mark.parametrize("layout", ["whole", "date", "hash"])
def test_upsert_matches_null_keys_and_is_idempotent(warehouse, rows, layout):
    table = create_keyed_table(warehouse, rows, layout)
    changes = [(None, None, "changed"), (3, at(2), "new")]
    for batch in (changes, changes, []):
        table.upsert(rows(batch))
        assert_rows_equal(table.read(), INITIAL_ROWS[:2] + changes)


def test_upsert_does_not_read_or_rewrite_existing_files(spark, warehouse):
    table = warehouse.table(
        KeyedSpec("test", "users", columns("id bigint, level string"), key=("id",))
    )
    table.upsert(spark.range(500_000).withColumn("level", F.lit("free")))
    with unreadable(files_before := list_parquet_files(table)):
        table.upsert(spark.range(40).withColumn("level", F.lit("paid")))
    assert len(list_parquet_files(table) ^ files_before) == 1
    assert_rows_equal(
        table.read().groupBy("level").count(), [("free", 499_960), ("paid", 40)]
    )


def test_replace_keys_deletes_rows_and_writes_only_affected_partitions(warehouse, rows):
    table = create_keyed_table(warehouse, rows)
    files_before = list_parquet_files(table)
    table.replace_keys(rows(INITIAL_ROWS[:1]), rows([]))
    assert_rows_equal(table.read(), INITIAL_ROWS[1:])
    assert {file.parts[-3] for file in files_before ^ list_parquet_files(table)} == {
        "event_date=2025-01-01"
    }


def test_compaction_does_not_restore_deleted_rows(warehouse, rows):
    table = create_keyed_table(warehouse, rows, "whole")
    table.replace_keys(rows(INITIAL_ROWS[:1]), rows([]))
    for note in "xy":
        table.upsert(rows([(2, at(2), note)]))
    assert run_with_injected_crashes(table.compact) == 4
    assert len({file.parent for file in list_parquet_files(table)}) == 2
    assert_rows_equal(table.read(), [(2, at(2), "y"), INITIAL_ROWS[2]])
    table.replace(rows(INITIAL_ROWS[:1]))
    assert_rows_equal(table.read(), INITIAL_ROWS[:1])


def test_replayed_batch_is_applied_once_with_auto_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ChangeTable, "max_versions", 3)
    spec = AggregateSpec(
        "test",
        "total",
        columns("id bigint"),
        fold=lambda df: df.selectExpr("sum(id) AS id"),
    )
    table = warehouse.table(spec)
    for batch_id in (1, 2, 3, 4, 4, 5):
        table.merge(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    assert_rows_equal(table.read(), [(15,)])
    assert len({file.parent for file in list_parquet_files(table)}) == 3


def test_rewrite_is_atomic_on_failure(warehouse, rows, monkeypatch):
    def truncate_partition_and_fail(table, root, partition):
        table._write_empty(partition, "overwrite")
        raise OSError("planned")

    table = create_populated_table(warehouse, rows, "date")
    with pytest.raises(Exception, match="planned"):
        table.rewrite(
            table.partitions(),
            lambda df: df.filter("if(id = 2, raise_error('planned'), true)"),
        )
    assert_rows_equal(table.read(), INITIAL_ROWS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned"):
        patch.setattr(Table, "_copy_partition", truncate_partition_and_fail)
        table.rewrite(table.partitions(), lambda df: df.filter("note <> 'a'"))
    assert_rows_equal(table.read(), INITIAL_ROWS[1:])
    table.recover()
    assert_rows_equal(table.read(), INITIAL_ROWS[1:])
    assert not list(Path(f"{table.path}.rewrites").iterdir())


def test_rewrite_aborts_on_concurrent_write_to_same_partition(warehouse, rows):
    def simulate_concurrent_write(df):
        table.deliver(rows(INITIAL_ROWS), "late")
        return df

    table = warehouse.table(
        TableSpec("test", "notes", columns(COLUMNS), by_date("ts"), delivered=True)
    )
    table.deliver(rows(INITIAL_ROWS), "first")
    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite(table.partitions(), simulate_concurrent_write)
    assert_rows_equal(table.read(), INITIAL_ROWS * 2)


def test_append_ignores_orphaned_task_output_from_killed_application(warehouse, rows):
    table = create_populated_table(warehouse, rows, "date")
    new_rows = [(3, at(3), "d")]
    rows(new_rows).write.parquet(
        f"{table.path}/_temporary/0/task_202501030000_0001_m_000000/event_date=2025-01-03"
    )
    table.insert_missing(rows(new_rows), ["id", "ts"])
    assert_rows_equal(table.read(), INITIAL_ROWS + new_rows)


def test_repeated_delivery_overwrites_only_its_own_rows(warehouse, rows):
    table = warehouse.table(
        TableSpec("test", "notes", columns(COLUMNS), by_date("ts"), delivered=True)
    )
    for delivery_id in ("first", "second", "second"):
        table.deliver(rows(INITIAL_ROWS), delivery_id)
    assert_rows_equal(table.read(), INITIAL_ROWS * 2)


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    empty_df = warehouse.table(TableSpec("test", "absent", columns(COLUMNS))).read()
    assert (dict(empty_df.dtypes), empty_df.count()) == (columns(COLUMNS), 0)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_existing_dir_is_not_reused_or_removed_as_temp_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temp_dir(spark, str(tmp_path))
    files.remove_owned_dir(spark, str(tmp_path))
    assert tmp_path.is_dir()


def test_release_materialized_deletes_files_immediately(spark):
    materialized_df = materialize(spark.range(1, numPartitions=1))
    (file,) = materialized_df.inputFiles()
    release_materialized(materialized_df)
    assert not files.exists(spark, file)


def test_concurrent_actions_finish_even_if_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_configure_preserves_session_tuning_and_forces_utc(spark):
    session_conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.codegen.hugeMethodLimit": "12345",
    }
    with settings(spark, session_conf):
        assert [configure(spark).conf.get(key) for key in session_conf] == [
            "UTC",
            "12345",
        ]
