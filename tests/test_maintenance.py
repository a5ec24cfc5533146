"""Tests that compacting and restaging the staging tables never drops, duplicates or modifies rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from tests.compare import (
    assert_rows_equal,
    connect,
    get_expected_rows,
    list_parquet_files,
    run_with_injected_crashes,
)
from tests.rows import at, make_event, frame, make_message
from tunelake import files
from tunelake.plans.staging.compaction import compact_landing, compact_staging
from tunelake.plans.staging.landing import RAW_MESSAGES, restage
from tunelake.plans.staging.queries import compact_staging_tables
from tunelake.plans.staging.tables import (
    add_field,
    ingested_table,
    read_ingested,
    set_up_staging,
    staging_table,
)
from tunelake.schemas import LISTENS

PLAYS = [
    make_event(at(1)),
    make_event(at(2)),
    make_event(at(3)),
    make_event(None, processed_time=at(1)),
]


@pytest.fixture
def staging(spark, warehouse):
    set_up_staging(warehouse)
    table = warehouse.table(staging_table(LISTENS))
    for delivery_id in ("first", "second"):
        table.deliver(frame(spark, LISTENS.name, PLAYS), delivery_id)
    return table


def count_files_per_day(paths):
    return Counter(file.parts[-3] for file in paths if "year=2025" in file.parts)


def test_compaction_preserves_rows_across_crashes_and_replays(
    spark, warehouse, staging
):
    def verify_and_compact():
        assert_rows_equal(staging.read(), expected)
        compact_staging(warehouse)

    expected = frame(spark, LISTENS.name, PLAYS * 2).collect()
    assert run_with_injected_crashes(verify_and_compact) == 4
    staging.deliver(frame(spark, LISTENS.name, PLAYS), "first")
    assert_rows_equal(staging.read(), expected)
    assert count_files_per_day(list_parquet_files(staging)) == {
        "day=1": 1,
        "day=2": 1,
        "day=3": 2,
    }


def test_only_partitions_with_late_rows_are_recompacted(spark, warehouse, staging):
    compact_staging(warehouse)
    files_before = list_parquet_files(staging)
    staging.deliver(frame(spark, LISTENS.name, PLAYS[:1]), "late")
    compact_staging(warehouse)
    assert count_files_per_day(files_before ^ list_parquet_files(staging)) == {
        "day=1": 2
    }


def test_compaction_skips_partition_with_uncommitted_delivery(
    spark, warehouse, staging, monkeypatch
):
    late_plays = frame(spark, LISTENS.name, PLAYS[:1])
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_note", lambda *args: None)
        staging.deliver(late_plays, "interrupted")
    compact_staging(warehouse)
    staging.deliver(late_plays, "interrupted")
    assert staging.read().count() == 2 * len(PLAYS) + 1


def test_merged_receipts_still_prevent_duplicate_deliveries(spark, staging):
    assert run_with_injected_crashes(lambda: staging.merge_receipts(at_least=2)) == 4
    assert not list(Path(f"{staging.path}.receipts").rglob("receipt-*"))
    for delivery_id in ("first", "third"):
        staging.deliver(frame(spark, LISTENS.name, PLAYS), delivery_id)
    assert (staging.read().count(), staging.receipts().count()) == (3 * len(PLAYS), 3)


def test_raw_messages_are_compacted_except_for_latest_day(spark, warehouse):
    landing = warehouse.table(RAW_MESSAGES)
    messages = frame(
        spark,
        "topic_messages",
        [make_message(day, None) | {"broker_ts": at(day)} for day in (1, 2)],
    )
    for delivery_id in ("first", "second"):
        landing.deliver(messages, delivery_id)
    compact_landing(warehouse)
    assert_rows_equal(landing.read(), messages.union(messages))
    assert sorted(file.parts[-3][-2:] for file in list_parquet_files(landing)) == [
        "01",
        "02",
        "02",
    ]


def test_compaction_skips_files_at_target_size(warehouse, staging):
    files_before = list_parquet_files(staging)
    compact_staging(warehouse, target_bytes=1000)
    assert list_parquet_files(staging) == files_before


def test_compacted_partitions_match_input(spark, data_dir):
    partitions = compact_staging_tables(spark, data_dir).collect()
    assert_rows_equal(
        [row[:-2] for row in partitions],
        get_expected_rows(connect(data_dir), "staged_partitions"),
    )
    assert all(
        row.stored_bytes > 0 and (row.data_files == 1 or not row.closed)
        for row in partitions
    )


@pytest.mark.parametrize(
    "name, kind",
    [("artist", "string"), ("year", "int"), ("Tag", "string"), ("tag", "date")],
)
def test_add_field_rejects_invalid_name_or_unsupported_type(warehouse, name, kind):
    with pytest.raises(ValueError, match="new field"):
        add_field(warehouse, name, kind)
