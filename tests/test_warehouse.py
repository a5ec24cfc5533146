"""Tests for the star schema: edge cases, failed and repeated builds, and incremental loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from hashlib import md5
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_definition,
    assert_rows_equal,
    connect,
    get_expected_rows,
    read_source_rows,
    list_parquet_files,
    override_source_table,
    run_with_injected_crashes,
    unreadable,
)
from tests.rows import at, make_event, frame, make_star_schema_sources
from tunelake.plans.quality.star import key_integrity
from tunelake.plans.staging.tables import staging_table
from tunelake.plans.warehouse import dimensions, incremental, models, queries, users
from tunelake.schemas import LISTENS
from tunelake.sinks.tables import Table

OPEN_END_DATE = date(9999, 12, 31)
SCD_COLUMNS = ("level", "row_activation_date", "row_expiration_date", "current_row")


def day(number):
    return at(number).date()


def build_models_in_memory(spark, plays):
    """Return the source and model DataFrames for the given plays without writing them to the warehouse."""
    tables = make_star_schema_sources(spark, plays)
    for model in models.MODELS:
        tables[model.name] = model.compute(spark, tables)
    return tables


def test_dim_datetime(spark, small_dir):
    datetime_df = dimensions.dim_datetime(spark)
    assert_matches_definition(datetime_df, connect(small_dir), "dim_datetime")
    sat_to_mon_df = datetime_df.filter(F.col("date_hour").isin(at(4), at(5), at(6)))
    expected = [
        ("2025010400", 7, True),
        ("2025010500", 1, True),
        ("2025010600", 2, False),
    ]
    assert_rows_equal(
        sat_to_mon_df.select("date_key", "day_of_week", "weekend_flag"), expected
    )


def test_level_change_is_effective_from_start_of_day(spark):
    tables = build_models_in_memory(
        spark,
        [make_event(at(1)), make_event(at(5, 8)), make_event(at(5, 12), level="paid")],
    )
    assert_rows_equal(
        tables["dim_users"].select(*SCD_COLUMNS),
        [("free", day(1), day(5), 0), ("paid", day(5), OPEN_END_DATE, 1)],
    )
    expected_levels = [(at(1), "free"), (at(5, 8), "paid"), (at(5, 12), "paid")]
    assert_rows_equal(
        tables["wide_streams"].select("timestamp", "level"), expected_levels
    )


def test_two_same_day_level_changes_duplicate_user_key_but_not_plays(spark):
    tables = build_models_in_memory(
        spark,
        [
            make_event(at(1, 8)),
            make_event(at(1, 9), level="paid"),
            make_event(at(1, 10)),
        ],
    )
    user_key = md5(b"1-2025-01-01-free").hexdigest()
    assert tables["dim_users"].filter(F.col("user_key") == user_key).count() == 2
    assert_rows_equal(tables["wide_streams"].select("user_key"), [(user_key,)] * 3)


def test_unmatched_dimension_lookup_keeps_fact_and_drops_wide_row(spark):
    unmatched = [
        {"state": "ZZ"},
        {"song": "Other"},
        {"artist": None},
        {"user_id": None},
    ]
    plays = [
        make_event(at(1), artist='"O\\da"'),
        make_event(at(1, second=-1)),
        *(make_event(at(2), **fields) for fields in unmatched),
    ]
    tables = build_models_in_memory(spark, plays)
    assert tables["fact_streams"].count() == len(plays)
    assert_rows_equal(
        tables["wide_streams"].select("timestamp", "artist_name", "state"),
        [(at(1), "Oda", "Abland")],
    )


def test_key_integrity_reports_orphan_facts(spark):
    tables = build_models_in_memory(
        spark, [make_event(at(1)), make_event(at(2), city="Elm")]
    )
    tables["dim_locations"] = tables["dim_locations"].filter("city = 'Ash'")
    report_df = key_integrity(
        **{name: tables[name] for name in models.WIDE_STREAMS.inputs}
    )
    assert_rows_equal(
        report_df.filter("orphan_facts > 0").select("dimension", "orphan_facts"),
        [("dim_locations", 1)],
    )


def test_key_integrity_reports_empty_dimensions(spark):
    tables = build_models_in_memory(spark, [])
    report_df = key_integrity(
        **{name: tables[name] for name in models.WIDE_STREAMS.inputs}
    )
    assert_rows_equal(
        report_df.filter("keys = 0"),
        [("dim_users", 0, 0, 0, 0, 0), ("dim_locations", 0, 0, 0, 0, 0)],
    )


def test_failed_model_preserves_its_table_and_skips_only_downstream_models(
    spark, warehouse
):
    models.build_models(warehouse, make_star_schema_sources(spark, [make_event(at(1))]))

    def failing_dim_users(listen_events):
        return users.dim_users(listen_events).withColumn(
            "level", F.raise_error("planned")
        )

    first_layer = [
        replace(model, logic=failing_dim_users) if model is models.DIM_USERS else model
        for model in models.DIMENSIONS
    ]
    sources = make_star_schema_sources(
        spark, [make_event(at(1)), make_event(at(2), user_id=2, city="Elm")]
    )
    with pytest.raises(
        models.BuildError,
        match="failed: dim_users; skipped: fact_streams, wide_streams",
    ):
        models.build_models(warehouse, sources, [first_layer, *models.LAYERS[1:]])
    row_counts = {
        model.name: warehouse.table(model.table).read().count()
        for model in models.MODELS[3:]
    }
    assert row_counts == {
        "dim_locations": 2,
        "dim_users": 1,
        "fact_streams": 1,
        "wide_streams": 1,
    }


def test_refresh_overwrites_tables_with_data_as_of_run_date(spark, warehouse):
    sources = make_star_schema_sources(
        spark,
        [
            make_event(at(1)),
            make_event(at(1, 5), processed_time=at(2)),
            make_event(at(3)),
        ],
    )
    for run_date in (day(3), day(1)):
        models.refresh(warehouse, sources, run_date)
    assert_rows_equal(
        warehouse.table(models.WIDE_STREAMS.table).read().select("timestamp"),
        [(at(1),)],
    )
    log_df = warehouse.table(models.REFRESH_LOG).read()
    assert_rows_equal(
        log_df.filter("model = 'fact_streams'").drop("model"),
        [(day(3), 3), (day(1), 1)],
    )


def test_last_two_refreshes_match_full_builds(spark, odd_dir):
    last_day = max(
        play["processed_time"] for play in read_source_rows(odd_dir, "listen_events")
    ).date()
    expected = []
    for run_date in (last_day - timedelta(days=1), last_day):
        connection = connect(odd_dir)
        override_source_table(
            connection,
            "listen_events",
            f"FROM listen_events WHERE processed_time::DATE <= '{run_date}'",
        )
        expected += [
            (run_date, model, row_count)
            for _, model, row_count, *_ in get_expected_rows(
                connection, "warehouse_full_build"
            )
        ]
    assert_rows_equal(queries.warehouse_daily_refresh(spark, odd_dir), expected)


# Later loads expire a current SCD row, split a historical one, backdate an activation, and add null user_id or ts.
LOADS = [
    [
        make_event(at(2)),
        make_event(at(6)),
        make_event(at(6)),
        make_event(at(3), user_id=2),
        make_event(at(3), user_id=None, city=None),
    ],
    [
        make_event(at(9), level="paid"),
        make_event(at(4), level="paid", processed_time=at(9)),
    ],
    [
        make_event(at(1), processed_time=at(20)),
        make_event(at(19), user_id=None, city=None),
    ],
    [make_event(None, user_id=2, processed_time=at(21))],
]


def assert_intraday_matches_full_build(warehouse, tables):
    for spec in (incremental.LOCATIONS, incremental.USERS, incremental.FACTS):
        assert_rows_equal(
            warehouse.table(spec).read().select(tables[spec.name].columns),
            tables[spec.name],
        )


def test_each_incremental_load_matches_full_build(spark, warehouse):
    for plays in accumulate(LOADS):
        tables = build_models_in_memory(spark, plays)
        assert incremental.update_facts(warehouse, tables["listen_events"], tables)
        assert_intraday_matches_full_build(warehouse, tables)
    assert not incremental.update_facts(warehouse, tables["listen_events"], tables)


def test_load_can_be_retried_with_more_rows_after_high_water_mark_write_fails(
    spark, warehouse, monkeypatch
):
    def run_load(plays):
        tables = build_models_in_memory(spark, plays)
        incremental.update_facts(warehouse, tables["listen_events"], tables)
        return tables

    def fail_on_control_table(table, *args, original_replace=Table.replace):
        if table.spec.schema == "control":
            raise OSError("planned")
        original_replace(table, *args)

    first, second, third, _ = accumulate(LOADS)
    run_load(first)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned"):
        patch.setattr(Table, "replace", fail_on_control_table)
        run_load(second)
    assert_intraday_matches_full_build(warehouse, run_load(third))


def test_load_recovers_from_crash_after_each_write(spark, warehouse):
    first, second = (
        build_models_in_memory(spark, plays) for plays in accumulate(LOADS[:2])
    )
    incremental.update_facts(warehouse, first["listen_events"], first)
    assert (
        run_with_injected_crashes(
            lambda: incremental.update_facts(warehouse, second["listen_events"], second)
        )
        >= 4
    )
    assert_intraday_matches_full_build(warehouse, second)


def test_late_play_scans_only_partitions_of_affected_user(spark, warehouse):
    history = [
        make_event(at(2)),
        *(make_event(at(number), user_id=2) for number in (3, 4)),
    ]
    new_plays = [
        make_event(at(1), level="paid", processed_time=at(9)),
        make_event(at(9), user_id=2),
    ]
    staging = warehouse.table(staging_table(LISTENS))
    tables = build_models_in_memory(spark, history + new_plays)
    staging.deliver(frame(spark, LISTENS.name, history), "history")
    incremental.update_facts(warehouse, staging.read(), tables, staging.receipts())
    staging.deliver(frame(spark, LISTENS.name, new_plays), "load")
    with unreadable(
        file
        for file in list_parquet_files(staging)
        if {"day=3", "day=4"} & set(file.parts)
    ):
        incremental.update_facts(warehouse, staging.read(), tables, staging.receipts())
    assert_intraday_matches_full_build(warehouse, tables)


def test_late_play_does_not_rewrite_history_of_other_users(spark, warehouse):
    history = [
        make_event(at(1)),
        make_event(at(2), user_id=2),
        make_event(at(3), user_id=2),
    ]
    new_plays = [
        make_event(at(1, 5), processed_time=at(9)),
        make_event(at(9), user_id=2),
    ]
    snapshots = []
    for plays in (history, history + new_plays):
        incremental.update_facts(
            warehouse,
            frame(spark, "listen_events", plays),
            build_models_in_memory(spark, []),
        )
        snapshots.append(list_parquet_files(warehouse.table(incremental.FACTS)))
    changed_partitions = {file.parts[-3] for file in snapshots[0] ^ snapshots[1]}
    assert changed_partitions == {"event_date=2025-01-01", "event_date=2025-01-09"}
