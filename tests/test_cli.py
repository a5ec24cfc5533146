"""End-to-end CLI tests against a shared warehouse populated with the commands an operator would run."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal, list_parquet_files
from tests.rows import (
    at,
    write_stream_input_file,
    make_message,
    make_play_message,
    sample,
)
from tunelake.catalog import get_all_queries
from tunelake.cli import main
from tunelake.plans.learning.churn import CHURN_SCORES
from tunelake.plans.reports import REPORTS
from tunelake.plans.staging.quarantine import QUARANTINE
from tunelake.plans.staging.tables import read_ingested
from tunelake.plans.warehouse import incremental, models
from tunelake.schemas import SONGS
from tunelake.sinks.tables import Warehouse
from tunelake.streaming.live import LIVE_JOBS

# Synthetic data: three plays plus a duplicate, a page view, three failed logins then a success, and malformed JSON.
MESSAGES = [
    *(
        make_play_message(offset, ts, state="AK")
        for offset, ts in enumerate([at(1), at(2), at(3), at(2)])
    ),
    make_play_message(0, at(1), topic="page_view_events"),
    *(
        make_play_message(
            attempt, at(1, second=attempt), topic="auth_events", success=attempt == 3
        )
        for attempt in range(4)
    ),
    make_message(9, "{"),
]


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    write_stream_input_file(input_dir, MESSAGES)
    return str(input_dir)


@pytest.fixture(scope="module")
def lake(spark, inbox, tmp_path_factory):
    lake_dir = tmp_path_factory.mktemp("lake")
    (lake_dir / "songs.csv").write_text(
        ",".join(SONGS) + "\nS1,Oda,One,200,1,1,-5,1,120,1999,40,-80,Ash\n"
    )
    warehouse = Warehouse(spark, str(lake_dir / "warehouse"))
    run(warehouse, "setup")
    run(warehouse, "load", "songs", str(lake_dir / "songs.csv"))
    run(warehouse, "ingest", "--source", inbox, "--once", "--record-health")
    run(warehouse, "dedup", "--settle", "0")
    run(warehouse, "build", "--layer", "bronze")
    return warehouse


@pytest.fixture
def result_of(spark, tmp_path):
    def run_and_read_output(warehouse, *command):
        run(warehouse, *command, "--output", str(tmp_path / "result"))
        return spark.read.parquet(str(tmp_path / "result"))

    return run_and_read_output


def run(warehouse, *command):
    assert main([*command, "--warehouse", warehouse.root]) == 0


def test_report_filters_by_date_range(lake, result_of):
    ranking_df = result_of(
        lake, "report", "top_artists", "--since", "2025-01-02", "--until", "2025-01-02"
    )
    assert_rows_equal(
        ranking_df, [("2025-01", 1, "Oda", 1, 1), ("all", 1, "Oda", 1, 1)]
    )


def test_staging_retains_duplicates_dropped_from_bronze(lake, result_of):
    volumes_df = result_of(
        lake, "report", "event_volume_hourly", "--since", "2025-01-02"
    )
    assert_rows_equal(
        volumes_df.select("event_hour", "events"), [(at(2), 2), (at(3), 1)]
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_is_registered_and_tables_match_its_signature(name):
    report_fn, *tables = REPORTS[name]
    required_params = [
        p.name
        for p in inspect.signature(report_fn).parameters.values()
        if p.default is p.empty
    ]
    assert name in get_all_queries()
    assert tables == [
        {"wide": "wide_streams", "samples": "metric_samples"}.get(param, param)
        for param in required_params
    ]


def test_sql_queries_stored_tables(lake, result_of):
    statement = """SELECT title, count(*) AS plays, (SELECT count(*) FROM staging.listen_events) AS staged
        FROM analytics.fact_streams JOIN dim.dim_songs ON song_key = song_id GROUP BY title"""
    assert_rows_equal(result_of(lake, "sql", statement), [("One", 3, 4)])


def test_build_only_rebuilds_selected_model(lake):
    files_before = {
        model.name: list_parquet_files(lake.table(model.table))
        for model in models.MODELS
    }
    run(lake, "build", "--only", "wide_streams")
    rebuilt = [
        model.name
        for model in models.MODELS
        if list_parquet_files(lake.table(model.table)) != files_before[model.name]
    ]
    assert rebuilt == ["wide_streams"]


def test_daily_refresh_logs_row_counts(lake):
    run(lake, "refresh", "2999-01-01", "--layer", "bronze")
    assert_rows_equal(
        lake.table(models.REFRESH_LOG)
        .read()
        .filter("model = 'wide_streams'")
        .select("row_count"),
        [(3,)],
    )


def test_update_defers_rows_staged_within_settle_delay(lake):
    run(lake, "update", "--settle", "86400")
    assert not lake.table(incremental.FACTS).exists()
    run(lake, "update", "--settle", "0")
    assert lake.table(incremental.FACTS).read().dropna().count() == 4


@pytest.mark.parametrize(
    "job", [name for name in LIVE_JOBS if name != "recommendations"]
)
def test_live_jobs_produce_output_from_broker_messages(lake, inbox, result_of, job):
    run(lake, "live", job, "--source", inbox, "--once")
    assert not result_of(lake, "show", job).isEmpty()


def test_lag_report_includes_scraped_and_recorded_metrics(
    lake, result_of, tmp_path_factory
):
    scrape_dir = tmp_path_factory.mktemp("scrapes")
    write_stream_input_file(
        scrape_dir,
        [sample("kafka_consumergroup_lag", at(1), 7, consumergroup="other")],
        "metric_samples",
    )
    run(lake, "metrics", str(scrape_dir), "--once")
    lag_df = result_of(lake, "report", "consumer_lag_by_topic")
    assert_rows_equal(
        lag_df.select("consumergroup", "lag").distinct(),
        [("other", 7.0), ("ingest", 0.0)],
    )


def test_train_and_sketch_commands_write_results(lake, result_of):
    run(lake, "train", "churn")
    assert lake.table(CHURN_SCORES).exists()
    assert_rows_equal(
        result_of(lake, "sketch").filter("grain = 'all'"), [("free", "all", None, 1, 1)]
    )


def test_run_command_builds_dashboard_panels_from_messages(
    warehouse, lake, inbox, result_of
):
    run(warehouse, "setup")
    run(warehouse, "load", "songs", str(Path(lake.root).with_name("songs.csv")))
    assert_rows_equal(
        result_of(warehouse, "run", "--source", inbox).filter("panel = 'state'"),
        [("state", "Alaska", 3, 1)],
    )


def test_backfill_stages_or_quarantines_every_message(warehouse, inbox):
    run(warehouse, "backfill", inbox, "--name", "january")
    assert (
        read_ingested(warehouse).count(),
        warehouse.table(QUARANTINE).read().count(),
    ) == (len(MESSAGES) - 1, 1)


def test_ingest_commits_offsets_and_supports_compaction_and_restaging(
    warehouse, inbox, result_of
):
    run(
        warehouse,
        "ingest",
        "--source",
        inbox,
        "--once",
        "--group",
        "--compact-every",
        "1",
    )
    offsets_df = result_of(warehouse, "offsets").filter("topic = 'listen_events'")
    assert_rows_equal(offsets_df, [("staging-ingest", "listen_events", 0, 10)])
    run(warehouse, "restage", "2025-01-20", "2025-01-21", "--add-field", "tag=string")
    run(warehouse, "compact")
    assert read_ingested(warehouse).filter("tag IS NULL").count() == len(MESSAGES) - 1


def test_report_fails_on_missing_table(warehouse, capsys):
    assert main(["report", "tier_split", "--warehouse", warehouse.root]) == 1
    assert "wide_streams has not been written yet" in capsys.readouterr().err


def test_live_recommendations_fail_without_model(warehouse, inbox):
    assert (
        main(
            [
                "live",
                "recommendations",
                "--source",
                inbox,
                "--once",
                "--warehouse",
                warehouse.root,
            ]
        )
        == 1
    )


def test_query_runs_without_warehouse(spark, small_dir, capsys):
    assert main(["query", "auth_success_rate", "--data", small_dir]) == 0
    assert "success_rate" in capsys.readouterr().out


def test_list_command_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
