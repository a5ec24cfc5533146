"""Scalability tests for physical query plans and partition sizes under data skew."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_definition,
    assert_rows_equal,
    connect,
    settings,
    list_parquet_files,
)
from tests.rows import at, make_event, frame
from tunelake.execution import materialize
from tunelake.operators import lookups, ordered
from tunelake.operators.ranking import deduplicate_by_key
from tunelake.plans.behaviour import journeys
from tunelake.plans.behaviour.listening import concurrent_plays_peak
from tunelake.plans.learning.recommender import recommend_unheard_songs
from tunelake.plans.loads import run_incremental_load
from tunelake.plans.monitoring import queries as monitoring
from tunelake.plans.staging.bronze import build_bronze
from tunelake.plans.staging.parsing import stage_events
from tunelake.plans.staging.tables import staging_table
from tunelake.plans.stored import StoredTables
from tunelake.plans.warehouse import facts, models, users
from tunelake.plans.warehouse.adhoc import (
    build_lazy_star_schema,
    build_lazy_wide_streams,
)
from tunelake.schemas import EVENT_KEY, LISTENS, TOPIC_NAMES
from tunelake.sinks.tables import Table
from tunelake.sources.tables import read_table, read_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SKEWED_ROWS = 90_000
SCALED_SKEW_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_partitions(rows):
    """Run a query and return (largest partition bytes, total bytes) for each shuffle."""
    execution = rows._jdf.queryExecution()
    execution.toRdd().count()
    sizes = []
    nodes = [execution.executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            partition_bytes = list(node.mapStats().get().bytesByPartitionId())
            sizes.append((max(partition_bytes), sum(partition_bytes)))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return sizes


def get_shuffled_columns(rows):
    """Return the set of column names for each shuffle in the query plan."""
    shuffles = []
    nodes = [rows._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed events: a third belong to one user session and another third are duplicates of a single event."""
    ids_df = spark.range(SKEWED_ROWS).selectExpr("if(id % 3 = 1, 1, id) AS n")
    return ids_df.selectExpr(
        *(
            f"if(n % 3 = 0, 0, n div 30) AS {name}"
            for name in ("user_id", "session_id")
        ),
        *(
            f"timestamp_seconds(1735689600 + n * 10) AS {name}"
            for name in ("ts", "processed_time")
        ),
        *(f"'{name}' AS {name}" for name in ("first_name", "last_name", "gender")),
        "int(n) AS item_in_session",
        "1L AS registration",
        "if(hash(n) > 0, 'free', 'paid') AS level",
        "array('NextSong', 'Upgrade', 'Submit Upgrade')[pmod(hash(n, 1), 3)] AS page",
    )


ORDERED_JOBS = {
    "user_history": users.dim_users,
    "page_transitions": journeys.page_transitions,
    "upgrade_funnel": journeys.upgrade_funnel,
    "first_copies": lambda events: deduplicate_by_key(
        events, EVENT_KEY, ["processed_time"]
    ),
}


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_hot_key_is_split_across_partitions(spark, skewed, name):
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        sizes = measure_shuffle_partitions(ORDERED_JOBS[name](skewed))
    assert max(largest for largest, _ in sizes) < 0.15 * max(
        total for _, total in sizes
    )


@pytest.mark.parametrize("name", ["user_history", "page_transitions", "upgrade_funnel"])
def test_hot_key_within_one_hour_is_split_across_partitions(
    spark, skewed, monkeypatch, name
):
    burst_df = skewed.withColumn("ts", F.expr("timestamp_millis(item_in_session * 30)"))
    expected = ORDERED_JOBS[name](burst_df).collect()
    monkeypatch.setattr(ordered, "CHUNK_ROWS", 500)
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        result = ORDERED_JOBS[name](burst_df)
        sizes = measure_shuffle_partitions(result)
    assert max(largest for largest, _ in sizes) < 0.15 * max(
        total for _, total in sizes
    )
    assert_rows_equal(result, expected)


def test_concurrent_plays_peak_splits_skewed_hour_across_partitions(spark, skewed):
    burst_df = skewed.withColumns(
        {
            "ts": F.expr("timestamp_millis(item_in_session * 30)"),
            "duration": F.lit(200.0),
        }
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        sizes = measure_shuffle_partitions(concurrent_plays_peak(burst_df))
    assert max(largest for largest, _ in sizes) < 0.15 * max(
        total for _, total in sizes
    )


def test_star_schema_needs_no_broadcast_or_cartesian_join(spark, small_dir):
    expected = build_lazy_wide_streams(spark, small_dir).collect()
    with settings(spark, NO_BROADCAST_CONF):
        wide_df = build_lazy_wide_streams(spark, small_dir)
        assert_rows_equal(wide_df, expected)
    assert not re.search("Broadcast|Cartesian", plan_of(wide_df))


def test_panels_join_each_dimension_once(spark, odd_dir):
    wide_df = build_lazy_wide_streams(spark, odd_dir)
    assert plan_of(wide_df).count("Join ") == 5
    assert_matches_definition(wide_df, connect(odd_dir), "wide_streams")


@pytest.mark.parametrize(
    "model", [models.FACT_STREAMS, models.WIDE_STREAMS], ids=lambda model: model.name
)
def test_build_shuffles_plays_once_without_broadcast(
    spark, warehouse, odd_dir, monkeypatch, model
):
    def record_shuffles(table, rows, mode, original_write=Table._write):
        shuffles.extend(get_shuffled_columns(rows))
        original_write(table, rows, mode)

    tables = dict(build_lazy_star_schema(spark, odd_dir))
    shuffles = []
    tables["fact_streams"] = materialize(tables["fact_streams"])
    monkeypatch.setattr(Table, "_write", record_shuffles)
    with settings(spark, NO_BROADCAST_CONF):
        stored_df = models.build_models(warehouse, tables, [[model]])[model.name]
    assert (
        sum(bool(column_names & {"ts", "timestamp"}) for column_names in shuffles) == 1
    )
    assert_matches_definition(stored_df, connect(odd_dir), model.name)
    table = warehouse.table(model.table)
    assert (
        len(list_parquet_files(table))
        < len(table.partitions()) + spark.sparkContext.defaultParallelism
    )


def test_day_batches_balance_skewed_day_and_hot_key(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BATCH_ROWS", 1000)
    df = spark.range(12_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, nullif(id % 50, 1)) AS key",
        "if(id % 7 = 0, NULL, timestamp_seconds(if(id % 2 = 0, 0, id * 100))) AS ts",
    )
    lookup_df = spark.range(60).selectExpr("nullif(id % 40, 2) AS key", "id AS value")
    batches = lookups.DayBatches(df, "id")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = batches.look_up(batches.rows(), lookup_df, ["key"], "left")
    assert_rows_equal(joined_df.drop("batch"), df.join(lookup_df, "key", "left"))
    assert (
        max(
            size
            for _, size in batches.rows()
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 1200
    )


def test_day_batches_spread_duplicates_without_losing_join_matches(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BATCH_ROWS", 100)
    ids_df = spark.range(7200, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS n"
    )
    df = ids_df.selectExpr("n % 50 AS key", "timestamp_seconds(n * 100) AS ts")
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS value")
    batches = lookups.DayBatches(df, "key")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = batches.look_up(batches.rows(), lookup_df, ["key"])
    assert_rows_equal(joined_df.drop("batch"), df.join(lookup_df, "key"))
    assert (
        max(
            size
            for _, size in batches.rows()
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 200
    )


def test_bronze_shuffles_and_sorts_whole_rows_once(
    spark, warehouse, small_dir, monkeypatch
):
    writes = []
    monkeypatch.setattr(
        Table,
        "_write",
        lambda _, rows, mode: writes.append(rows.sortWithinPartitions("event_date")),
    )
    build_bronze(warehouse, read_tables(spark, small_dir, *TOPIC_NAMES))
    assert [
        (plan.count("Exchange "), plan.count("Sort [")) for plan in map(plan_of, writes)
    ] == [(1, 1)] * 3


def test_user_key_lookup_uses_skew_join_without_broadcast(spark, skewed):
    users_df = materialize(users.dim_users(skewed))
    with settings(spark, NO_BROADCAST_CONF | SCALED_SKEW_CONF):
        count_df = facts.with_user_key(skewed, users_df).agg(F.count("user_key"))
        assert_rows_equal(count_df, [(SKEWED_ROWS,)])
    assert "skew=true" in plan_of(count_df)


def test_top_ranked_songs_use_skew_join_without_broadcast(spark):
    ranked_df = spark.range(500).selectExpr(
        "0 AS taste", "id AS position", "string(id) AS song_id", "1d AS score"
    )
    plays_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS user_id", "0 AS taste", "'7' AS song_id"
    )
    with settings(spark, NO_BROADCAST_CONF | SCALED_SKEW_CONF):
        count_df = recommend_unheard_songs(
            ranked_df, plays_df.drop("song_id"), plays_df.drop("taste")
        ).agg(F.count("*"))
        assert_rows_equal(count_df, [(200_000,)])
    assert re.search(r"skew=true\) \[[^]]*position", plan_of(count_df))


def test_ingest_parses_json_once_without_shuffle_or_python_udf(spark, small_dir):
    plan = plan_of(
        stage_events(read_table(spark, small_dir, "topic_messages"), LISTENS)
    )
    assert plan.count("from_json(") == 1
    assert "EqualTo(topic,listen_events)" in plan
    assert not re.search("Exchange|Python", plan)


def test_panels_push_down_filters_and_prune_columns(spark, small_dir):
    assert "EqualTo(metric,kafka_consumergroup_lag)" in plan_of(
        monitoring.consumer_lag_by_topic(spark, small_dir)
    )
    scans = re.findall(
        r"PushedFilters: .*", plan_of(monitoring.event_volume_hourly(spark, small_dir))
    )
    assert (
        scans
        == ["PushedFilters: [IsNotNull(ts)], ReadSchema: struct<ts:timestamp>"] * 3
    )


def test_high_water_mark_filter_is_pushed_down(spark, warehouse):
    def record_plan(load):
        plans.append(plan_of(load.new.select("ts")))

    table = warehouse.table(staging_table(LISTENS))
    plans = []
    for day in (1, 2):
        table.deliver(frame(spark, LISTENS.name, [make_event(at(day))]), f"day-{day}")
        run_incremental_load(warehouse, "test", table.read(), record_plan)
    assert "GreaterThan(processed_time,2025-01-01" in plans[1]


def test_date_range_prunes_partitions(spark, warehouse):
    table = warehouse.table(staging_table(LISTENS))
    table.deliver(
        frame(
            spark,
            LISTENS.name,
            [make_event(at(day), year=2025, month=1, day=day) for day in (1, 2)],
        ),
        "test",
    )
    for file in list_parquet_files(table):
        if "day=1" in file.parts:
            file.write_text("made unreadable for the test")
    assert_rows_equal(
        StoredTables(warehouse, since=at(2).date())[LISTENS.name].select("ts"),
        [(at(2),)],
    )
