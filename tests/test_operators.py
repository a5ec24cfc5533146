"""Tests that the skew-resistant operators match naive reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby, permutations, product

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_rows_equal, connect, get_expected_rows, settings
from tests.rows import at
from tunelake.execution import materialize
from tunelake.functions.clock import HOUR, MINUTE
from tunelake.functions.numbers import format_decimal
from tunelake.operators import cooccurrence
from tunelake.operators.combine import semi_join, anti_join, repeat_rows
from tunelake.operators.cooccurrence import find_top_neighbours
from tunelake.operators.fuzzy import fuzzy_join, with_signatures
from tunelake.operators.graph import (
    connected_components,
    hitting_probability,
    page_rank,
)
from tunelake.operators.ordered import (
    collapse_runs,
    with_next,
    with_position,
    with_preceding_aggregate,
)
from tunelake.operators.timeline import count_in_range, fill_gaps, funnel_depth
from tunelake.plans.behaviour import queries as behaviour
from tunelake.plans.discovery import queries as discovery


@pytest.fixture(scope="module")
def groups():
    """Return sorted (place, value) pairs for a null key, a single-row key and a hot key."""
    rng = random.Random(1)
    sizes = {None: 40, "lone": 1, "hot": 300}
    return {
        key: [(p, rng.randrange(3)) for p in sorted(rng.sample(range(400), n))]
        for key, n in sizes.items()
    }


@pytest.fixture(scope="module")
def grouped(spark, groups):
    rows = [(key, *pair) for key, pairs in groups.items() for pair in pairs]
    return spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)), "key string, place int, value int"
    )


@pytest.fixture(params=[1, 7, 1000])
def chunk(request, spark):
    """Return a chunk ID expression, ranging from one row per chunk to one chunk per group."""
    return F.expr(f"place div {request.param}")


def test_with_next_finds_next_row_across_chunks(grouped, groups, chunk):
    expected = [
        (key, place, next_place)
        for key, pairs in groups.items()
        for (place, _), (next_place, _) in zip(pairs, [*pairs[1:], (None, None)])
    ]
    assert_rows_equal(
        with_next(grouped, ["key"], ["place"], chunk, ["place"]).select(
            "key", "place", "next.place"
        ),
        expected,
    )


def test_running_totals_carry_across_chunks(grouped, groups, chunk):
    expected = [
        (key, *pair, total)
        for key, pairs in groups.items()
        for pair, total in zip(pairs, [None, *accumulate(value for _, value in pairs)])
    ]
    assert_rows_equal(
        with_preceding_aggregate(grouped, ["key"], ["place"], chunk, F.sum, "value"),
        expected,
    )


def test_runs_are_merged_across_chunks(grouped, groups, chunk):
    runs = collapse_runs(
        grouped,
        ["key"],
        ["place", "value"],
        chunk,
        lambda a, b: a["value"] == b["value"],
    )
    expected_runs = [
        (key, list(run))
        for key, pairs in groups.items()
        for _, run in groupby(pairs, lambda pair: pair[1])
    ]
    expected = [(key, run[0][0], run[-1][0], len(run)) for key, run in expected_runs]
    assert_rows_equal(
        runs.select("key", "first.place", "last.place", "length"), expected
    )


def test_positions_are_consecutive_when_group_spans_partitions(grouped, groups):
    expected = [
        (key, *pair, position)
        for key, pairs in groups.items()
        for position, pair in enumerate(pairs)
    ]
    with settings(
        grouped.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert_rows_equal(with_position(grouped, ["key"], ["place"]), expected)


def test_semi_and_anti_joins_are_null_safe(spark):
    left = spark.createDataFrame([(None, 1), (None, 2), (1, None)], "a int, b int")
    right = spark.createDataFrame([(None, 1), (None, 1), (1, 1)], "a int, b int")
    assert_rows_equal(semi_join(left, right, ["a", "b"]), [(None, 1)])
    assert_rows_equal(anti_join(left, right, ["a", "b"]), [(None, 2), (1, None)])


def test_repeat_rows_supports_counts_above_array_size_limit(spark):
    repeated = repeat_rows(spark.range(1), F.lit(25_001), "number")
    assert_rows_equal(
        repeated.selectExpr("count(*)", "count(DISTINCT number)", "max(number)"),
        [(25_001, 25_001, 25_000)],
    )


def test_gaps_are_filled_within_time_range_of_each_key(spark):
    counts = spark.createDataFrame(
        [("a", at(1, 1), 5), ("a", at(1, 3), 6), ("b", at(9), 7)], ["key", "hour", "n"]
    )
    expected = [
        ("a", at(1, 1), 5),
        ("a", at(1, 2), 0),
        ("a", at(1, 3), 6),
        ("b", at(9), 7),
    ]
    assert_rows_equal(fill_gaps(counts, ["key"], "hour", HOUR), expected)


@pytest.mark.parametrize("start, end", [(0, 10), (-5, 0), (3, 3)])
def test_count_in_range(spark, start, end):
    rng = random.Random(start)
    anchors, points = (
        [(rng.randrange(3), rng.randrange(10, 50)) for _ in range(60)] for _ in range(2)
    )
    in_range = {
        (key, t): [
            point_t for k, point_t in points if k == key and start <= point_t - t <= end
        ]
        for key, t in anchors
    }
    expected = [
        (key, at(1, 0, t), len(times), at(1, 0, min(times)) if times else None)
        for (key, t), times in in_range.items()
    ]
    rows = [
        (key, at(1, 0, t), source is anchors, source is points)
        for source in (anchors, points)
        for key, t in source
    ]
    events = spark.createDataFrame(rows, ["key", "ts", "is_anchor", "is_point"])
    assert_rows_equal(
        count_in_range(events, ["key"], start * MINUTE, end * MINUTE), expected
    )


def test_funnel_depth_across_hours_and_ties(spark):
    rng = random.Random(1)
    events = [
        (
            rng.randrange(150),
            rng.randint(1, 4),
            at(1, rng.randrange(3), rng.randrange(3)),
        )
        for _ in range(1500)
    ]
    progress = {key: (0, None) for key, _, _ in events}
    for key, step, ts in sorted(events, key=lambda event: event[2]):
        if step == progress[key][0] + 1 and ts != progress[key][1]:
            progress[key] = step, ts
    assert {depth for depth, _ in progress.values()} == {0, 1, 2, 3, 4}
    actual = funnel_depth(
        spark.createDataFrame(events, ["key", "step", "ts"]), ["key"], 4
    )
    assert_rows_equal(actual, [(key, depth) for key, (depth, _) in progress.items()])


@pytest.mark.parametrize("small_basket", [1, 10, 1000], ids=["all", "few", "none"])
def test_top_neighbours_are_exact_for_any_basket_size_threshold(spark, small_basket):
    rng = random.Random(1)
    baskets = [
        rng.sample(range(60), size)
        for size in [60, 45, 30, 20, 12, *(rng.randint(1, 6) for _ in range(70))]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    candidates = defaultdict(list)
    for (item, neighbour), pair_count in Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    ).items():
        if pair_count >= 2:
            candidates[item].append((-pair_count, neighbour))
    expected = [
        (
            item,
            rank,
            neighbour,
            -neg_count,
            -neg_count / (item_counts[item] + item_counts[neighbour] + neg_count),
        )
        for item, neighbours in candidates.items()
        for rank, (neg_count, neighbour) in enumerate(sorted(neighbours)[:3], start=1)
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2
    assert_rows_equal(
        find_top_neighbours(
            spark.createDataFrame(basket_items, ["basket", "item"]), 3, 2, small_basket
        ),
        expected,
    )


def test_large_basket_pairs_are_not_materialized(spark, monkeypatch):
    def materialize_and_count(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    row_counts, rng = [], random.Random(1)
    monkeypatch.setattr(cooccurrence, "materialize", materialize_and_count)
    basket_items = [
        (basket, item) for basket in range(12) for item in rng.sample(range(1000), 500)
    ]
    assert (
        find_top_neighbours(
            spark.createDataFrame(basket_items, ["basket", "item"]), 10, 2
        ).count()
        > 9000
    )
    assert max(row_counts) <= 11 * 1000


def test_long_titles_with_common_prefix_have_bounded_signatures_and_candidates(spark):
    titles = spark.createDataFrame(
        [(0, f"{'la' * 248} {number:03}") for number in range(600)], ["block", "text"]
    )
    probes, entries = with_signatures(
        titles, titles.toDF("block", "entry_text"), ["block"], 2
    )
    assert (probes.count(), entries.count()) == (600 * 30, 600 * 6)
    assert entries.groupBy("signature").count().agg(F.max("count")).first()[0] <= 100


@pytest.mark.parametrize("frame", ["{}", "ab{}", "b{}ba"])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, frame):
    rng = random.Random(1)
    probes, entries = (
        {
            (rng.randrange(2), "".join(rng.choices("ab\U0001f3b5", k=rng.randrange(9))))
            for _ in range(200)
        }
        for _ in range(2)
    )
    entries = {(block, frame.format(text)) for block, text in entries} | {(2, "abab")}
    probes |= {(2, text) for _, text in probes}
    expected = [
        (block, text, entry, distance)
        for (block, text), (entry_block, entry) in product(probes, entries)
        if block == entry_block
        and (distance := brute_force.edit_distance(text, entry)) <= 2
    ]
    actual = fuzzy_join(
        spark.createDataFrame(list(probes), ["block", "text"]),
        spark.createDataFrame(list(entries), ["block", "entry_text"]),
        ["block"],
        max_edits=2,
    )
    assert_rows_equal(
        actual.select("block", "text", "entry_text", "distance").distinct(), expected
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 500),
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 400), 999]),
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, ["source", "target"])),
        expected,
    )


def test_page_rank_without_broadcast(spark):
    rng = random.Random(1)
    edges = [
        (
            f"n{rng.randrange(30)}",
            f"n{rng.choice([0, rng.randrange(36)])}",
            rng.randint(1, 5),
        )
        for _ in range(400)
    ]
    nodes = sorted({node for edge in edges for node in edge[:2]} | {"alone"})
    edges_df = spark.createDataFrame(
        [*edges, ("alone", None, 1)], ["source", "target", "weight"]
    )
    scores = dict(
        page_rank(edges_df, broadcast_bytes=0).select("node", "score").collect()
    )
    assert scores == pytest.approx(brute_force.page_rank(nodes, edges), rel=1e-3)


def test_artist_flow_rank(spark, data_dir):
    transitions = get_expected_rows(connect(data_dir), "artist_moves")
    edges = [row for row in transitions if row[1] not in (None, row[0])]
    artists = sorted({artist for artist, _, _ in transitions})
    ranked = discovery.artist_flow_rank(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in ranked],
        [
            (name, sum(n for _, target, n in edges if target == name))
            for name in artists
        ],
    )
    scores = {row.artist_name: row.score for row in ranked}
    assert scores == pytest.approx(brute_force.page_rank(artists, edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_hitting_probability(spark):
    edges = [
        ("a", "a", 500),
        ("a", "b", 1),
        ("a", None, 3),
        ("b", "a", 1),
        ("b", "goal", 1),
        ("b", "lost", 2),
    ]
    edges += [("goal", "a", 1), ("lost", "lost", 9), ("lost", None, 1)]
    edges_df = spark.createDataFrame(edges, ["source", "target", "weight"])
    actual = hitting_probability(edges_df, spark.createDataFrame([("goal",)], ["node"]))
    expected = brute_force.hitting_probability(
        ["a", "b", "goal", "lost"], edges, ["goal"]
    )
    assert dict(actual.collect()) == pytest.approx(
        {node: prob for node, prob in expected.items() if prob}, rel=1e-4
    )


def test_hitting_probability_with_slowly_converging_cycle_in_large_graph(spark):
    rare_pages = [f"rare {number}" for number in range(5000)]
    edges = [
        ("a", "b", 9999 * 5000),
        ("b", "a", 9999),
        ("b", None, 1),
        *(("a", page, 1) for page in rare_pages),
    ]
    edges += [(page, target, 1) for page in rare_pages for target in ("goal", None)]
    edges_df = spark.createDataFrame(edges, ["source", "target", "weight"])
    actual = dict(
        hitting_probability(
            edges_df, spark.createDataFrame([("goal",)], ["node"])
        ).collect()
    )
    prob_from_a = 0.5e-4 / (1 - 0.9999**2)
    assert actual == pytest.approx(
        {"goal": 1, "a": prob_from_a, "b": 0.9999 * prob_from_a}
        | dict.fromkeys(rare_pages, 0.5),
        rel=1e-9,
    )


def test_page_upgrade_probability(spark, data_dir):
    transitions = get_expected_rows(connect(data_dir), "state_moves")
    edges = [
        (row[:2], None if row[2] is None else row[2:4], row[4]) for row in transitions
    ]
    states = sorted({state for state, _, _ in edges})
    expected = brute_force.hitting_probability(
        states, edges, [state for state in states if state[1] == "Submit Upgrade"]
    )
    actual = behaviour.page_upgrade_probability(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*s, sum(n for source, _, n in edges if source == s)) for s in states],
    )
    assert {row[:2]: row.upgrade_probability for row in actual} == pytest.approx(
        expected, rel=1e-4, abs=0
    )


def test_coordinates_are_formatted_without_scientific_notation(spark):
    texts = [
        "41.25",
        "-87.0",
        "0.0",
        "0.0005",
        "-0.000012",
        "10000000.0",
        "-123456789.5",
    ]
    numbers = spark.createDataFrame([(float(text),) for text in texts], "value double")
    assert_rows_equal(
        numbers.select(format_decimal(F.col("value"))), [(text,) for text in texts]
    )
