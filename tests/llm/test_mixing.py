"""Tests that temperature-based source mixing meets its targets and budget."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, tokenize_words
from tunelake.llm.mixing import Mix, mix_documents, build_mixing_plan

SOURCES = ["hot"] * 1500 + ["warm"] * 400 + [None] * 100
ROWS = [
    (doc_id, "word " * (doc_id % 9), source) for doc_id, source in enumerate(SOURCES)
]
TOKENS_PER_SOURCE = Counter(
    source for _, text, source in ROWS for _ in range(len(tokenize_words(text)) + 1)
)


def plan(spark, settings):
    samples = build_mixing_plan(documents(spark, ROWS), settings).collect()
    return samples, {row.source: row.weight for row in samples}


def test_exponent_meets_target_entropy(spark):
    samples, weights = plan(spark, Mix(target_entropy=0.9, max_epochs=50))
    raw_weights = {
        source: tokens ** samples[0].exponent
        for source, tokens in TOKENS_PER_SOURCE.items()
    }
    assert weights == pytest.approx(
        {
            source: weight / sum(raw_weights.values())
            for source, weight in raw_weights.items()
        }
    )
    assert -sum(
        weight * math.log(weight, 3) for weight in weights.values()
    ) == pytest.approx(0.9, abs=1e-5)


def test_max_epochs_takes_precedence_and_quotas_fill_in_epoch_order(spark):
    samples, weights = plan(
        spark, Mix(target_entropy=1, max_epochs=3.5, budget=1, block_documents=16)
    )
    assert weights[None] * TOKENS_PER_SOURCE.total() / TOKENS_PER_SOURCE[
        None
    ] == pytest.approx(3.5, abs=1e-4)
    by_source = defaultdict(list)
    for row in sorted(samples, key=lambda row: row.position):
        by_source[row.source].append(row)
    for source, source_samples in by_source.items():
        quota, sample_counts = weights[source] * TOKENS_PER_SOURCE.total(), Counter(
            row.doc_id for row in source_samples
        )
        assert quota - 10 < sum(row.n_tokens for row in source_samples) <= quota
        epochs = quota / TOKENS_PER_SOURCE[source]
        assert {
            sample_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        } == {math.floor(epochs), math.ceil(epochs)}
        assert [row.epoch for row in source_samples] == sorted(
            row.epoch for row in source_samples
        )
    first_epoch, second_epoch = (
        [row.doc_id for row in by_source[None] if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert sorted(first_epoch) != first_epoch != second_epoch


def test_mixing_is_independent_of_row_order(spark):
    expected_rows = [ROWS[row.doc_id] for row in plan(spark, Mix())[0]]
    assert_rows_equal(
        mix_documents(documents(spark, ROWS[::-1]).repartition(3)),
        documents(spark, expected_rows),
    )


def test_integer_budget_with_single_source_repeats_all_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    assert_rows_equal(
        mix_documents(docs, Mix(budget=2), tokens=F.col("n_chars")), docs.union(docs)
    )


@pytest.mark.parametrize("ordinary", [0, 300])
def test_source_with_heavily_duplicated_row_fills_quota(spark, ordinary):
    rows = [
        (doc_id, "two words", "hot" if doc_id < ordinary else f"s{doc_id % 19}")
        for doc_id in range(3000)
    ]
    docs = documents(spark, [*rows, *[(None, "same again", "hot")] * 1500])
    samples = build_mixing_plan(docs).collect()
    hot_samples = [row for row in samples if row.source == "hot"]
    assert (
        len(hot_samples)
        == len({row.position for row in hot_samples})
        == math.floor(hot_samples[0].weight * Mix().budget * 4500)
    )
    assert sum(row.doc_id is None for row in hot_samples) / len(
        hot_samples
    ) == pytest.approx(1500 / (1500 + ordinary), abs=0.05)
    assert_rows_equal(
        mix_documents(docs).select("doc_id", "source"), [row[:2] for row in samples]
    )


def test_rows_differing_only_in_extra_columns_are_sampled_individually(spark):
    docs = spark.range(100).selectExpr(
        "1L AS doc_id", "'same' AS text", "'s' AS source", "map('page', id) AS notes"
    )
    pages, repartitioned_pages = (
        sorted(
            row.notes["page"] for row in mix_documents(df, Mix(budget=0.5)).collect()
        )
        for df in (docs, docs.repartition(3))
    )
    assert pages == repartitioned_pages and len(pages) == len(set(pages)) == 50


def test_balanced_sources_keep_every_document_once(spark):
    rows = [(doc_id, "word " * (doc_id % 9), f"s{doc_id % 7}") for doc_id in range(500)]
    samples_df = build_mixing_plan(documents(spark, rows)).select(
        "doc_id", "epoch", "exponent"
    )
    assert_rows_equal(samples_df, [(doc_id, 0, 1.0) for doc_id in range(500)])


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        Mix(budget=3, max_epochs=2)
