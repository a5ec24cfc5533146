"""Tests that the Jaccard join matches a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import accumulate, combinations

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    read_source_documents,
    generate_text,
    tokenize_words,
)
from tunelake.llm import queries
from tunelake.llm.chosen_path import SearchPlan
from tunelake.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_classes,
)
from tunelake.llm.link_counts import TileSize


def brute_force_jaccard_classes(rows):
    """Yield the document id, cluster id, link count and cluster size for each row."""
    tokenized_docs = [tokenize_words(text) for _, text in rows]
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    clusters = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            link_counts[left] += 1
            link_counts[right] += 1
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    for (doc_id, _), members, n_links in zip(rows, clusters, link_counts):
        yield doc_id, min(
            {rows[member][0] for member in members} - {None}, default=None
        ), n_links, len(members)


def make_near_duplicate_corpus():
    """Build duplicates, variants with few or many edits, a chain of edits, and texts sharing only boilerplate."""
    variants = [
        replace_random_words(generate_text(200, 1), seed % 7, seed)
        for seed in range(90)
    ]
    edit_chain = accumulate(
        range(25),
        lambda text, seed: replace_random_words(text, 3, seed),
        initial=generate_text(200, 2),
    )
    boilerplate_texts = [
        f"{generate_text(150, 3)} {generate_text(30, 100 + seed)}" for seed in range(40)
    ]
    return list(
        enumerate([*variants, *edit_chain, *boilerplate_texts, "a b", "a  b\n", "b a"])
    )


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(), JoinSettings(bucket_limit=4, tile=TileSize(sets=12))],
    ids=["whole", "split"],
)
def test_clusters_and_link_counts_match_brute_force(spark, settings):
    rows = make_near_duplicate_corpus() + EDGE_CASE_DOCUMENTS
    assert_rows_equal(
        jaccard_classes(documents(spark, rows), settings),
        brute_force_jaccard_classes(rows),
    )


def test_high_recall_at_threshold_and_no_false_positives(spark):
    # 104 words yield 100 n-grams. The first 84 words yield 80 (at the threshold); the first 83 fall one short.
    pairs = [
        (generate_text(104, seed), generate_text(84 - seed % 2, seed))
        for seed in range(1000)
    ]
    clusters_df = jaccard_classes(
        documents(spark, enumerate(text for pair in pairs for text in pair))
    )
    matched_seeds = {
        row.doc_id // 2 for row in clusters_df.filter("n_links > 0").collect()
    }
    assert len(matched_seeds) >= 495 and not any(seed % 2 for seed in matched_seeds)


def test_higher_recall_requires_more_runs():
    runs = [SearchPlan.for_recall(0.8, recall).runs for recall in (0.5, 0.9, 0.999)]
    assert runs[0] < runs[1] < runs[2]
    assert SearchPlan.for_recall(1.0, 0.999).runs == 1


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(200, 1)
    expected_rows = [
        (3, text),
        (5, generate_text(80, 5)),
        (5, generate_text(80, 6)),
        (None, generate_text(80, 7)),
        (8, None),
    ]
    duplicate_rows = [
        (4, replace_random_words(text, 1, 1)),
        (None, text),
        expected_rows[1],
        expected_rows[3],
        (9, ""),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, duplicate_rows + expected_rows)),
        documents(spark, expected_rows),
    )


def test_deduplication_finds_same_clusters_without_counting_links(spark):
    rows = make_near_duplicate_corpus()
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), JoinSettings(tile=TileSize(sets=12))
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        {(class_id,) for _, class_id, _, _ in brute_force_jaccard_classes(rows)},
    )


def test_near_duplicate_query_matches_brute_force(spark, small_dir):
    assert_rows_equal(
        queries.near_duplicate_classes(spark, small_dir),
        brute_force_jaccard_classes(read_source_documents(small_dir)),
    )
