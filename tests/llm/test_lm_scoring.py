"""Tests that cross-entropy differences match leave-one-out models retrained for each document."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal, read_source_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    tokenize_words,
)
from tunelake.llm import queries
from tunelake.llm.corpus import read_corpus
from tunelake.llm.lm_scoring import NgramModel, cross_entropy_difference

START, END, UNKNOWN = range(3)


def compute_expected_scores(rows, model):
    word_counts = Counter(
        word
        for _, text, source in rows
        if source == "target"
        for word in tokenize_words(text)
    )
    vocabulary = {
        word for word, count in word_counts.items() if count >= model.min_count
    }
    tokenized_docs = [
        [word if word in vocabulary else UNKNOWN for word in tokenize_words(text)]
        + [END]
        for _, text, _ in rows
    ]
    padded = [[START] * (model.order - 1) + tokens for tokens in tokenized_docs]
    windows = [
        list(zip(*(tokens[shift:] for shift in range(model.order))))
        for tokens in padded
    ]
    doc_ngram_counts = [
        Counter(
            window[start:] for window in doc_windows for start in range(model.order)
        )
        for doc_windows in windows
    ]

    def compute_cross_entropy(doc_index, train_indices, n_target_tokens):
        counts = sum((doc_ngram_counts[index] for index in train_indices), Counter())
        context_counts = Counter()
        for ngram, count in counts.items():
            context_counts[ngram[:-1]] += count
        scale = n_target_tokens / context_counts[()]
        bits = 0
        for window in windows[doc_index]:
            prob = (scale * counts[window[-1:]] + 1) / (
                n_target_tokens + len(vocabulary) + 2
            )
            for ngram in (window[-length:] for length in range(2, model.order + 1)):
                prob = (scale * counts[ngram] + model.prior * prob) / (
                    scale * context_counts[ngram[:-1]] + model.prior
                )
            bits -= math.log2(prob)
        return bits / len(windows[doc_index])

    for doc_index, tokens in enumerate(tokenized_docs):
        other_indices = [index for index in range(len(rows)) if index != doc_index]
        target_indices = [
            index for index in other_indices if rows[index][2] == "target"
        ]
        losses = [
            compute_cross_entropy(
                doc_index,
                train_indices,
                sum(len(tokenized_docs[index]) for index in target_indices),
            )
            for train_indices in (target_indices, other_indices)
        ]
        yield rows[doc_index][0], len(tokens), tokens.count(UNKNOWN), *losses, losses[
            0
        ] - losses[1]


@pytest.mark.parametrize(
    "model",
    [
        NgramModel(order=1),
        NgramModel(),
        NgramModel(order=3, prior=2, block_bytes=200, shard_entries=5000),
        NgramModel(block_bytes=200, shard_entries=5000, fan_out=4),
    ],
)
def test_scores_match_reference_on_edge_cases(spark, model):
    rows = [
        (
            seed,
            generate_text(40, seed, 25 + seed % 2 * 60),
            ["target", "other"][seed % 2],
        )
        for seed in range(30)
    ]
    rows += [
        (*row, "target" if row[0] in (900, 904, 905) else None)
        for row in EDGE_CASE_DOCUMENTS
    ]
    docs = documents(spark, rows)
    scores_df = cross_entropy_difference(
        docs, docs.filter("source = 'target' OR doc_id IS NULL"), model
    )
    assert_rows_equal(scores_df, compute_expected_scores(rows, model))


def test_empty_target_gives_zero_scores(spark):
    scores_df = cross_entropy_difference(
        documents(spark, EDGE_CASE_DOCUMENTS), documents(spark, [])
    ).select("score")
    assert_rows_equal(scores_df, [(0.0,)] * len(EDGE_CASE_DOCUMENTS))


def test_held_out_documents_in_target_language_score_lower(spark, medium_dir):
    docs = read_corpus(spark, medium_dir)
    scores_df = cross_entropy_difference(
        docs, docs.filter("lang = 'fr' AND doc_id % 2 = 0")
    )
    french_ids = {
        row["doc_id"]
        for row in read_source_rows(medium_dir, "documents")
        if row["lang"] == "fr"
    }
    held_out = scores_df.filter("doc_id % 2 = 1").collect()
    french_scores, other_scores = (
        [row.score for row in held_out if (row.doc_id in french_ids) == is_french]
        for is_french in (True, False)
    )
    assert np.less.outer(french_scores, other_scores).mean() >= 0.9


def test_query_scores_high_quality_documents_lower(spark, large_dir):
    scores = dict(
        queries.target_likeness_scores(spark, large_dir)
        .select("doc_id", "score")
        .collect()
    )
    labels = read_source_rows(large_dir, "labels")
    good_scores, bad_scores = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (1, 0)
    )
    assert len(scores) == len(read_source_rows(large_dir, "documents"))
    assert np.less.outer(good_scores, bad_scores).mean() >= 0.85
