"""Tests that the repetition rules match brute-force n-gram counting."""

from __future__ import annotations

import random
from collections import defaultdict

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_source_documents,
    generate_text,
    tokenize_words,
)
from tunelake.llm import queries
from tunelake.llm.repetition import drop_repetitive, repetition_report


def find_repeated_ngrams(words, length):
    starts_by_ngram = defaultdict(list)
    for start in range(len(words) - length + 1):
        starts_by_ngram[tuple(words[start : start + length])].append(start)
    return [starts for starts in starts_by_ngram.values() if len(starts) > 1]


def find_covered_positions(words, length):
    return {
        start + offset
        for starts in find_repeated_ngrams(words, length)
        for start in starts
        for offset in range(length)
    }


def compute_base_metrics(doc_id, text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    n_symbols, n_repeated = sum(map((text or "").count, "#*$%&|<>")), len(
        find_covered_positions(words, 3)
    )
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a b\n\n \n \na b\na b\r\n<#>"),
        (2, "la " * 5000),
    ]
    actual_rows = repetition_report(documents(spark, rows)).collect()
    assert_rows_equal(
        [row[:7] for row in actual_rows], [compute_base_metrics(*row) for row in rows]
    )


def test_maximal_repeats(spark):
    def compute_repeat_metrics(words):
        padded = ["^", *words, "$"]
        maximal_lengths = [
            length
            for length in range(3, len(words))
            for starts in find_repeated_ngrams(words, length)
            if len({padded[start] for start in starts}) > 1
            and len({padded[start + length + 1] for start in starts}) > 1
        ]
        return (
            sum(n >= 5 for n in maximal_lengths),
            sum(len(words[index]) for index in find_covered_positions(words, 5)),
            max(maximal_lengths, default=0),
        )

    rng = random.Random(1)
    tokenized_docs = [
        rng.choices(["a", "bé", "ccc"][: rng.randint(1, 3)], k=rng.randrange(60))
        for _ in range(200)
    ]
    report_df = repetition_report(
        documents(spark, enumerate(map(" ".join, tokenized_docs)))
    )
    expected_rows = [
        (doc_id, *compute_repeat_metrics(words))
        for doc_id, words in enumerate(tokenized_docs)
    ]
    assert_rows_equal(
        report_df.select("doc_id", "n_repeats", "covered_chars", "longest_repeat"),
        expected_rows,
    )


def test_enforces_each_threshold_and_preserves_clean_rows(spark):
    def make_repeated_text(repeat_length, gap_length):
        return f"{generate_text(repeat_length, 1)} {generate_text(gap_length, 2)} {generate_text(repeat_length, 1)}"

    clean_rows = [
        (1, generate_text(50, 1)),
        (2, make_repeated_text(12, 70)),
        (3, make_repeated_text(100, 600)),
        *[(None, make_repeated_text(150, 3000))] * 2,
    ]
    rejected_rows = [
        (5, generate_text(49, 1)),
        (6, make_repeated_text(40, 20)),
        (7, make_repeated_text(40, 140)),
        (8, make_repeated_text(101, 600)),
        (9, None),
    ]
    docs = documents(spark, clean_rows + rejected_rows)
    assert_rows_equal(
        repetition_report(docs).filter("NOT kept AND NOT base_failed").select("doc_id"),
        [(7,), (8,)],
    )
    assert_rows_equal(drop_repetitive(docs), documents(spark, clean_rows))


def test_repetition_quality_query_matches_reference(spark, small_dir):
    actual_rows = queries.repetition_quality(spark, small_dir).collect()
    assert_rows_equal(
        [row[:7] for row in actual_rows],
        [compute_base_metrics(*row) for row in read_source_documents(small_dir)],
    )
    assert not any(row.kept and row.base_failed for row in actual_rows)
