"""Test substring deduplication against a brute-force sliding-window implementation."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    read_source_documents,
    generate_text,
)
from tunelake.llm import queries
from tunelake.llm.substring_dedup import remove_repeated_substrings


def brute_force_substring_dedup(rows, length):
    """Yield the ID, size in bytes, removed spans and retained bytes of each document."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes


def assert_matches_brute_force(spark, rows, length=400, **options):
    actual = remove_repeated_substrings(
        documents(spark, rows), length, **options
    ).collect()
    assert_rows_equal(
        [(*row[:2], list(map(tuple, row.spans)), row.kept) for row in actual],
        brute_force_substring_dedup(rows, length),
    )


def test_handles_edge_cases_near_duplicates_and_shared_passages(spark):
    passage = generate_text(100, 1)
    rows = [
        (i, f"{generate_text(i, i)} {passage} {generate_text(60, -i)}")
        for i in range(2, 30)
    ]
    rows += [
        (40, generate_text(900, 40)),
        (41, replace_random_words(generate_text(900, 40), 5, 1)),
        (42, f"{generate_text(90, 42)} | {generate_text(90, 42)}"),
    ]
    assert_matches_brute_force(spark, rows + EDGE_CASE_DOCUMENTS, shard_bytes=5000)


def test_matches_respect_minimum_length_and_document_boundaries(spark):
    first, second, third = (
        "".join(random.Random(seed).choices("abcdef", k=400)) for seed in range(3)
    )
    texts = [
        f"<{first}>",
        f"({first})",
        f"<{second[1:]}>",
        f"({second[1:]})",
        third[:200],
        third[200:],
        third,
    ]
    assert_matches_brute_force(
        spark,
        list(
            enumerate(
                [*texts, "x" * 400, "y" * 401, "ab" * 201, (third[:333] * 3)[:733]]
            )
        ),
    )


@pytest.mark.parametrize("length", [1, 12, 400])
def test_splitting_skewed_anchors_preserves_matches(spark, length):
    rng = random.Random(length)
    shared_text = "".join(rng.choices("ab", k=length - 1))
    affixes = [
        ["".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(2)]
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark,
        [(i, shared_text.join(pair)) for i, pair in enumerate(affixes)],
        length,
        crowd=2,
    )


def test_partial_utf8_character_is_preserved_in_bytes_and_replaced_in_text(spark):
    actual_df = remove_repeated_substrings(
        documents(spark, [(1, "abcé"), (2, "abcè!")]), length=4
    )
    assert_rows_equal(
        actual_df.select("kept", "text"), [(b"\xa9", "\ufffd"), (b"\xa8!", "\ufffd!")]
    )


def test_repeated_substrings_query_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_substring_dedup(
            read_source_documents(small_dir), 400
        )
    ]
    assert_rows_equal(queries.repeated_substrings(spark, small_dir), expected)
