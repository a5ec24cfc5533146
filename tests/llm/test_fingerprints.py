"""Tests that prefix hash comparisons match direct string comparisons."""

from __future__ import annotations

import random
from os.path import commonprefix
from statistics import mean

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    generate_text,
)
from tunelake.llm.fingerprints import (
    common_extensions,
    fingerprint,
    fingerprint_documents,
    likeness,
    spans_equal,
)


def test_span_equality_and_common_extensions(spark):
    rng = random.Random(1)
    left, right = (
        "".join(rng.choices("\x00\U0010ffff", [9, 1], k=200)) for _ in range(2)
    )
    spans = [
        [rng.randrange(205), rng.randrange(205), rng.randrange(12)] for _ in range(500)
    ]
    expected_equal = [
        max(i, j) + n <= 200 and left[i : i + n] == right[j : j + n]
        for i, j, n in spans
    ]
    expected_extensions = [
        len(commonprefix([left[i:], right[j:]])) for i, j, _ in spans
    ]
    long_text = generate_text(70_000, 1)
    rows = [
        (left, right, spans, [span[:2] for span in spans]),
        (
            f"{long_text}a",
            f"x{long_text}b",
            [[0, 1, len(long_text)], [0, 1, len(long_text) + 1]],
            [[0, 1]],
        ),
        (None, "a", [[0, 0, 0], [-1, 0, 1]], [[0, 0], [-1, 0]]),
        ("a", "a", None, None),
    ]
    result_df = spark.createDataFrame(
        rows, ["left", "right", "spans", "starts"]
    ).select(
        spans_equal("left", "right", "spans"),
        common_extensions("left", "right", "starts"),
    )
    assert_rows_equal(
        result_df,
        [
            (expected_equal, expected_extensions),
            ([True, False], [len(long_text)]),
            ([True, False], [0, 0]),
            (None, None),
        ],
    )


def test_texts_and_fingerprints_map_one_to_one(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(["\x00", "\x00\x00", "ab", "ba", "a" * 9999 + "b" + "a" * 10_000]),
    ]
    actual_rows = fingerprint_documents(documents(spark, rows)).collect()
    assert_rows_equal([(row.doc_id, row.text) for row in actual_rows], rows)
    pairs = {(row.text or "", row.fingerprint) for row in actual_rows}
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})
    assert max(len(digest) for _, digest in pairs) < 550


def test_similarity_approximates_common_prefix_and_suffix_ratio(spark):
    rng = random.Random(1)
    pairs = [("", ""), ("", "a"), ("aaaa", "aa"), ("same " * 99, "same " * 99)]
    for seed in range(300):
        text = generate_text(rng.choice([2, 30, 900]), seed)
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        pairs.append(
            (text, text[:start] + "#" * rng.choice([1, 50, 3000]) + text[end:])
        )
    pairs_df = spark.createDataFrame(pairs, ["left", "right"])
    for left, right, score in pairs_df.select(
        "*", likeness(fingerprint("left"), fingerprint("right"))
    ).collect():
        common_length = len(commonprefix([left, right])) + len(
            commonprefix([left[::-1], right[::-1]])
        )
        exact_score = (
            min(common_length, len(left), len(right)) / max(len(left), len(right))
            if left != right
            else 1
        )
        assert exact_score - 1 / 8 < score <= exact_score and (score == 1) == (
            left == right
        )


@pytest.mark.parametrize("words", [200, 5000])
def test_similarity_detects_overlap_at_any_position(spark, words):
    rows = []
    for seed in range(20):
        text = generate_text(words, seed)
        other_text = generate_text(words, seed + 100)
        quarter = len(text) // 4
        rows += [
            ("near", text, f"<{replace_random_words(text, words // 100, seed)}>"),
            ("near", text, text[quarter:] + text[:quarter]),
            (
                "half",
                text,
                other_text[:quarter] + text[: 2 * quarter] + other_text[-quarter:],
            ),
            (
                "little",
                f"({text}{'#' * 40 * quarter})",
                f"[{text}{'%' * 40 * quarter}]",
            ),
            ("none", text, other_text),
        ]
    pairs_df = spark.createDataFrame(rows, ["kind", "left", "right"])
    scores = pairs_df.select(
        "kind", likeness(fingerprint("left"), fingerprint("right"))
    ).collect()
    scores_by_kind = {
        group_key: [score for kind, score in scores if kind == group_key]
        for group_key, _ in scores
    }
    assert (
        0.75 < min(scores_by_kind["near"]) <= max(scores_by_kind["near"]) < 1
        and mean(scores_by_kind["near"]) > 0.9
    )
    assert mean(scores_by_kind["half"]) == pytest.approx(0.5, abs=0.1)
    assert mean(scores_by_kind["little"]) == pytest.approx(1 / 11, abs=0.06)
    assert max(scores_by_kind["none"]) == 0
