"""Test suffix arrays and longest common prefix (LCP) arrays against naive implementations."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest

from tunelake.llm.suffix_array import (
    permuted_lcp,
    suffix_array,
    suffix_array_by_doubling,
)


def generate_edge_case_texts():
    rng = random.Random(1)
    previous_word, fibonacci_word = [0], [0, 1]
    while len(fibonacci_word) < 900:
        previous_word, fibonacci_word = fibonacci_word, fibonacci_word + previous_word
    yield from (
        [],
        [7],
        [0] * 500,
        [1, 0] * 300,
        list(range(256)),
        list(range(255, -1, -1)),
        fibonacci_word,
    )
    for _ in range(300):
        yield rng.choices(
            range(rng.choice([2, 3, 256])), k=rng.randrange(40)
        ) * rng.choice([1, 1, 5])
    yield rng.choices(range(4), k=3000)


@pytest.mark.parametrize("build", [suffix_array, suffix_array_by_doubling])
def test_suffix_array_and_lcp_match_naive_implementation(build):
    for symbols in map(bytes, generate_edge_case_texts()):
        text = np.frombuffer(symbols, np.uint8)
        suffix_order = build(text)
        assert suffix_order.tolist() == sorted(
            range(len(symbols)), key=lambda start: symbols[start:]
        )
        suffixes = [symbols[start:] for start in suffix_order]
        expected_lcp = [
            len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
        assert permuted_lcp(text, suffix_order)[suffix_order].tolist() == expected_lcp
