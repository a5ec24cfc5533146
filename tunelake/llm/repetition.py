"""Quality filters for repetitive documents, based on word-level suffix arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import (
    as_bytes,
    offsets,
    counts_to_group_indices,
    record,
    iter_batch_slices,
    split_words,
)
from tunelake.llm.corpus import valid_utf8_text
from tunelake.llm.suffix_array import permuted_lcp, suffix_array_by_doubling

# Characters that are typical of markup and decoration.
SYMBOLS = b"#*$%&|<>"
# Minimum length of a repeat, in words.
WINDOW_SIZE = 3

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_repeats",
    "covered_chars",
    "longest_repeat",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must meet to pass the repetition filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated trigrams. In addition, maximal repeats of ``phrase_words`` or more words may cover at
    most ``max_covered`` of the characters in words, and none may be longer than both
    ``max_repeat_words`` words and ``max_repeat_share`` of the document.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    phrase_words: int = 5
    max_covered: float = 0.3
    max_repeat_words: int = 100
    max_repeat_share: float = 0.1

    def __post_init__(self) -> None:
        if self.phrase_words < WINDOW_SIZE:
            raise ValueError(f"a phrase has at least {WINDOW_SIZE} words")


def repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id``, repetition metrics and the ``base_failed`` and ``kept`` flags for each input row.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
    words in repeated trigrams. ``n_repeats`` counts distinct maximal repeats of at least phrase length,
    and ``covered_chars`` counts the code points of the words covered by any of their occurrences.
    ``longest_repeat`` is the length of the longest repeat in words (0 if under three).

    Each row is evaluated independently on its full text, without a shuffle, so duplicate rows and null
    ids are preserved. Null or empty text scores 0 on every metric and fails the base rules. A value
    exactly at a threshold passes. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _repetition_metrics(rules).alias("found")).select(
        "doc_id",
        *(f"found.{name}" for name in METRIC_COLUMNS[:5]),
        _fails_base_rules(rules).alias("base_failed"),
        _passes_rules(rules).alias("kept"),
        *(f"found.{name}" for name in METRIC_COLUMNS[5:]),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that :func:`repetition_report` marks as ``kept``, preserving all columns."""
    with_metrics = docs.select(
        F.struct("*").alias("row"), _repetition_metrics(rules).alias("found")
    )
    return with_metrics.filter(_passes_rules(rules)).select("row.*")


def _fails_base_rules(rules: RepetitionRules) -> Column:
    metrics = F.col("found")
    return (metrics.n_words < rules.min_words) | (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )


def _passes_rules(rules: RepetitionRules) -> Column:
    metrics = F.col("found")
    max_repeat_length = F.greatest(
        F.lit(rules.max_repeat_words), rules.max_repeat_share * metrics.n_words
    )
    within_limits = (
        metrics.covered_chars <= rules.max_covered * metrics.word_chars
    ) & (metrics.longest_repeat <= max_repeat_length)
    return ~_fails_base_rules(rules) & within_limits


def _repetition_metrics(rules: RepetitionRules) -> Column:
    @F.arrow_udf(", ".join(f"{name} bigint" for name in METRIC_COLUMNS))
    def measure_repetition(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_metrics(texts[chunk], rules.phrase_words)
                for chunk in iter_batch_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so the optimiser doesn't evaluate it in both a filter and a projection.
    return measure_repetition.asNondeterministic()(valid_utf8_text())


def _compute_batch_metrics(texts: pa.Array, phrase_words: int) -> pa.StructArray:
    words = split_words(texts)
    # Give each text a sentinel and its own symbol range, so all share one suffix array and no repeat crosses texts.
    word_ids = np.insert(words.ids + 1, np.cumsum(words.counts), 0)
    text_indices = counts_to_group_indices(words.counts + 1)
    repeat_starts, repeat_lengths, longest_repeat_at = _find_maximal_repeats(
        text_indices * (len(words.distinct) + 1) + word_ids
    )

    positions = np.arange(len(word_ids))
    text_starts = offsets(words.counts + 1)[:-1]
    word_lengths = np.insert(pc.utf8_length(words.distinct).to_numpy(), 0, 0)[word_ids]

    def coverage_mask(min_length: int) -> np.ndarray:
        return (
            np.maximum.accumulate(
                np.where(
                    longest_repeat_at >= min_length, positions + longest_repeat_at, 0
                )
            )
            > positions
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, text_starts, dtype=np.int64)

    raw_texts = as_bytes(texts)
    return record(
        n_words=words.counts,
        word_chars=sum_per_text(word_lengths),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
            np.int64,
        ),
        n_dup_lines=np.array(
            [_count_duplicate_lines(text) for text in raw_texts], np.int64
        ),
        n_repeat_words=sum_per_text(coverage_mask(WINDOW_SIZE)),
        n_repeats=np.bincount(
            text_indices[repeat_starts[repeat_lengths >= phrase_words]],
            minlength=len(texts),
        ),
        covered_chars=sum_per_text(word_lengths * coverage_mask(phrase_words)),
        longest_repeat=np.maximum.reduceat(longest_repeat_at, text_starts),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _find_maximal_repeats(
    symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one start and the length of each maximal repeat, plus the repeat length starting at each position.

    An LCP interval's repeat is always right-maximal. It is also left-maximal if its suffixes are not
    all preceded by the same symbol. Occurrences contained in a longer one may be omitted.
    """
    order = suffix_array_by_doubling(symbols)
    lcp = permuted_lcp(symbols, order)[order]
    lcp[lcp < WINDOW_SIZE] = 0
    (lengths, first_ranks, last_ranks), innermost_intervals = _find_lcp_intervals(lcp)
    prev_symbols = symbols[order - 1]
    cumulative_changes = offsets(prev_symbols[1:] != prev_symbols[:-1])
    is_maximal = cumulative_changes[last_ranks] > cumulative_changes[first_ranks]

    ranks = np.flatnonzero(lcp)[is_maximal[innermost_intervals]]
    longest_repeat_at = np.zeros(len(symbols), np.int64)
    longest_repeat_at[order[ranks]] = lcp[ranks]
    np.maximum.at(longest_repeat_at, order[ranks - 1], lcp[ranks])
    return order[first_ranks[is_maximal]], lengths[is_maximal], longest_repeat_at


def _find_lcp_intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each LCP interval's (length, first rank, last rank) and the innermost interval of each non-zero value.

    An LCP interval is a maximal range of the suffix array whose suffixes share a prefix of that length.
    """
    padded_lcp = np.append(lcp, 0)
    ranks = np.flatnonzero(padded_lcp[1:] | padded_lcp[:-1]) + 1
    lengths = []
    first_ranks = []
    last_ranks = []
    innermost_intervals = []
    stack = []
    for rank, prefix_length in zip(ranks.tolist(), padded_lcp[ranks].tolist()):
        first_rank = rank - 1
        while stack and lengths[stack[-1]] > prefix_length:
            interval = stack.pop()
            first_rank, last_ranks[interval] = first_ranks[interval], rank - 1
        if not prefix_length:
            continue
        if not stack or lengths[stack[-1]] < prefix_length:
            stack.append(len(lengths))
            lengths.append(prefix_length)
            first_ranks.append(first_rank)
            last_ranks.append(rank)
        innermost_intervals.append(stack[-1])
    return np.array([lengths, first_ranks, last_ranks], np.int64), np.array(
        innermost_intervals, np.int64
    )
