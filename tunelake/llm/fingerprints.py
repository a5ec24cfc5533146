"""Document fingerprints and span comparisons based on polynomial prefix hashes.

A single pass over a text computes the hashes of all its prefixes, modulo two primes. Any span's hash
can be derived from two prefix hashes, so spans are compared in constant time and the longest common
extension of two positions is found by binary search.

A fingerprint stores a text's length, its full hash, and the hashes of up to 32 prefixes and suffixes
at evenly spaced offsets (*marks*). The spacing is a power of two, so the marks of any two fingerprints
align and the same binary search works without the original texts. It also stores *anchors*: short
spans sampled by hash from across the text, so that texts select the same anchors from shared content
regardless of its position. The hashes resist accidental collisions but are not cryptographically secure.

Positions are zero-based code point offsets, and null text is treated as empty. All operations are
row-wise and require no shuffle.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import splitmix64
from tunelake.llm.corpus import valid_utf8_text

# Two primes just below 2 ** 31 and an arbitrary base for each, one per row.
_MODULI = np.array([[2_147_483_647], [2_147_483_629]], np.uint64)
_BASES = np.array([[1_540_483_477], [972_663_749]], np.uint64)
_INVERSES = np.array(
    [[pow(int(base), -1, int(prime))] for (base,), (prime,) in zip(_BASES, _MODULI)],
    np.uint64,
)

_MARK_BITS, _MARK_BYTES = 5, 4
_ANCHORS = 32
_ANCHOR_LENGTH = 16
_TAG_BITS = 32 - _MARK_BITS
# Powers with exponents of up to this many bits are cached per worker. Longer texts build larger tables on demand.
_TABULATED_BITS = 18


def _compute_powers(bases: np.ndarray, bits: int) -> np.ndarray:
    table = np.ones_like(bases)
    for _ in range(bits):
        table = np.hstack([table, table * bases % _MODULI])
        bases = bases * bases % _MODULI
    return table


@lru_cache(1)
def _build_power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_BASES, bits), _compute_powers(_INVERSES, bits)


class PrefixHashes:
    """Polynomial prefix hashes of a single text."""

    def __init__(self, text: str) -> None:
        self.length = len(text)
        powers, self._inverse_powers = _build_power_tables(
            max(_TABULATED_BITS, self.length.bit_length())
        )
        terms = (np.frombuffer(text.encode("utf-32-le"), np.uint32) + 1) * powers[
            :, : self.length
        ]
        self._sums = np.zeros((len(_MODULI), self.length + 1), np.uint64)
        for row, prime in zip(terms, _MODULI[:, 0]):
            # In NumPy, floor division by a constant is several times faster than modulo.
            row -= row // prime * prime
        np.cumsum(terms, axis=1, out=self._sums[:, 1:])

    def spans(
        self,
        starts: np.ndarray | list[int] | slice,
        ends: np.ndarray | list[int] | slice,
    ) -> np.ndarray:
        """Return position-independent span hashes, one column per span."""
        return (
            (self._sums[:, ends] - self._sums[:, starts])
            % _MODULI
            * self._inverse_powers[:, starts]
            % _MODULI
        )

    def same_span(
        self, start: int, other: PrefixHashes, other_start: int, length: int
    ) -> bool:
        if (
            min(
                start,
                other_start,
                length,
                self.length - start - length,
                other.length - other_start - length,
            )
            < 0
        ):
            return False
        return np.array_equal(
            self.spans([start], [start + length]),
            other.spans([other_start], [other_start + length]),
        )

    def common_extension(
        self, start: int, other: PrefixHashes, other_start: int
    ) -> int:
        max_length = min(self.length - start, other.length - other_start)
        return _bisect_longest_match(
            max_length, lambda length: self.same_span(start, other, other_start, length)
        )


def _bisect_longest_match(max_length: int, is_match: Callable[[int], bool]) -> int:
    """Binary search for the longest match up to ``max_length``. If a length matches, all shorter ones must too."""
    return bisect_left(
        range(1, max_length + 1), True, key=lambda size: not is_match(size)
    )


def _sample_anchors(hashes: PrefixHashes) -> np.ndarray:
    """Sample spans uniformly by hash, encoding each as the index of its preceding mark and a content tag."""
    n_spans = hashes.length - _ANCHOR_LENGTH + 1
    if n_spans < 1:
        return np.zeros(0, np.uint64)
    indices = np.arange(n_spans, dtype=np.uint64)
    sorted_spans = np.sort(
        hashes.spans(slice(n_spans), slice(_ANCHOR_LENGTH, None))[0] << 32 | indices
    )
    span_hashes = sorted_spans >> 32
    run_starts = indices.copy()
    # Number the occurrences of each span so that repeated content is weighted by its total length.
    run_starts[1:] *= span_hashes[1:] != span_hashes[:-1]
    ranks = splitmix64(span_hashes << 32 | indices - np.maximum.accumulate(run_starts))
    sampled = np.argpartition(ranks, min(_ANCHORS, n_spans) - 1)[:_ANCHORS]
    marks = (sorted_spans[sampled] % 2**32) // _mark_spacing(hashes.length)
    return np.sort(marks << _TAG_BITS | ranks[sampled] % 2**_TAG_BITS)


class Fingerprint(NamedTuple):
    length: int
    whole: bytes
    prefixes: bytes
    suffixes: bytes
    anchors: bytes

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        hashes, size = PrefixHashes(text), len(text)
        marks = np.arange(1, size // _mark_spacing(size) + 1) * _mark_spacing(size)
        parts = (
            hashes.spans([0], [size]),
            hashes.spans([0], marks)[0],
            hashes.spans(size - marks, [size])[0],
        )
        return cls(
            size,
            *(
                part.astype(">u4").tobytes()
                for part in (*parts, _sample_anchors(hashes))
            ),
        )

    @classmethod
    def parse(cls, serialized: str) -> Fingerprint:
        length, *hashes = serialized.split(":")
        return cls(int(length), *map(b64decode, hashes))

    def __str__(self) -> str:
        return ":".join(
            [str(self.length), *(b64encode(part).decode() for part in self[1:])]
        )

    def likeness(self, other: Fingerprint) -> float:
        if self == other:
            return 1.0
        shorter, longer = sorted([self, other])
        step = _mark_spacing(longer.length)
        n_marks = shorter.length // step
        spacing_ratio = step // _mark_spacing(shorter.length)

        def get_match_length(fine: bytes, coarse: bytes) -> int:
            return step * _bisect_longest_match(
                n_marks,
                lambda mark: _mark(fine, mark * spacing_ratio) == _mark(coarse, mark),
            )

        prefix_len = get_match_length(shorter.prefixes, longer.prefixes)
        suffix_len = get_match_length(shorter.suffixes, longer.suffixes)
        # Skip the first and last step of the middle: they may overlap the common prefix or suffix and bias the estimate.
        middle_marks = range(
            prefix_len // step + 1, (longer.length - suffix_len) // step - 1
        )
        tags = {tag for _, tag in shorter._marked_tags()}
        matches = [
            tag in tags for mark, tag in longer._marked_tags() if mark in middle_marks
        ]
        middle_overlap = (
            (longer.length - prefix_len - suffix_len)
            * sum(matches)
            / max(len(matches), 1)
        )
        return (
            min(
                prefix_len + middle_overlap + suffix_len,
                shorter.length,
                longer.length - 1,
            )
            / longer.length
        )

    def _marked_tags(self) -> list[tuple[int, int]]:
        return [
            divmod(anchor, 1 << _TAG_BITS)
            for anchor in np.frombuffer(self.anchors, ">u4").tolist()
        ]


def _mark_spacing(length: int) -> int:
    return 1 << max(length.bit_length() - _MARK_BITS, 0)


def _mark(packed_hashes: bytes, mark_number: int) -> bytes:
    return packed_hashes[(mark_number - 1) * _MARK_BYTES : mark_number * _MARK_BYTES]


def _make_null_propagating_udf(
    function: Callable, arrow_type: pa.DataType, sql_type: str
) -> Callable[..., Column]:
    """Wrap ``function`` in an Arrow UDF that returns null if any argument is null."""

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [None if None in row else function(*row) for row in rows], arrow_type
        )

    # Mark the UDF nondeterministic so the optimiser doesn't rehash the text for each use of the result.
    return F.arrow_udf(apply, sql_type).asNondeterministic()


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic fingerprint of the text, as a string of at most about 500 characters."""
    return _make_null_propagating_udf(
        lambda value: str(Fingerprint.of(value)), pa.string(), "string"
    )(valid_utf8_text(text))


def likeness(first: Column | str, second: Column | str) -> Column:
    """Estimate similarity from two fingerprints, as the fraction of the longer text shared with the shorter.

    Returns 1 only for identical texts, and null if either fingerprint is null. The common prefix and
    suffix are rounded down to marks, each by less than a sixteenth of the longer text. Overlap between
    them is estimated from the fraction of that section's anchors found anywhere in the other text.
    """

    def compare(left: str, right: str) -> float:
        return Fingerprint.parse(left).likeness(Fingerprint.parse(right))

    return _make_null_propagating_udf(compare, pa.float64(), "double")(first, second)


def spans_equal(text: Column | str, other: Column | str, spans: Column | str) -> Column:
    """For each (start, other_start, length) array in ``spans``, check that both spans are in bounds and equal."""

    def compare(left: str, right: str, queries: list[list[int]]) -> list[bool]:
        left_hashes = PrefixHashes(left)
        right_hashes = PrefixHashes(right)
        return [
            left_hashes.same_span(start, right_hashes, other_start, length)
            for start, other_start, length in queries
        ]

    return _make_null_propagating_udf(compare, pa.list_(pa.bool_()), "array<boolean>")(
        valid_utf8_text(text), valid_utf8_text(other), spans
    )


def common_extensions(
    text: Column | str, other: Column | str, starts: Column | str
) -> Column:
    """Return the longest common extension for each (start, other_start) array in ``starts``, or 0 if out of bounds."""

    def compute_extensions(
        left: str, right: str, queries: list[list[int]]
    ) -> list[int]:
        left_hashes = PrefixHashes(left)
        right_hashes = PrefixHashes(right)
        return [
            left_hashes.common_extension(start, right_hashes, other_start)
            for start, other_start in queries
        ]

    return _make_null_propagating_udf(
        compute_extensions, pa.list_(pa.int64()), "array<bigint>"
    )(valid_utf8_text(text), valid_utf8_text(other), starts)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column, replacing any existing column with that name.

    Null and empty texts have the same fingerprint, and texts are never truncated. Duplicate rows and
    null ids are preserved. Empty input yields empty output.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))
