"""NumPy and Arrow helpers for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def iter_batch_slices(texts: pa.Array, size: int = 2 * 2**20) -> Iterator[slice]:
    """Cut a batch into even runs of whole texts of about ``size`` bytes, which bounds the working memory."""
    if not len(texts):
        return iter([slice(0, 0)])
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    run = (ends - 1) * max(1, round(ends[-1] / size)) // ends[-1]
    return starmap(slice, pairwise([*find_run_starts(run).tolist(), len(texts)]))


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int = 2 * 2**20
) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches of about ``size`` bytes."""
    gathered, filled = [], 0
    for row in rows:
        gathered.append(row)
        filled += sum(
            len(value) if isinstance(value, str | bytes) else 8 for value in row
        )
        if filled >= size:
            yield pa.record_batch(list(zip(*gathered)), schema=schema)
            gathered, filled = [], 0
    if gathered:
        yield pa.record_batch(list(zip(*gathered)), schema=schema)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return np.flatnonzero(opens)


def offsets(counts: np.ndarray) -> np.ndarray:
    """The bounds of consecutive groups with these sizes: 0, then the running total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_indices(counts: np.ndarray) -> np.ndarray:
    """For consecutive groups with these sizes, the group of each item."""
    return np.repeat(np.arange(len(counts)), counts)


def places(counts: np.ndarray) -> np.ndarray:
    """For consecutive groups with these sizes, each item's place in its group."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def record(**fields: object) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers in which every bit affects all others (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Strings as Python bytes objects."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


class TokenBatch(NamedTuple):
    """The tokens of several texts: their ``ids`` among the ``distinct`` ones, and their ``counts`` per text."""

    ids: np.ndarray
    distinct: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, counts: np.ndarray) -> TokenBatch:
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, counts
        )


def split_words(texts: pa.Array) -> TokenBatch:
    """Words are the runs between ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    counts = np.bincount(
        pieces.value_parent_indices().to_numpy()[filled], minlength=len(texts)
    )
    return TokenBatch.of(words.filter(filled), counts)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans that are sorted by start, as longest runs."""
    reach = np.maximum.accumulate(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def label_connected_components(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each of ``size`` nodes, the least node that the edges connect it to."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher
        apart = roots[left] != roots[right]
        left = roots[left[apart]]
        right = roots[right[apart]]
    return roots
