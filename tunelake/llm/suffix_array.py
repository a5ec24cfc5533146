"""Suffix array construction by induced sorting (SA-IS) and longest common prefix (LCP) arrays for one shard.

Based on Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction", and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array". A text is an array of
non-negative integers, terminated by an implicit sentinel that is smaller than all of them.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tunelake.llm.arrays import offsets, places, find_run_starts

_PENDING = -1
_STRIDE_BITS = 15
# Below this many suffixes per bucket (e.g. deep in the recursion), strides are too short to be worth vectorizing.
_FULL_BUCKET = 8
_WIDEST_COMPARISON = 1024


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. Time and memory also grow with the largest symbol."""
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    if len(lms_positions) > 1:
        approx_order = _induce_sort(
            text,
            is_s_type,
            lms_positions[np.argsort(text[lms_positions], kind="stable")],
        )
        lms_positions = lms_positions[
            _sort_reduced(*_rank_lms_substrings(text, lms_positions, approx_order))
        ]
    return _induce_sort(text, is_s_type, lms_positions)


def suffix_array_by_doubling(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    This is faster than :func:`suffix_array` when symbols are words, since nearly all suffixes differ within a few words.
    """
    order = np.arange(len(text))
    ranks = np.zeros(len(text) + 1, np.int64)
    tied_slots = np.arange(len(text))
    keys = text
    prefix_length = 1
    while len(tied_slots):
        key_order = np.argsort(keys)
        order[tied_slots] = order[tied_slots[key_order]]
        group_starts = find_run_starts(keys[key_order])
        group_sizes = np.diff(group_starts, append=len(tied_slots))
        ranks[order[tied_slots]] = np.repeat(tied_slots[group_starts] + 1, group_sizes)
        tied_slots = tied_slots[np.repeat(group_sizes > 1, group_sizes)]
        suffixes = order[tied_slots]
        keys = (
            ranks[suffixes] * len(ranks)
            + ranks[np.minimum(suffixes + prefix_length, len(text))]
        )
        prefix_length *= 2
    return order


def permuted_lcp(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``order``, indexed by text position.

    If both are preceded by the same symbol, the value is one less than at the previous position, so
    only the remaining (irreducible) values are computed by direct comparison.
    """
    positions = np.arange(len(text))
    predecessors = np.full(len(text), len(text))
    predecessors[order[1:]] = order[:-1]
    is_reducible = np.zeros(len(text), bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[:-1] == text[predecessors[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(len(text), np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text,
        irreducible,
        predecessors[irreducible],
        len(text) - np.maximum(irreducible, predecessors[irreducible]),
    )
    return np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, i.e. those smaller than the suffix at the next position."""
    run_starts = find_run_starts(text)
    symbols = text[run_starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], False),
        np.diff(run_starts, append=len(text)),
    )


def _induce_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """From the sorted leftmost S-type (LMS) suffixes, induce L-type suffixes left to right, then S-type right to left."""
    symbols = text.astype(np.int32)
    bucket_sizes = np.bincount(
        2 * symbols + is_s_type, minlength=2 * int(symbols.max()) + 2
    )
    bucket_offsets = offsets(bucket_sizes)
    alphabet_size = len(bucket_sizes) // 2
    is_s_slot = np.repeat(np.tile([False, True], alphabet_size), bucket_sizes)

    # Suffix 0 induces nothing, so use it as a placeholder in the slots that the first pass skips.
    order = np.where(is_s_slot, 0, _PENDING)
    lms_symbols = symbols[sorted_lms]
    order[bucket_offsets[1::2][lms_symbols] + places(np.bincount(lms_symbols))] = (
        sorted_lms
    )
    heads = bucket_offsets[:-1:2].copy()
    order[heads[symbols[-1]]] = len(text) - 1
    heads[symbols[-1]] += 1
    _induce_pass(order, heads, np.where(is_s_type, -1, symbols))

    reversed_order = np.where(is_s_slot, _PENDING, order)[::-1].copy()
    _induce_pass(
        reversed_order,
        len(text) - bucket_offsets[2::2],
        np.where(is_s_type, symbols, -1),
    )
    return reversed_order[::-1].copy()


def _induce_pass(order: np.ndarray, heads: np.ndarray, bucket_ids: np.ndarray) -> None:
    """Scan ``order`` and append each suffix's predecessor in the text to its bucket, skipping negative bucket ids."""
    induce = (
        _induce_vectorized
        if len(order) >= _FULL_BUCKET * len(heads)
        else _induce_sequential
    )
    induce(order, heads, np.insert(bucket_ids[:-1], 0, -1))


def _induce_sequential(
    order: np.ndarray, heads: np.ndarray, bucket_before: np.ndarray
) -> None:
    slots = order.data
    next_free = heads.data
    buckets = bucket_before.data
    for suffix in slots:
        if (bucket := buckets[suffix]) >= 0:
            slot = next_free[bucket]
            slots[slot], next_free[bucket] = suffix - 1, slot + 1


def _induce_vectorized(
    order: np.ndarray, heads: np.ndarray, bucket_before: np.ndarray
) -> None:
    """Run an induction pass in strides. Slots before the first pending one are final, so they are processed together."""
    # Pack the bucket id and the index within the stride into one sort key, using 32 bits if they fit.
    keys = (
        bucket_before.astype(
            np.int32 if len(heads) << _STRIDE_BITS < 2**31 else np.int64
        )
        << _STRIDE_BITS
    )
    indices = np.arange(2**_STRIDE_BITS, dtype=keys.dtype)
    n_processed, look_ahead = 0, 256
    while n_processed < len(order):
        window = order[n_processed : n_processed + look_ahead]
        min_index = window.argmin()
        stride = window[:min_index] if window[min_index] == _PENDING else window
        n_processed = n_processed + len(stride)
        look_ahead = min(2 * len(stride) + 256, len(indices))

        queue = keys.take(stride) | indices[: len(stride)]
        queue = queue.compress(queue >= 0)
        queue.sort()
        buckets = queue >> _STRIDE_BITS
        is_boundary = np.ones(len(queue) + 1, bool)
        np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
        (bounds,) = is_boundary.nonzero()
        starts = bounds[:-1]
        sizes = bounds[1:] - bounds[:-1]
        target_buckets = buckets.take(starts)
        next_free = heads.take(target_buckets)
        order[(next_free - starts).repeat(sizes) + indices[: len(queue)]] = (
            stride.take(queue & (len(indices) - 1)) - 1
        )
        heads.put(target_buckets, next_free + sizes)


def _sort_reduced(ranks: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the suffix array of the reduced text of LMS substring ranks, given its ``order`` by first rank only.

    A unique rank decides any comparison that reaches it, so the recursion only needs the repeated
    ranks and the rank immediately after each.
    """
    is_repeated = np.bincount(ranks)[ranks] > 1
    recursion_positions = np.flatnonzero(is_repeated | np.roll(is_repeated, 1))
    dense_ranks = (
        np.cumsum(np.bincount(ranks[recursion_positions]) > 0, dtype=np.int32)[
            ranks[recursion_positions]
        ]
        - 1
    )
    sorted_positions = recursion_positions[suffix_array(dense_ranks)]
    order[is_repeated[order]] = sorted_positions[is_repeated[sorted_positions]]
    return order


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, approx_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks and sorted order of the LMS substrings, which run from one LMS position to the next."""
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    order = lms_indices[approx_order]
    order = order[order >= 0]
    # The last substring contains the implicit sentinel, so it is always unique.
    starts = lms_positions[order]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[order]
    candidates = np.flatnonzero(
        (lengths[1:] == lengths[:-1]) & (text[starts[1:]] == text[starts[:-1]])
    )
    differs = np.ones(len(order) - 1, bool)
    differs[candidates] = (
        _common_prefix_lengths(
            text, starts[candidates], starts[candidates + 1], lengths[candidates]
        )
        < lengths[candidates]
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = offsets(differs)
    return ranks, order


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of start positions, capped at its limit."""
    padded = np.pad(text, (0, _WIDEST_COMPARISON))
    lengths = limits.copy()
    active_pairs = np.flatnonzero(limits)
    n_matched, width = 0, 16 // text.itemsize
    while len(active_pairs):
        windows = sliding_window_view(padded[n_matched:], width)
        mismatches = windows[left[active_pairs]] != windows[right[active_pairs]]
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(active_pairs)), first_mismatch]
        lengths[active_pairs[has_mismatch]] = n_matched + first_mismatch[has_mismatch]
        n_matched = n_matched + width
        width = min(2 * width, _WIDEST_COMPARISON)
        active_pairs = active_pairs[~has_mismatch & (limits[active_pairs] > n_matched)]
    return np.minimum(lengths, limits)
