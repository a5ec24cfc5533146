"""A minimal perfect hash over byte strings, based on Belazzougui et al., "Hash, Displace, and Compress"."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunelake.llm.arrays import hash_strings, offsets, splitmix64

_SEED_BATCH_SIZE = 32


class PerfectHash:
    """Maps n distinct keys to n slots without collisions.

    Keys are hashed into n buckets. Starting with the largest, each bucket gets the first seed that maps its
    keys to free slots. Single-key buckets store a remaining slot directly, encoded as a negative seed.
    """

    def __init__(self, keys: pa.Array) -> None:
        hashes = hash_strings(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys, and at least one")
        self._keys = keys
        self._seeds = np.zeros(len(keys), np.int32)
        self._key_in = np.full(len(keys), -1, np.int32)

        buckets = self._bucket(hashes)
        bucket_sizes = np.bincount(buckets, minlength=len(keys))
        sort_order = np.argsort(buckets)
        bucket_offsets = offsets(bucket_sizes)
        for bucket in np.argsort(-bucket_sizes)[: np.count_nonzero(bucket_sizes > 1)]:
            key_indices = sort_order[
                bucket_offsets[bucket] : bucket_offsets[bucket + 1]
            ]
            self._seeds[bucket], slots = self._find_room(hashes[key_indices])
            self._key_in[slots] = key_indices
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(self._key_in < 0)
        self._seeds[singletons], self._key_in[free_slots] = (
            ~free_slots,
            sort_order[bucket_offsets[singletons]],
        )

    def slots(self, strings: pa.Array) -> np.ndarray:
        hashes = hash_strings(strings)
        seeds = self._seeds[self._bucket(hashes)]
        return np.where(seeds < 0, ~seeds, self._displace(hashes, seeds))

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the keys, or -1 if absent, using one probe and one comparison."""
        key_indices = self._key_in[self.slots(strings)]
        return np.where(
            pc.equal(self._keys.take(key_indices), strings).to_numpy(
                zero_copy_only=False
            ),
            key_indices,
            -1,
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.int64)

    def _displace(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._bucket(splitmix64(hashes + seeds.astype(np.uint64)))

    def _find_room(self, hashes: np.ndarray) -> tuple[int, np.ndarray]:
        for base_seed in count(0, _SEED_BATCH_SIZE):
            candidate_slots = self._displace(
                hashes, np.arange(base_seed, base_seed + _SEED_BATCH_SIZE)[:, None]
            )
            for seed_offset in np.flatnonzero(
                (self._key_in[candidate_slots] < 0).all(axis=1)
            ):
                if len(set(candidate_slots[seed_offset].tolist())) == len(hashes):
                    return base_seed + seed_offset, candidate_slots[seed_offset]
