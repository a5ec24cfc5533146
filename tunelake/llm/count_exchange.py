"""Aggregate counts of hashed keys across the corpus and return the totals to the originating blocks.

A block sends its sorted keys and their counts to *shards*, partitioned by hash range. Each shard sums
the counts it receives and replies with the totals. When there are too many shards for each block to
address them all, the exchange becomes a tree aggregation: a shard serves one *sender group* and
forwards its partial sums to the next level, just as a block would. This bounds every shard's fan-in,
even for a hot key that appears in every block, and avoids fragmenting requests into single keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tunelake.execution import release_materialized
from tunelake.llm.arrays import offsets, find_run_starts, splitmix64
from tunelake.llm.corpus import store

REQUEST_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "sender": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_REPLY_SCHEMA = "asker bigint, shard bigint, totals binary"
_COUNTS_PER_KEY = 2


@dataclass(frozen=True)
class CountExchange:
    """An exchange that splits a sender's hash range into ``ways`` subranges at each of its ``levels``."""

    ways: int
    levels: int

    @classmethod
    def over(cls, n_shards: int, fan_out: int) -> CountExchange:
        """Build an exchange with the fewest levels that reach ``n_shards`` with at most about ``fan_out`` per sender."""
        levels = next(levels for levels in count(1) if fan_out**levels >= n_shards)
        return cls(math.ceil(n_shards ** (1 / levels)), levels)

    def requests(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, level: int = 1
    ) -> pa.RecordBatch:
        """Build per-shard requests from sorted, distinct, unsigned ``keys``, each with a row of two ``counts``."""
        n_groups = self.ways ** (self.levels - level)
        # A shard id encodes its sender group in its low-order digits. Block ids may follow any pattern, so hash them.
        routing_key = (
            sender if level > 1 else int(splitmix64(np.array([sender], np.uint64))[0])
        )
        shard_ids = (
            (keys >> 32) * self.ways**level >> 32
        ) * n_groups + routing_key % n_groups
        starts = find_run_starts(shard_ids)
        key_deltas = [
            pack(np.diff(shard_keys, prepend=np.uint64(0)))
            for shard_keys in np.split(keys, starts[1:])
        ]
        columns = [
            shard_ids[starts].tolist(),
            [sender] * len(starts),
            key_deltas,
            list(map(pack, np.split(counts, starts[1:]))),
        ]
        return pa.record_batch(columns, schema=REQUEST_SCHEMA)

    def replies(self, requests: DataFrame, level: int = 1) -> DataFrame:
        """Return one reply per request, keyed by ``asker``. Decode a requester's replies with :func:`read_totals`."""
        if level == self.levels:
            return requests.groupBy("shard").applyInArrow(
                _aggregate_and_reply, _REPLY_SCHEMA
            )

        def forward_partial_sums(shard_requests: pa.Table) -> pa.Table:
            sums = _aggregate_requests(shard_requests)
            return pa.table(
                self.requests(
                    shard_requests["shard"][0].as_py(),
                    sums.keys,
                    sums.counts,
                    level + 1,
                )
            )

        requests_df = store(requests)
        forwarded_df = requests_df.groupBy("shard").applyInArrow(
            forward_partial_sums, from_arrow_schema(REQUEST_SCHEMA)
        )
        totals_df = store(self.replies(forwarded_df, level + 1))
        replies_df = store(
            requests_df.groupBy("shard")
            .cogroup(totals_df.groupBy("asker"))
            .applyInArrow(_propagate_totals, _REPLY_SCHEMA)
        )
        release_materialized(requests_df, totals_df)
        return replies_df


def read_totals(replies: pa.Table) -> np.ndarray:
    """Decode a requester's replies into one row of totals per key, in key order. Null totals are skipped."""
    packed_totals = replies.sort_by("shard")["totals"].drop_null().to_pylist()
    return np.concatenate([unpack(packed) for packed in packed_totals]).reshape(
        -1, _COUNTS_PER_KEY
    )


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, splitting them into byte planes so that leading zeros compress well."""
    return zstandard.compress(
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .ravel()
    )


class _ShardCounts(NamedTuple):
    """A shard's distinct keys, their summed counts, and each request's indices into those keys."""

    keys: np.ndarray
    counts: np.ndarray
    asked: list[np.ndarray]


def _aggregate_requests(requests: pa.Table) -> _ShardCounts:
    request_keys = [
        np.cumsum(unpack(key_deltas)).view(np.uint64)
        for key_deltas in requests["keys"].to_pylist()
    ]
    counts = np.concatenate(
        [unpack(packed) for packed in requests["counts"].to_pylist()]
    )
    keys, inverse = np.unique(np.concatenate(request_keys), return_inverse=True)
    sums = [
        np.bincount(inverse, column).astype(np.int64)
        for column in counts.reshape(-1, _COUNTS_PER_KEY).T
    ]
    return _ShardCounts(
        keys,
        np.stack(sums, axis=1),
        np.split(inverse, offsets(list(map(len, request_keys)))[1:-1]),
    )


def _build_replies(
    requests: pa.Table, key_indices: list[np.ndarray], totals: np.ndarray
) -> pa.Table:
    packed = [pack(totals[indices]) for indices in key_indices]
    return pa.table(
        {"asker": requests["sender"], "shard": requests["shard"], "totals": packed}
    )


def _aggregate_and_reply(requests: pa.Table) -> pa.Table:
    sums = _aggregate_requests(requests)
    return _build_replies(requests, sums.asked, sums.counts)


def _propagate_totals(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_replies(
        requests, _aggregate_requests(requests).asked, read_totals(answers)
    )
