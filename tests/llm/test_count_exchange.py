"""Tests that every block gets exact totals for its keys and no shard receives requests from all blocks."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunelake.llm.arrays import splitmix64
from tunelake.llm.count_exchange import CountExchange, read_totals


def test_levels_grow_logarithmically_with_shard_count():
    exchanges = [
        CountExchange.over(n_shards, 8192) for n_shards in (1, 8192, 8193, 20_000_000)
    ]
    assert [(exchange.ways, exchange.levels) for exchange in exchanges] == [
        (1, 1),
        (8192, 1),
        (91, 2),
        (4473, 2),
    ]


def test_hot_keys_use_tree_aggregation(spark):
    rng = np.random.default_rng(1)
    exchange = CountExchange(ways=4, levels=3)
    hot_keys = np.array([0, 2**63, 2**64 - 1], np.uint64)
    blocks = {}
    expected_totals = Counter()
    for index in range(320):
        keys = np.union1d(
            hot_keys, splitmix64(rng.integers(500, size=40, dtype=np.uint64))
        )
        blocks[index << 32] = keys, (counts := rng.integers(9, size=(len(keys), 2)))
        for key, key_counts in zip(keys.tolist(), counts):
            expected_totals[key] = expected_totals[key] + key_counts

    requests = pa.Table.from_batches(
        [exchange.requests(block_id, *block) for block_id, block in blocks.items()]
    )
    assert max(Counter(requests["shard"].to_pylist()).values()) < len(blocks) / 8
    replies = exchange.replies(
        spark.createDataFrame(requests.combine_chunks())
    ).toArrow()
    for block_id, (keys, _) in blocks.items():
        actual_totals = read_totals(replies.filter(pc.field("asker") == block_id))
        assert np.array_equal(
            actual_totals, [expected_totals[key] for key in keys.tolist()]
        )
