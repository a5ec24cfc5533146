"""Chosen Path set similarity search.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join". As in the paper,
each set is first embedded as a *sketch* of MinHash tokens, where the fraction of matching tokens
estimates Jaccard similarity. A run starts with all sets in one bucket. A bucket samples 1/threshold
sketch positions on average and partitions its sets by their token at each, so a similar pair is
expected to collide in at least one child bucket. Small buckets are compared by brute force and large
ones are split further.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.execution import release_materialized
from tunelake.llm.arrays import (
    as_bytes,
    label_connected_components,
    build_list_array,
    places,
    splitmix64,
)
from tunelake.llm.corpus import store, checkpoint_with_metrics
from tunelake.operators.combine import join_aggregate, union_by_name
from tunelake.operators.graph import connected_components

SKETCH_TOKENS = 128
# Levels to descend per round. A path depends only on its own set, so buckets are counted just once per round.
DESCENT_LEVELS = (3, 4, 5)

_MULTIPLIERS = (
    splitmix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_ELEMENT_BATCH_SIZE = 2048


def sketch(elements: np.ndarray) -> bytes:
    """Compute the 16-bit MinHash tokens of a non-empty set of 64-bit hashes."""
    values = elements.astype(np.uint32)
    batch_minima = [
        np.multiply.outer(
            _MULTIPLIERS, values[start : start + _ELEMENT_BATCH_SIZE]
        ).min(axis=1)
        for start in range(0, len(values), _ELEMENT_BATCH_SIZE)
    ]
    return np.minimum.reduce(batch_minima).astype(np.uint16).tobytes()


@dataclass(frozen=True)
class SearchPlan:
    """The number of search ``runs`` and the minimum number of matching sketch tokens for a candidate pair."""

    threshold: float
    runs: int
    min_shared: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> SearchPlan:
        """Build a plan with enough runs to find a pair exactly at the threshold with probability ``recall``.

        Assumes the worst case, in which the pair must share a bucket down to the deepest level.
        """
        if not (0.5 <= threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must be from 0.5 to 1, and the recall between 0 and 1"
            )
        shared_counts = np.arange(SKETCH_TOKENS + 1)
        binomial_coeffs = np.array(
            [math.comb(SKETCH_TOKENS, k) for k in shared_counts], float
        )
        pmf = (
            binomial_coeffs
            * threshold**shared_counts
            * (1 - threshold) ** (SKETCH_TOKENS - shared_counts)
        )
        min_shared = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 10))

        fan_out, extra_child_prob = divmod(1 / threshold, 1)
        miss_prob = np.zeros(len(shared_counts))
        for _ in range(sum(DESCENT_LEVELS)):
            child_miss_prob = 1 - shared_counts / SKETCH_TOKENS * (1 - miss_prob)
            miss_prob = child_miss_prob**fan_out * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        runs = 1
        while (pmf * (1 - miss_prob**runs))[min_shared:].sum() < recall:
            runs += 1
        return cls(threshold, runs, min_shared)


def find_candidate_components(
    sketches: DataFrame, plan: SearchPlan, bucket_limit: int
) -> DataFrame:
    """Return the connected components (node, root) of the candidate pairs in ``sketches`` (id, sketch).

    Each bucket emits a spanning forest rather than all of its pairs. All runs share the same
    shuffles. A bucket that is still oversized at the deepest level is treated as fully connected.
    """
    pending_df = sketches.withColumn("paths", F.expr(f"sequence(1L, {plan.runs}L)"))
    assignment_dfs = []
    for levels in DESCENT_LEVELS:
        expanded_df = store(
            pending_df.select(
                "id", _expand_paths(plan.threshold, levels).alias("paths")
            )
        )
        assignment_df, metrics = checkpoint_with_metrics(
            _assign_buckets(expanded_df, bucket_limit).join(sketches, "id"),
            unfinished=F.count_if(F.size("paths") > 0),
        )
        release_materialized(expanded_df)
        assignment_dfs.append(assignment_df)
        pending_df = assignment_df.filter(F.size("paths") > 0)
        if not metrics["unfinished"]:
            break

    small_members_df = union_by_name(assignment_dfs).select(
        F.explode("small").alias("path"), F.struct("id", "sketch").alias("member")
    )
    buckets_df = (
        small_members_df.groupBy("path")
        .agg(F.collect_list("member").alias("members"))
        .select("members")
    )
    small_edges_df = buckets_df.mapInArrow(
        partial(_compare_within_buckets, min_shared=plan.min_shared),
        "source bigint, target bigint",
    )
    oversized_edges_df = pending_df.select(
        F.col("id").alias("source"), F.explode("leaders").alias("target")
    )
    # A set in a dense cluster has many leaders. Link it and all of them to the minimum leader, as its neighbours do.
    leaders_df = (
        small_edges_df.union(oversized_edges_df)
        .groupBy("source")
        .agg(F.collect_set("target").alias("leaders"))
    )
    edges_df = leaders_df.selectExpr(
        "explode(array_append(leaders, source)) AS source",
        "array_min(leaders) AS target",
    )
    components_df = connected_components(edges_df)
    release_materialized(*assignment_dfs)
    return components_df


def _assign_buckets(expanded_df: DataFrame, bucket_limit: int) -> DataFrame:
    """Return each set's ``small`` buckets and its oversized buckets' ``paths`` and minimum ids. Drops singleton buckets."""
    memberships_df = expanded_df.select("id", F.explode("paths").alias("path"))
    buckets_df = (
        memberships_df.groupBy("path")
        .agg(F.count("*").alias("size"), F.min("id").alias("leader"))
        .filter("size > 1")
    )
    is_oversized = F.col("size") > bucket_limit
    return (
        join_aggregate(memberships_df, buckets_df, ["path"])
        .groupBy("id")
        .agg(
            F.collect_set(F.when(~is_oversized, F.col("path"))).alias("small"),
            F.collect_set(F.when(is_oversized, F.col("path"))).alias("paths"),
            F.collect_set(F.when(is_oversized, F.col("leader"))).alias("leaders"),
        )
    )


def _tokens(sketches: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, SKETCH_TOKENS)


def _expand_paths(threshold: float, levels: int) -> Column:
    """Replace each path with its descendants. The path hash seeds sampling, so its sets all use the same positions."""

    @F.arrow_udf("array<bigint>")
    def follow_paths(sketches: pa.Array, path_lists: pa.Array) -> pa.Array:
        tokens = _tokens(as_bytes(sketches))
        rows = path_lists.value_parent_indices().to_numpy()
        paths = path_lists.flatten().to_numpy().view(np.uint64)
        for _ in range(levels):
            seeds = splitmix64(paths)
            fan_outs = (1 / threshold + (seeds >> 11) / 2**53).astype(np.int64)
            rows = np.repeat(rows, fan_outs)
            seeds = splitmix64(
                np.repeat(seeds, fan_outs) + places(fan_outs).view(np.uint64)
            )
            paths = seeds ^ tokens[rows, seeds % SKETCH_TOKENS]
        return build_list_array(
            paths.view(np.int64), np.bincount(rows, minlength=len(sketches))
        )

    return follow_paths("sketch", "paths")


def _compare_within_buckets(
    batches: Iterator[pa.RecordBatch], min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Compare the members of each small bucket pairwise, vectorised across all buckets in a batch."""
    for batch in batches:
        members = batch["members"].flatten()
        sizes = batch["members"].value_lengths().to_numpy()
        ids = members.field("id").to_numpy()
        tokens = _tokens(as_bytes(members.field("sketch")))
        remaining_in_bucket = np.repeat(sizes, sizes) - 1 - places(sizes)
        left, right = [], []
        for distance in range(1, sizes.max()):
            indices = np.flatnonzero(remaining_in_bucket >= distance)
            indices = indices[
                np.count_nonzero(tokens[indices] == tokens[indices + distance], axis=1)
                >= min_shared
            ]
            left.append(indices)
            right.append(indices + distance)
        id_order = np.argsort(ids)
        nodes = np.argsort(id_order)
        leaders = ids[id_order][
            label_connected_components(
                len(ids), nodes[np.concatenate(left)], nodes[np.concatenate(right)]
            )
        ][nodes]
        yield pa.record_batch(
            {"source": ids[ids != leaders], "target": leaders[ids != leaders]}
        )
