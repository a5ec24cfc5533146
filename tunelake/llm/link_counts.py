"""Exact counting of similarity links within candidate groups, without materializing the pairs.

A group that fits in one tile is compared with a single matrix product. A larger group is first compared
with its *consensus*, the elements present in a majority of its members. Members close enough to the
consensus to guarantee pairwise similarity form the *core*, whose link counts follow from its size.
Members with too few shared elements are pruned. Only the rest are compared with the group, tile by tile.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import (
    label_connected_components,
    counts_to_group_indices,
    find_run_starts,
)
from tunelake.llm.corpus import store, checkpoint_with_metrics
from tunelake.operators.combine import join_aggregate, union_by_name

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class TileSize:
    """Approximate limits on the number of sets and total elements on each side of a tile."""

    sets: int = 1024
    elements: int = 1_000_000

    def blocks(self, included: Column) -> Column:
        """Return an aggregate expression for the number of blocks the included sets need."""
        blocks_by_elements = (
            F.sum(F.when(included, F.col("size")).otherwise(0)) / self.elements
        )
        num_blocks = F.ceil(
            F.greatest(F.count_if(included) / self.sets, blocks_by_elements)
        )
        return F.least(num_blocks, F.count_if(included))


def count_links(
    members: DataFrame,
    threshold: float,
    tile_size: TileSize,
    connect_only: bool = False,
) -> DataFrame:
    """Return (id, links, partner) rows for already materialized ``members`` (id, group, copies, size, elements).

    A set's ``links`` sum to the total copies of all other sets with a Jaccard similarity of at least
    ``threshold``. The (id, partner) edges form the same connected components as these links. With
    ``connect_only``, only the edges are valid, which avoids comparing sets that are already connected.
    """
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    groups, metrics = checkpoint_with_metrics(
        members.groupBy("group").agg(
            (tile_size.blocks(F.lit(True)) > 1).alias("large")
        ),
        large=F.count_if("large"),
    )
    flagged = (
        members.join(groups, "group")
        if metrics["large"]
        else members.withColumn("large", F.lit(False))
    )
    small_groups = flagged.filter("NOT large").withColumns(
        {"block": F.expr("0L"), "other": F.expr("0L")}
    )
    if not metrics["large"]:
        return _compare_tiles(small_groups, threshold_ratio)

    large_groups = store(flagged.filter("large"))
    candidates = store(
        large_groups.join(
            _filter_by_consensus_distance(large_groups, threshold_ratio), "id"
        )
    )
    if connect_only:
        candidates = store(_expand_core(candidates, threshold_ratio))
    tile_links = _compare_tiles(
        union_by_name([small_groups, _replicate_to_tiles(candidates, tile_size)]),
        threshold_ratio,
    )
    return tile_links.union(_count_core_links(candidates.filter("core")))


def _filter_by_consensus_distance(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the members that can have links, with their ``distance`` from the consensus and a ``core`` flag.

    Two sets are similar if their symmetric difference is at most (1 - t) / (1 + t) of their combined size.
    By the triangle inequality, it is bounded by the sum of their differences from the consensus.
    """
    exploded = members.select("group", "id", F.explode("elements").alias("element"))
    element_counts = (
        exploded.groupBy("group", "element")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_elements = store(
        join_aggregate(
            element_counts, members.groupBy("group").count(), ["group"]
        ).selectExpr("group", "element", "2 * holders > count AS common")
    )
    overlaps = exploded.join(shared_elements, ["group", "element"]).groupBy("id")
    member_stats = members.join(
        overlaps.agg(
            F.count("*").alias("shared"), F.count_if("common").alias("agreed")
        ),
        "id",
    )
    consensus_sizes = shared_elements.groupBy("group").agg(
        F.count_if("common").alias("consensus")
    )
    numer, denom = threshold.as_integer_ratio()
    return (
        join_aggregate(member_stats, consensus_sizes, ["group"])
        .filter(f"shared * {denom} >= size * {numer}")
        .withColumn("differing", F.expr("size + consensus - 2 * agreed"))
        .selectExpr(
            "id",
            "differing / size AS distance",
            f"differing * {denom + numer} <= size * {denom - numer} core",
        )
    )


def _expand_core(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add to the core all members linked to the one closest to the consensus. The core stays connected."""
    centres = members.groupBy("group").agg(
        F.min_by("elements", F.struct("distance", "id")).alias("centre")
    )
    numer, denom = threshold.as_integer_ratio()
    is_linked = f"size(array_intersect(elements, centre)) * {denom + numer}L >= (size + size(centre)) * {numer}"
    return (
        join_aggregate(members, centres, ["group"])
        .withColumn("core", F.expr(f"core OR {is_linked}"))
        .drop("centre")
    )


def _count_core_links(core: DataFrame) -> DataFrame:
    totals = core.groupBy("group").agg(
        F.sum("copies").alias("total"), F.min("id").alias("partner")
    )
    return join_aggregate(core, totals, ["group"]).selectExpr(
        "id", "total - copies AS links", "partner"
    )


def _replicate_to_tiles(members: DataFrame, tile_size: TileSize) -> DataFrame:
    """Assign each member a ``block`` and replicate it for every ``other`` block, skipping core-to-core pairs."""
    block_counts = members.groupBy("group").agg(
        tile_size.blocks(~F.col("core")).alias("fringe_blocks"),
        tile_size.blocks(F.col("core")).alias("core_blocks"),
    )
    block_expr = "if(core, fringe_blocks + pmod(xxhash64(id), core_blocks), pmod(xxhash64(id), fringe_blocks))"
    return (
        join_aggregate(members, block_counts.filter("fringe_blocks > 0"), ["group"])
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0L, fringe_blocks + if(core, 0, core_blocks) - 1))"
            ),
        )
    )


def _compare_tiles(tiled_members: DataFrame, threshold: Fraction) -> DataFrame:
    def compare_tile(members: pa.Table) -> pa.Table:
        # Sorting makes each partner the smallest connected id in the tile, which saves passes over the edges.
        return _count_tile_links(members.sort_by("id"), threshold)

    tile_keys = ("least(block, other) AS low", "greatest(block, other) AS high")
    axis_flags = ("block <= other AS in_rows", "block >= other AS in_columns")
    tiles = tiled_members.selectExpr(
        "group", *tile_keys, *axis_flags, "id", "copies", "elements"
    ).groupBy("group", "low", "high")
    return tiles.applyInArrow(compare_tile, "id bigint, links bigint, partner bigint")


def _count_tile_links(members: pa.Table, threshold: Fraction) -> pa.Table:
    ids = members["id"].to_numpy()
    copies = members["copies"].to_numpy()
    sets = members["elements"].combine_chunks()
    in_rows = members["in_rows"].to_numpy()
    in_columns = members["in_columns"].to_numpy()
    rows = np.flatnonzero(in_rows)
    columns = np.flatnonzero(in_columns)
    sizes = sets.value_lengths().to_numpy()

    intersection = _count_intersections(sets, in_rows, in_columns)
    union = np.add.outer(sizes[rows], sizes[columns], dtype=np.int64) - intersection
    adjacency = (
        intersection * threshold.denominator >= union * threshold.numerator
    ) & np.not_equal.outer(rows, columns)
    # In a diagonal tile, rows and columns are the same sets, so both sums are equal.
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[rows], link_counts[columns] = (
        adjacency @ copies[columns],
        copies[rows] @ adjacency,
    )
    left, right = np.nonzero(adjacency)
    partners = ids[label_connected_components(len(ids), rows[left], columns[right])]
    return pa.table({"id": ids, "links": link_counts, "partner": partners}).filter(
        link_counts > 0
    )


def _count_intersections(
    sets: pa.ListArray, in_rows: np.ndarray, in_columns: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the row sets and the column sets."""
    elements = sets.flatten().to_numpy()
    sort_order = np.argsort(elements)
    counts = np.diff(find_run_starts(elements[sort_order]), append=len(elements))
    set_indices = sets.value_parent_indices().to_numpy()[sort_order][
        np.repeat(counts > 1, counts)
    ]
    element_indices = counts_to_group_indices(counts[counts > 1])
    num_shared = np.count_nonzero(counts > 1)

    intersection = np.zeros((in_rows.sum(), in_columns.sum()), np.int64)
    for start in range(0, num_shared, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(element_indices, [start, start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, num_shared - start)), np.float32
        )
        incidence[set_indices[batch_slice], element_indices[batch_slice] - start] = 1
        intersection += (incidence[in_rows] @ incidence[in_columns].T).astype(np.int64)
    return intersection
