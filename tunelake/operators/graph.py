"""Iterative graph algorithms built on joins and aggregations. Each pass is materialized to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.execution import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)
from tunelake.operators.combine import join_aggregate, union_by_name

_STEPS_PER_PASS = 5

# Per-node values are broadcast up to this measured size to avoid shuffling the edges at every step.
BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def _shares(edges: DataFrame) -> DataFrame:
    """Return each edge with its ``share`` of the source node's total outgoing weight."""
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    return join_aggregate(edges, totals, ["source"]).selectExpr(
        "source", "target", "weight / total AS share"
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return each ``node`` with its weighted in-degree (``inflow``) and PageRank ``score``.

    ``edges`` has ``source``, ``target`` and ``weight``, with string node ids; a null target only declares
    the source node. Teleportation and dangling-node scores are distributed uniformly, so the scores are
    proportional to the solution of ``mass = 1 + damping * propagate(mass)``. Each pass iterates that
    equation several times and rescales so that the residuals sum to zero. Once no residual exceeds e,
    the relative error is at most e for each mass and about 2e for each score. Iteration stops when the
    scores are within the relative ``tolerance``.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, target, weight) AS (node, weight)"
    ).dropna()
    nodes, graph_metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(F.sum("weight").alias("inflow")),
        mean_inflow=F.avg("inflow"),
        bytes=F.sum(F.octet_length("node") + 32),
    )
    # Self-loops with a null share keep every node in each step's output and carry its previous mass.
    links = materialize(
        union_by_name(
            [
                _shares(edges.dropna()),
                nodes.selectExpr("node AS source", "node AS target"),
            ]
        )
    )

    def propagate(masses: DataFrame) -> DataFrame:
        sources = masses.selectExpr("node AS source", "mass")
        if (graph_metrics["bytes"] or 0) <= broadcast_bytes:
            # A node's degree is bounded by the node count, and all steps in a pass reuse this shuffle.
            contributions = links.repartition("target").join(
                F.broadcast(sources), "source"
            )
        else:
            contributions = join_aggregate(links, sources, ["source"])
        return contributions.groupBy(F.col("target").alias("node")).agg(
            F.expr(f"1 + {damping}d * sum(mass * coalesce(share, 0)) AS mass"),
            F.expr("sum(if(share IS NULL, mass, 0)) AS before"),
        )

    # Initialize from inflow: mass is nearly proportional to it when each node's inflow equals its outflow.
    mass_per_inflow = damping / (1 - damping) / (graph_metrics["mean_inflow"] or 1)
    masses = nodes.select("node", (1 + F.col("inflow") * mass_per_inflow).alias("mass"))
    residual = F.col("mass") - F.col("before")
    to_release = []
    while True:
        for _ in range(_STEPS_PER_PASS):
            masses = propagate(masses)
        updated, metrics = materialize_with_metrics(
            masses,
            scale=1 / (1 - F.avg(residual)),
            spread=F.greatest(
                F.max(residual) - F.avg(residual), F.avg(residual) - F.min(residual)
            ),
            total=F.sum("before"),
        )
        release_materialized(*to_release)
        to_release = [updated]
        if (
            not metrics["total"]
            or metrics["spread"] * metrics["scale"] <= tolerance / 2.5
        ):
            return nodes.join(
                updated.select(
                    "node", (F.col("before") / F.lit(metrics["total"])).alias("score")
                ),
                "node",
            )
        masses = updated.select(
            "node", (1 + metrics["scale"] * (F.col("mass") - 1)).alias("mass")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component. Roots themselves are omitted.

    ``edges`` has ``source`` and ``target``. Large-star and small-star passes (Kiveris et al., "Connected
    Components in MapReduce and Beyond") turn each component into a star. The number of passes is
    logarithmic in the component size, and a node's neighbours are only aggregated, never collected.
    """
    links = materialize(
        _select_descending_edges(
            edges, "greatest(source, target)", "least(source, target)"
        )
    )
    while True:
        adjacency = links.selectExpr(
            "stack(2, node, root, root, node) AS (hub, neighbour)"
        )
        hubs, metrics = materialize_with_metrics(
            adjacency.groupBy("hub").agg(
                F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
            ),
            off_star=F.expr("count_if(lowest < hub AND degree > 1)"),
        )
        if not metrics["off_star"]:
            release_materialized(hubs)
            return links
        large_star = _select_descending_edges(
            adjacency.filter("neighbour > hub").join(hubs, "hub"),
            "neighbour",
            "least(hub, lowest)",
        )
        min_roots = large_star.groupBy("node").agg(F.min("root").alias("lowest"))
        small_star = _select_descending_edges(
            join_aggregate(large_star, min_roots, ["node"]),
            "explode(array(node, root))",
            "lowest",
        )
        previous_links = links
        links = materialize(small_star)
        release_materialized(previous_links, hubs)


def _select_descending_edges(
    df: DataFrame, node_expr: str, root_expr: str
) -> DataFrame:
    """Select distinct edges from a node to a smaller one, both given as SQL expressions, dropping self-loops."""
    return (
        df.selectExpr(f"{node_expr} AS node", f"{root_expr} AS root")
        .filter("node <> root")
        .distinct()
    )


def hitting_probability(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the ``probability`` that a random walk from each ``node`` reaches a goal before terminating.

    ``edges`` has ``source``, ``target`` and ``weight``. A null target marks termination, which must be
    reachable from every node. Nodes that can't reach a goal are omitted.

    Each pass eliminates an independent set of nodes by redistributing their incoming edges over their
    outgoing edges. This is subtraction-free Gaussian elimination, so the result is exact up to rounding
    and the number of passes depends on the graph's structure, not on the length of the walks.
    """
    goal_flags = goals.selectExpr("node AS target", "true AS is_goal")
    transitions = edges.join(
        goals.withColumnRenamed("node", "source"), "source", "left_anti"
    ).join(goal_flags, "target", "left")
    # Goals are absorbing too; ``won`` is the part of a terminal edge's weight that reaches a goal.
    links = transitions.selectExpr(
        "source",
        "if(is_goal, NULL, target) target",
        "weight",
        "if(is_goal, weight, 0) won",
    )
    to_release = []
    while True:
        # Drop self-loops, which only delay the outcome.
        grouped_links = links.filter("NOT source <=> target").groupBy(
            "source", "target"
        )
        links, metrics = materialize_with_metrics(
            grouped_links.agg(
                F.sum("weight").alias("weight"), F.sum("won").alias("won")
            ),
            unresolved=F.count("target"),
        )
        release_materialized(*to_release)
        if not metrics["unresolved"]:
            probabilities = links.filter("won > 0").selectExpr(
                "source AS node", "least(won / weight, 1) AS probability"
            )
            return probabilities.union(goals.select("node", F.lit(1.0)))
        to_release = [links]
        links = _eliminate_nodes(links, _select_nodes_to_eliminate(links))


def _select_nodes_to_eliminate(links: DataFrame) -> DataFrame:
    """Select nodes with incoming edges and the lowest fill-in among their neighbours, with ``total`` outgoing weight."""
    endpoints = links.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    ).filter("node IS NOT NULL")
    candidates = (
        endpoints.groupBy("node")
        .agg(
            *map(
                F.expr,
                [
                    "sum(weight) AS total",
                    "count(weight) AS exits",
                    "count_if(weight IS NULL) AS entries",
                ],
            )
        )
        .filter("entries > 0")
        .selectExpr(
            "node",
            "struct(entries * exits AS cost, xxhash64(node) AS lot, node, total) AS rank",
        )
    )
    ranked_links = links.join(candidates.toDF("source", "tail"), "source", "left").join(
        candidates.toDF("target", "head"), "target"
    )
    rank_pairs = ranked_links.selectExpr(
        "stack(2, tail, head, head, tail) AS (own, rival)"
    ).filter("own IS NOT NULL")
    node_stats = rank_pairs.groupBy("own.node").agg(
        F.max("own.total").alias("total"), F.expr("count_if(rival < own) beaten")
    )
    return node_stats.filter("beaten = 0").select("node", "total")


def _eliminate_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Redirect edges into ``nodes`` to their successors. A node with no outgoing edges is treated as terminal."""
    out_edges = nodes.join(links, F.expr("node = source"), "left").selectExpr(
        "node",
        "target AS onward",
        "coalesce(weight / total, 1) AS share",
        "coalesce(won / total, 0) AS winning",
    )
    return links.join(out_edges, F.expr("target = node"), "left").selectExpr(
        "source",
        "if(node IS NULL, target, onward) AS target",
        "weight * coalesce(share, 1) AS weight",
        "won + weight * coalesce(winning, 0) AS won",
    )
