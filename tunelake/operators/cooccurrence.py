"""Exact nearest neighbours by basket co-occurrence, without materializing or shuffling large baskets' item pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.execution import materialize, materialize_with_metrics, run_concurrently
from tunelake.operators.combine import join_aggregate, union_by_name
from tunelake.operators.ranking import top_n_per_key


def find_top_neighbours(
    basket_items: DataFrame,
    limit: int,
    min_support: int,
    max_small_basket_size: int = 128,
) -> DataFrame:
    """Return each item's top ``limit`` neighbours by co-occurrence, with at least ``min_support`` shared baskets.

    ``basket_items`` has columns ``basket`` and ``item``. The result has ``item``, ``rank``, ``neighbour``,
    ``shared`` and ``jaccard``; ties go to the smallest neighbour. No basket is skipped: those with up to
    ``max_small_basket_size`` items are counted pairwise, at a bounded cost per row, and
    :func:`_add_large_basket_counts` handles the rest.
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
    oversized = (
        basket_items.groupBy("basket")
        .count()
        .filter(F.col("count") > max_small_basket_size)
    )
    item_counts, (large_baskets, metrics) = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(frequent_items),
        lambda: materialize_with_metrics(oversized, n=F.count("*")),
    )
    eligible = basket_items.join(item_counts, "item", "left_semi")
    shared = _count_small_basket_pairs(
        eligible.join(large_baskets, "basket", "left_anti")
    )
    if metrics["n"]:
        shared = _add_large_basket_counts(
            materialize(shared),
            eligible.join(large_baskets, "basket", "left_semi"),
            limit,
        )
    top_neighbours = top_n_per_key(
        shared.filter(F.col("shared") >= min_support),
        ["item"],
        [F.desc("shared"), "neighbour"],
        limit,
    )
    with_counts = top_neighbours.join(item_counts, "item").join(
        item_counts.toDF("neighbour", "other_baskets"), "neighbour"
    )
    jaccard = F.expr("shared / (baskets + other_baskets - shared)").alias("jaccard")
    return with_counts.select("item", "rank", "neighbour", "shared", jaccard)


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count each unordered item pair once, then emit it in both directions."""
    return (
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (place, item)")
        .selectExpr("item", "explode(slice(items, 1, place)) AS neighbour")
        .groupBy("item", "neighbour")
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            "stack(2, item, neighbour, neighbour, item) AS (item, neighbour)", "shared"
        )
    )


def _add_large_basket_counts(
    shared: DataFrame, basket_items: DataFrame, limit: int
) -> DataFrame:
    """Add large-basket co-occurrence counts for all pairs that can still rank in an item's top ``limit``.

    Items in exactly the same large baskets share a *profile*, identified by its smallest item. Overlaps
    are counted between profiles, so a single very large basket produces only one pair. A neighbour that
    shares no small basket with an item is ranked only by that overlap and its id, so only the top
    ``limit`` + 1 such candidates per profile are needed; the extra one allows for the item itself.
    """
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2))
    )
    item_fingerprints = basket_items.groupBy("item").agg(
        fingerprint.alias("fingerprint")
    )
    profile_ids = item_fingerprints.groupBy("fingerprint").agg(
        F.min("item").alias("profile")
    )
    profiles = materialize(
        join_aggregate(item_fingerprints, profile_ids, ["fingerprint"]).select(
            "item", "profile"
        )
    )
    neighbour_profiles = profiles.toDF("neighbour", "other_profile")
    pair_key = ["profile", "other_profile"]

    small_basket_pairs = shared.join(profiles, "item", "left").join(
        neighbour_profiles, "neighbour", "left"
    )
    basket_profiles = basket_items.join(
        profiles.filter("item = profile"), "item"
    ).select("basket", "profile")
    overlaps = materialize(
        _count_profile_overlaps(
            basket_profiles,
            small_basket_pairs.select(pair_key).dropna().distinct(),
            limit + 1,
        )
    )

    representatives = top_n_per_key(
        neighbour_profiles, ["other_profile"], ["neighbour"], limit + 1
    ).drop("rank")
    candidates = join_aggregate(
        overlaps.filter("leading"), representatives, ["other_profile"]
    )
    top_candidates = top_n_per_key(
        candidates, ["profile"], [F.desc("overlap"), "neighbour"], limit + 1
    )
    large_basket_pairs = join_aggregate(profiles, top_candidates, ["profile"]).filter(
        "item <> neighbour"
    )
    return (
        union_by_name(
            [small_basket_pairs.join(overlaps, pair_key, "left"), large_basket_pairs]
        )
        .groupBy("item", "neighbour")
        .agg(F.expr("max(coalesce(shared, 0) + coalesce(overlap, 0)) AS shared"))
    )


def _count_profile_overlaps(
    basket_profiles: DataFrame, requested_pairs: DataFrame, limit: int
) -> DataFrame:
    """Count shared baskets for ``requested_pairs`` and for each profile's top ``limit`` overlapping profiles.

    Profiles are hash-partitioned into slots, and each basket is replicated once to every slot that holds
    one of its profiles. Overlaps are then aggregated and ranked in a single stage, so all other pairs
    are discarded without being shuffled.
    """

    def hash_to_slot(profile_col: str) -> Column:
        num_slots = 2 * int(
            basket_profiles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return F.pmod(F.xxhash64(profile_col), F.lit(num_slots)).alias("slot")

    basket_slots = basket_profiles.select("basket", hash_to_slot("profile")).distinct()
    replicated_baskets = join_aggregate(
        basket_profiles.toDF("basket", "other_profile"), basket_slots, ["basket"]
    )
    partitioned = union_by_name(
        [replicated_baskets, requested_pairs.select("*", hash_to_slot("profile"))]
    ).repartition("slot")
    local_profile = F.when(
        F.isnull("profile") & (hash_to_slot("other_profile") == F.col("slot")),
        F.col("other_profile"),
    )
    local_profiles = F.collect_list(local_profile).over(
        Window.partitionBy("slot", "basket")
    )
    rank = F.row_number().over(
        Window.partitionBy("slot", "profile").orderBy(
            F.desc("overlap"), "other_profile"
        )
    )
    return (
        partitioned.withColumn("residents", local_profiles)
        .withColumn(
            "profile", F.expr("explode(if(profile IS NULL, residents, array(profile)))")
        )
        .groupBy("slot", "profile", "other_profile")
        .agg(
            F.count("basket").alias("overlap"),
            F.bool_or(F.isnull("basket")).alias("asked"),
        )
        .withColumn("leading", (rank <= limit) & (F.col("overlap") > 0))
        .filter("asked OR leading")
        .select("profile", "other_profile", "overlap", "leading")
    )
