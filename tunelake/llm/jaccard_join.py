"""Jaccard similarity self-join and near-duplicate removal over documents' word n-grams.

Identical n-gram sets are deduplicated first. Chosen Path search then groups candidates, which are
linked based on their exact sets. The connected components of those links are the near-duplicate classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.execution import release_materialized
from tunelake.llm.arrays import (
    hash_strings,
    offsets,
    record,
    find_run_starts,
    splitmix64,
    iter_batch_slices,
    split_words,
)
from tunelake.llm.chosen_path import SearchPlan, find_candidate_components, sketch
from tunelake.llm.corpus import document_key, wrap_rows_with_key, store, valid_utf8_text
from tunelake.llm.link_counts import TileSize, count_links
from tunelake.operators.combine import join_aggregate
from tunelake.operators.graph import connected_components


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents whose ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability at least
    ``recall``, and more similar pairs with higher probability. ``bucket_limit`` and ``tile`` only bound
    the work per step.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 128
    tile: TileSize = TileSize()


def jaccard_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` for each input row.

    A class is a connected component of linked rows, identified by its minimum id (null if all ids are null).
    ``n_links`` counts the other rows similar to this one, including exact duplicates.

    Words are split on ASCII whitespace and compared exactly. A text with fewer words than an n-gram
    counts as a single n-gram, so null, empty and blank texts are all duplicates of each other. Repeated
    rows also count as duplicates. Texts are never truncated, other columns are ignored, and empty input
    yields empty output.
    """
    return _assign_classes(docs, settings).select(
        "key.doc_id", "class_id", "n_links", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the full row with the minimum id in each :func:`jaccard_classes` class, breaking ties by hash."""
    canonical_keys_df = store(
        _assign_classes(docs, settings, connect_only=True)
        .filter("key = keeper")
        .groupBy("key")
        .count()
    )
    keyed_df = wrap_rows_with_key(docs, document_key())
    unique_df = keyed_df.join(canonical_keys_df.filter("count = 1"), "key", "left_semi")
    if (duplicate_keys_df := canonical_keys_df.filter("count > 1")).isEmpty():
        return unique_df.select("row.*")
    # Deduplicate with a partial aggregation before the shuffle. This requires a sort, which the unique-key path avoids.
    deduplicated_df = keyed_df.groupBy("key").agg(
        F.expr("min_by(row, xxhash64(cast(row AS string))) AS row")
    )
    return unique_df.union(
        deduplicated_df.join(duplicate_keys_df, "key", "left_semi")
    ).select("row.*")


def _assign_classes(
    docs: DataFrame, settings: JoinSettings, connect_only: bool = False
) -> DataFrame:
    plan = SearchPlan.for_recall(settings.threshold, settings.recall)
    texts_df = docs.select(document_key().alias("key"), valid_utf8_text().alias("text"))
    sketches_df = store(
        texts_df.select("key", _ngram_sketch(settings.ngram).alias("set")).select(
            "key", "set.*"
        )
    )
    distinct_df = sketches_df.groupBy("digest", "size", "sketch").agg(
        F.count("*").alias("copies"), F.min("key").alias("key")
    )
    sets_df = store(distinct_df.withColumn("id", F.monotonically_increasing_id()))

    candidates_df = find_candidate_components(
        sets_df.select("id", "sketch"), plan, settings.bucket_limit
    )
    groups_df = candidates_df.selectExpr(
        "explode(array(node, root)) AS id", "root AS group"
    ).distinct()
    candidate_sets_df = sets_df.join(groups_df, "id").select(
        "key", "id", "group", "copies", "size"
    )
    candidate_texts_df = texts_df.join(candidate_sets_df, "key").dropDuplicates(["key"])
    members_df = store(
        candidate_texts_df.select(
            "id",
            "group",
            "copies",
            "size",
            _ngram_hashes(settings.ngram).alias("elements"),
        )
    )
    links_df = store(
        count_links(members_df, settings.threshold, settings.tile, connect_only)
    )
    release_materialized(candidates_df, members_df)

    roots_df = connected_components(
        links_df.selectExpr("id AS source", "partner AS target")
    ).withColumnRenamed("node", "id")
    linked_df = sets_df.join(roots_df, "id", "left").join(
        links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    per_set_df = linked_df.selectExpr(
        "digest",
        "coalesce(root, id) AS root",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    per_row_df = store(
        sketches_df.select("key", "digest").join(per_set_df, "digest").drop("digest")
    )
    classes_df = per_row_df.groupBy("root").agg(
        F.min("key.doc_id").alias("class_id"),
        F.count("*").alias("class_size"),
        F.expr("min_by(key, struct(key.doc_id IS NULL, key)) AS keeper"),
    )
    return join_aggregate(per_row_df, classes_df, ["root"])


def _iter_ngram_sets(texts: pa.Array, ngram: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit n-gram hashes of each text."""
    for batch_slice in iter_batch_slices(texts):
        words = split_words(texts[batch_slice])
        padded = np.insert(
            hash_strings(words.distinct)[words.ids],
            np.repeat(np.cumsum(words.counts), ngram),
            0,
        )
        hashes = splitmix64(padded)
        for shift in range(1, ngram):
            hashes = splitmix64(hashes[:-1] + padded[shift:])
        for start, count in zip(
            offsets(words.counts + ngram).tolist(), words.counts.tolist()
        ):
            doc_hashes = np.sort(hashes[start : start + max(count - ngram + 1, 1)])
            yield doc_hashes[find_run_starts(doc_hashes)].view(np.int64)


def _ngram_sketch(ngram: int) -> Column:
    @F.arrow_udf("digest binary, size bigint, sketch binary")
    def sketch_ngrams(texts: pa.Array) -> pa.Array:
        sets = list(_iter_ngram_sets(texts, ngram))
        return record(
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            size=pa.array(map(len, sets), pa.int64()),
            sketch=pa.array(map(sketch, sets), pa.binary()),
        )

    return sketch_ngrams.asNondeterministic()("text")


def _ngram_hashes(ngram: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def hash_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(_iter_ngram_sets(texts, ngram), pa.list_(pa.int64()))

    return hash_ngrams("text")
