"""Per-document token counts, computed without generating token ids.

A text's tokens are the subword pieces of its pre-tokens. Pieces are therefore counted once per distinct
pre-token in the corpus, joined to each document's pre-token frequencies, and summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import counts_to_group_indices, iter_batch_slices
from tunelake.llm.corpus import document_key, store, valid_utf8_text
from tunelake.llm.piece_models import SplitFunction, load_subword_model
from tunelake.operators.combine import union_by_name

# A task flushes its partial counts to the shuffle once it has buffered this many.
_MAX_BUFFERED_COUNTS = 1_000_000
# Longer pre-tokens are never broadcast, which bounds the broadcast size in bytes.
_MAX_FREQUENT_PRETOKEN_BYTES = 32


def count_tokens(
    docs: DataFrame, tokenizer_path: str, frequent: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    ``tokenizer_path`` points to a byte-level BPE tokenizer in JSON or a SentencePiece ``.model``. No BOS or
    EOS token is added and nothing is truncated. A special token inside a text counts as one token for BPE
    and as ordinary text for SentencePiece. To avoid join skew, up to ``frequent`` of the most common
    pre-tokens, which would be hot keys, are broadcast and only the rest are shuffled. The value of
    ``frequent`` doesn't affect the result.

    Null and empty texts have a count of 0. Duplicate rows and rows with null or duplicate ids each get
    their own count. Other columns are ignored, and empty input produces empty output.
    """
    (split, count), sc = (
        load_subword_model(tokenizer_path),
        docs.sparkSession.sparkContext,
    )
    texts = docs.select(document_key().alias("key"), valid_utf8_text().alias("text"))

    partial_counts = texts.select("text").mapInArrow(
        partial(_count_pretokens, split=split), "pretoken string, uses bigint"
    )
    pretoken_counts = partial_counts.groupBy("pretoken").agg(
        F.sum("uses").alias("uses")
    )
    count_pieces = partial(_count_tokens_per_pretoken, count=sc.broadcast(count))
    piece_counts = store(
        pretoken_counts.mapInArrow(
            count_pieces, "pretoken string, uses bigint, pieces bigint"
        )
    )

    candidates = piece_counts.filter(
        (F.col("uses") > 1)
        & (F.octet_length("pretoken") <= _MAX_FREQUENT_PRETOKEN_BYTES)
    )
    frequent_lookup = sc.broadcast(
        _select_frequent_pretokens(candidates, frequent)
        .select("pretoken", "pieces")
        .toArrow()
        .combine_chunks()
    )
    per_text = store(
        texts.mapInArrow(
            partial(_split_by_frequency, split=split, head=frequent_lookup),
            "doc_id bigint, text_hash bigint, n_bytes bigint, n_tokens bigint, pretoken string, frequency bigint",
        )
    )
    rare_pretokens = per_text.select(
        "doc_id", "text_hash", "pretoken", "frequency"
    ).join(piece_counts, "pretoken")
    subtotals = union_by_name(
        [
            per_text.filter("pretoken IS NULL"),
            rare_pretokens.withColumn("n_tokens", F.expr("frequency * pieces")),
        ]
    )
    totals = subtotals.groupBy("doc_id", "text_hash").agg(
        F.max("n_bytes").alias("n_bytes"),
        F.sum("n_tokens").alias("n_tokens"),
        F.count("n_bytes").alias("copies"),
    )
    doc_keys = per_text.filter("pretoken IS NULL").select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    doc_counts = totals.selectExpr(
        "struct(doc_id, text_hash) AS key", "n_bytes", "n_tokens DIV copies AS n_tokens"
    )
    return doc_keys.join(doc_counts, "key").select("key.doc_id", "n_bytes", "n_tokens")


def _select_frequent_pretokens(piece_counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent pre-tokens, in whole log2 frequency buckets to avoid a sort."""
    log2_bucket = F.floor(F.log2("uses"))
    bucket_sizes = dict(piece_counts.groupBy(log2_bucket).count().collect())
    top_buckets = [
        cutoff
        for cutoff in bucket_sizes
        if sum(size for bucket, size in bucket_sizes.items() if bucket >= cutoff)
        <= limit
    ]
    return piece_counts.filter(log2_bucket.isin(top_buckets))


def _count_pretokens(
    batches: Iterator[pa.RecordBatch], split: SplitFunction
) -> Iterator[pa.RecordBatch]:
    """Yield partial occurrence counts for the pre-tokens in a partition."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            pretokens = split(batch["text"][batch_slice])
            buffer.append(
                pa.record_batch(
                    {"pretoken": pretokens.distinct, "uses": np.bincount(pretokens.ids)}
                )
            )
            if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                yield _merge_counts(buffer)
                buffer = []
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(counts)
    encoded = combined["pretoken"].dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), combined["uses"].to_numpy())
    return pa.record_batch(
        {"pretoken": encoded.dictionary, "uses": totals.astype(np.int64)}
    )


def _count_tokens_per_pretoken(
    batches: Iterator[pa.RecordBatch], count: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "pieces", pa.array(count.value(batch["pretoken"].to_pylist()), pa.int64())
        )


def _split_by_frequency(
    batches: Iterator[pa.RecordBatch], split: SplitFunction, head: Broadcast
) -> Iterator[pa.RecordBatch]:
    """For each text, yield a token subtotal row for its frequent pre-tokens and one row per distinct rare pre-token."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], 4 * 2**20):
            texts = batch["text"][batch_slice]
            keys = pa.Table.from_struct_array(batch["key"][batch_slice])
            pretokens = split(texts)
            packed_pairs, frequency = np.unique(
                counts_to_group_indices(pretokens.counts) << 32 | pretokens.ids,
                return_counts=True,
            )
            row_indices = packed_pairs >> 32
            pretoken_ids = packed_pairs & (2**32 - 1)

            piece_counts = np.zeros(len(pretokens.distinct) + 1, np.int64)
            piece_counts[
                pc.index_in(head.value["pretoken"], pretokens.distinct).fill_null(-1)
            ] = head.value["pieces"]
            subtotal = np.bincount(
                row_indices,
                frequency * piece_counts[pretoken_ids],
                minlength=len(texts),
            ).astype(np.int64)
            is_rare = piece_counts[pretoken_ids] == 0

            doc_rows = keys.append_column(
                "n_bytes", pc.binary_length(texts).cast(pa.int64())
            )
            rare_rows = keys.take(row_indices[is_rare]).append_column(
                "pretoken", pretokens.distinct.take(pretoken_ids[is_rare])
            )
            tables = [
                doc_rows.append_column("n_tokens", [subtotal]),
                rare_rows.append_column("frequency", [frequency[is_rare]]),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()
