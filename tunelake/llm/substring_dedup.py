"""Exact deduplication of long substrings across a corpus, using per-shard suffix arrays.

Identical windows can only be matched within one shard, so windows are partitioned by their
*anchor* (minimizer): the minimum hash of their fixed-length substrings, which depends only on the
window's bytes. Adjacent windows usually share an anchor and are shuffled together as a *segment*.
A segment whose anchor occurs nowhere else cannot contain a repeat, so its bytes are not shuffled.
Identical segments are shuffled once, with a count. No sampling is used, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.execution import release_materialized
from tunelake.llm.arrays import (
    as_bytes,
    build_list_array,
    merge_spans,
    offsets,
    counts_to_group_indices,
    places,
    record,
    find_run_starts,
)
from tunelake.llm.corpus import document_key, store, checkpoint_with_metrics
from tunelake.llm.suffix_array import permuted_lcp, suffix_array
from tunelake.operators.combine import join_aggregate

_WINDOW_BATCH_SIZE = 2**16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Factor by which the windows per segment shrink each time a skewed anchor's segments are split again.
_REFINEMENT = 20


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, shard_bytes: int = 2**20, crowd: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document, but
    never cross documents. The result has one row per input row: ``doc_id``, ``n_bytes``, the removed
    ``spans`` as byte offsets, the ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD
    where a character was split.

    A shard holds about ``shard_bytes`` bytes and at most ``crowd`` segments per anchor; neither setting
    affects the result. Nothing is removed from null or short texts. A duplicate row counts as another
    occurrence, with or without an id. Texts of any length are searched in full, other columns are
    ignored, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = docs.select(
        document_key().alias("key"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    spans = _find_repeated_spans(
        texts.withColumn("copies", F.expr("1L")),
        length,
        length - length // 6,
        shard_bytes,
        crowd,
    )
    spans_by_text = store(
        spans.distinct()
        .groupBy("key")
        .agg(F.expr("sort_array(collect_list(struct(start, end))) spans"))
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "kept binary, spans array<struct<start: bigint, end: bigint>>"
    ).asNondeterministic()
    deduplicated = texts.join(spans_by_text, "key", "left").select(
        "key.doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        remove_spans_udf("data", "spans").alias("rest"),
    )
    decoded_text = F.make_valid_utf8(F.col("rest.kept").cast("string"))
    return deduplicated.select(
        "doc_id", "n_bytes", "rest.spans", "rest.kept", decoded_text.alias("text")
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, reach: int, shard_bytes: int, crowd: int
) -> DataFrame:
    """Return spans (key, start, end) that together cover the repeated windows of ``texts`` (key, data, copies).

    A segment holds up to ``reach`` windows. Segments of a skewed anchor are processed recursively as
    texts and repartitioned by longer anchors, ultimately by the whole window.
    """
    candidates = _find_candidate_segments(texts, length, reach)
    distinct_segments, metrics = checkpoint_with_metrics(
        _deduplicate_segments(texts, candidates, crowd if reach > 1 else None),
        bytes=F.sum(F.length("data")),
        crowded=F.count_if("crowded"),
    )
    shard_id = F.pmod(
        F.xxhash64("anchor"), F.lit((metrics["bytes"] or 0) // shard_bytes + 1)
    )

    def search_shard(segments: pa.Table) -> pa.Table:
        return _search_shard(segments, length)

    shards = (
        distinct_segments.filter("NOT crowded")
        .select(shard_id.alias("shard"), "digest", "data", "copies")
        .groupBy("shard")
    )
    repeated_spans = shards.applyInArrow(
        search_shard, "digest binary, first bigint, last bigint"
    )
    if metrics["crowded"]:
        skewed_segments = distinct_segments.filter("crowded").selectExpr(
            "digest AS key", "data", "copies"
        )
        repeated_spans = repeated_spans.union(
            _find_repeated_spans(
                skewed_segments,
                length,
                max(1, reach // _REFINEMENT),
                shard_bytes,
                crowd,
            )
        )
    return candidates.join(repeated_spans, "digest").selectExpr(
        "key", "start + first AS start", "start + last AS end"
    )


def _find_candidate_segments(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once."""
    columns_ddl = "copies bigint, start bigint, end bigint, anchor bigint, digest binary, periodic boolean"
    segment_partition = partial(_segment_texts, length=length, reach=reach)
    segments = store(
        texts.mapInArrow(
            segment_partition,
            f"key {texts.schema['key'].dataType.simpleString()}, {columns_ddl}",
        )
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.expr("sum(copies) > 1 OR any(periodic) AS recurs"))
        .filter("recurs")
    )
    candidates = store(
        join_aggregate(
            segments.drop("periodic"), repeated_anchors.select("anchor"), ["anchor"]
        )
    )
    release_materialized(segments)
    return candidates


def _deduplicate_segments(
    texts: DataFrame, segments: DataFrame, crowd: int | None
) -> DataFrame:
    """Return each distinct segment with its bytes, its copy count and whether its anchor is skewed (``crowded``)."""
    distinct_segments = segments.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "end")).alias("place"),
    )
    is_skewed = F.count("*") > crowd if crowd else F.lit(False)
    flagged_segments = join_aggregate(
        distinct_segments,
        distinct_segments.groupBy("anchor").agg(is_skewed.alias("crowded")),
        ["anchor"],
    )
    segments_by_text = flagged_segments.groupBy("place.key").agg(
        F.collect_list(
            F.struct(
                "anchor", "digest", "copies", "crowded", "place.start", "place.end"
            )
        ).alias("wanted")
    )
    source_texts = (
        texts.join(segments_by_text, "key")
        .dropDuplicates(["key"])
        .select("data", "wanted")
    )
    return source_texts.mapInArrow(
        _extract_segment_bytes,
        "anchor bigint, digest binary, copies bigint, crowded boolean, data binary",
    )


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width per step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * _ODD_MULTIPLIER + right
    return combined ^ (combined >> 29)


def _iter_segments(
    data: bytes, length: int, reach: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, anchor) for each run of up to ``reach`` windows that share an anchor."""
    for batch_start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        values = np.frombuffer(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + length - 1], np.uint8
        ).astype(np.uint64)
        anchors = _reduce_sliding_windows(
            _reduce_sliding_windows(values, length - reach + 1, _combine_hashes).view(
                np.int64
            ),
            reach,
            np.minimum,
        )
        run_starts = find_run_starts(anchors).tolist()
        for run_start, run_end, anchor in zip(
            run_starts, [*run_starts[1:], len(anchors)], anchors[run_starts].tolist()
        ):
            for start in range(run_start, run_end, reach):
                yield batch_start + start, batch_start + min(
                    start + reach, run_end
                ) + length - 1, anchor


def _segment_texts(
    batches: Iterator[pa.RecordBatch], length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segment_rows = []
        for row_index, data in enumerate(as_bytes(batch["data"])):
            for start, end, anchor in _iter_segments(data, length, reach):
                segment = data[start:end]
                last_window_start = end - start - length
                # If two windows in a segment are equal, the bytes shared by all its windows occur again later in it.
                is_periodic = (
                    segment.find(
                        segment[last_window_start:length], last_window_start + 1
                    )
                    >= 0
                )
                segment_rows.append(
                    (
                        row_index,
                        start,
                        end,
                        anchor,
                        xxhash.xxh3_128_digest(segment),
                        is_periodic,
                    )
                )
        if segment_rows:
            row_indices, *columns = map(pa.array, zip(*segment_rows))
            names = ["key", "copies", "start", "end", "anchor", "digest", "periodic"]
            yield pa.record_batch(
                [
                    batch["key"].take(row_indices),
                    batch["copies"].take(row_indices),
                    *columns,
                ],
                names=names,
            )


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, segments = as_bytes(batch["data"]), pa.RecordBatch.from_struct_array(
            batch["wanted"].flatten()
        )
        locations = (
            batch["wanted"].value_parent_indices(),
            segments["start"],
            segments["end"],
        )
        segment_bytes = [
            texts[row_index][start:end]
            for row_index, start, end in zip(
                *(column.to_numpy() for column in locations)
            )
        ]
        yield segments.drop_columns(["start", "end"]).append_column(
            "data", pa.array(segment_bytes, pa.binary())
        )


def _search_shard(segments: pa.Table, length: int) -> pa.Table:
    """Return the spans of a shard's segments that are covered by repeated windows.

    Identical windows are adjacent in the suffix array, with common prefixes of at least ``length``
    bytes. Suffixes too close to the end of their segment to start a window are ignored.
    """
    sizes = pc.binary_length(segments["data"]).to_numpy()
    text = np.frombuffer(b"".join(segments["data"].to_pylist()), np.uint8)
    order = suffix_array(text)
    window_ids = np.cumsum((permuted_lcp(text, order) < length)[order])

    segment_ids = counts_to_group_indices(sizes)
    local_offsets = places(sizes)
    copies = np.where(
        local_offsets + length <= sizes[segment_ids],
        segments["copies"].to_numpy()[segment_ids],
        0,
    )[order]
    window_starts = np.sort(
        order[(copies > 0) & (np.bincount(window_ids, copies)[window_ids] > 1)]
    )
    # Pad the offsets by one byte per segment so that spans from adjacent segments are not merged.
    span_starts, span_ends = merge_spans(
        window_starts + segment_ids[window_starts],
        window_starts + segment_ids[window_starts] + length,
    )
    segment_offsets = offsets(sizes + 1)
    row_indices = np.searchsorted(segment_offsets, span_starts, side="right") - 1
    spans = {
        "first": span_starts - segment_offsets[row_indices],
        "last": span_ends - segment_offsets[row_indices],
    }
    return pa.table({"digest": segments["digest"].take(row_indices), **spans})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted spans and remove them from the text."""
    text_bytes = as_bytes(texts)
    text_offsets = offsets(pc.binary_length(texts).to_numpy() + 1)
    flat_spans = spans.flatten()
    base_offsets = text_offsets[spans.value_parent_indices().to_numpy()]
    starts, ends = merge_spans(
        flat_spans.field("start").to_numpy() + base_offsets,
        flat_spans.field("end").to_numpy() + base_offsets,
    )
    row_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    starts, ends, span_counts = (
        starts - text_offsets[row_indices],
        ends - text_offsets[row_indices],
        np.bincount(row_indices, minlength=len(texts)),
    )
    for first_span in find_run_starts(row_indices):
        row_index = row_indices[first_span]
        span_slice = slice(first_span, first_span + span_counts[row_index])
        text_bytes[row_index] = b"".join(
            text_bytes[row_index][start:end]
            for start, end in zip([0, *ends[span_slice]], [*starts[span_slice], None])
        )
    return record(
        kept=pa.array(text_bytes, pa.binary()),
        spans=build_list_array(record(start=starts, end=ends), span_counts),
    )
