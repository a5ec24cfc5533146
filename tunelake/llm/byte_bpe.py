"""Byte-level BPE encoding and decoding of a corpus.

Pre-tokens are encoded in two stages. A minimal perfect hash resolves those that exactly match a
vocabulary token. The rest go through BPE merging, lowest rank first, using a heap over a linked
list, which takes O(n log n) even for a multi-megabyte pre-token. Neither encoding nor decoding shuffles.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.arrays import as_bytes, build_list_array, offsets, iter_batch_slices
from tunelake.llm.corpus import valid_utf8_text
from tunelake.llm.perfect_hash import PerfectHash
from tunelake.llm.pretokens import BYTE_LEVEL_PATTERN, PreTokenizer

# Per-worker merge cache limits: maximum number of entries and maximum pre-token size in bytes.
_REMEMBERED, _REMEMBERED_BYTES = 340_000, 32
# Vocabularies are broadcast, so their size is capped.
MAX_VOCABULARY_BYTES = 64 * 2**20


def read_vocabulary_file(path: str) -> bytes:
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_bytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = (
        line.split() for line in read_vocabulary_file(path).splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Vocabulary:
    """Encoding and decoding lookup tables built from BPE ranks."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = BYTE_LEVEL_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary holds all 256 bytes")
        self._ranks = dict(ranks)
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._whole = PerfectHash(self._tokens)
        self._splitter = PreTokenizer(pattern)
        self._by_id = self._tokens.take(
            pc.index_in(np.arange(self._ids.max() + 1), pa.array(self._ids))
        )
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokens = self._splitter.split(texts)
        distinct = pretokens.distinct.cast(pa.binary())
        indices = self._whole.find(distinct)
        misses = np.flatnonzero(indices < 0)
        merged = [
            self._remembered.get(pretoken) or self._learn(pretoken)
            for pretoken in as_bytes(distinct.take(misses))
        ]
        # Build a single lookup table of id lists: vocabulary tokens first, then merged pre-tokens.
        indices[misses] = len(self._ids) + np.arange(len(misses))
        sizes = np.concatenate(
            [
                np.ones_like(self._ids),
                np.fromiter(map(len, merged), np.int32) // self._ids.itemsize,
            ]
        )
        table = build_list_array(
            np.concatenate([self._ids, np.frombuffer(b"".join(merged), np.int32)]),
            sizes,
        )
        encoded = table.take(indices[pretokens.ids])
        return pa.ListArray.from_arrays(
            encoded.offsets.take(offsets(pretokens.counts)), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._by_id.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        return pc.binary_join(
            build_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )

    def _learn(self, pretoken: bytes) -> bytes:
        """Merge a pre-token and cache its ids. A full cache keeps its older half, which holds the frequent entries."""
        ids = self._merge(pretoken)
        if len(self._remembered) >= _REMEMBERED:
            self._remembered = dict(islice(self._remembered.items(), _REMEMBERED // 2))
        if len(pretoken) <= _REMEMBERED_BYTES:
            self._remembered[pretoken] = ids
        return ids

    def _merge(self, pretoken: bytes) -> bytes:
        """Apply BPE merges to a pre-token and return its packed ids. On equal rank, the leftmost pair merges first."""
        get_rank, size = self._ranks.get, len(pretoken)
        # Segments form a doubly linked list indexed by start offset. A next pointer of -1 marks a removed segment.
        next_start = [*range(1, size + 1), -1]
        prev_start = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(pretoken[pos : pos + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, -1, start
            if (
                start
                and (rank := get_rank(pretoken[prev_start[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(pretoken[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))
        return array(
            "i",
            [
                get_rank(pretoken[start:end])
                for start, end in enumerate(next_start)
                if end >= 0
            ],
        ).tobytes()


class ByteBpe:
    """BPE column functions backed by a vocabulary that is built once and broadcast."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = BYTE_LEVEL_PATTERN,
    ) -> None:
        self._shared = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without truncation or special tokens. Null or empty text yields an empty array."""
        broadcast_vocab = self._shared

        @F.arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_vocab.value.encode(texts[batch_slice])
                    for batch_slice in iter_batch_slices(texts, 2**20)
                ]
            )

        # Mark the UDF nondeterministic so the optimiser doesn't re-evaluate it for each use of the ids.
        return bpe_encode.asNondeterministic()(valid_utf8_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes; an out-of-vocabulary id raises an error."""
        broadcast_vocab = self._shared

        @F.arrow_udf("binary")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return broadcast_vocab.value.decode(id_lists)

        return bpe_decode(ids)


def encode_documents(docs: DataFrame, codec: ByteBpe) -> DataFrame:
    """Add token ``ids`` and ``n_tokens`` columns, replacing any existing columns with those names.

    Rows are encoded independently, so duplicate rows and null ids are preserved. Empty input yields empty output.
    """
    return docs.withColumn("ids", codec.encode("text")).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )
