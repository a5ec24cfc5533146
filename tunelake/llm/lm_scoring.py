"""Document scoring by cross-entropy difference.

Based on Moore and Lewis, "Intelligent Selection of Language Model Training Data". A target model and a
background model with the same order, smoothing and vocabulary assign each token a loss, and a document's
score is the mean difference. The lower the score, the more the document resembles the target.

Both models count every n-gram in their documents without pruning, and are never collected on one node.
Documents are tokenised once into *blocks*. Each block counts its own n-grams and fetches the global totals
through a :class:`CountExchange`, whose task sizes are independent of corpus size and n-gram frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tunelake.execution import release_materialized
from tunelake.llm.arrays import (
    hash_strings,
    counts_to_group_indices,
    places,
    splitmix64,
    iter_batch_slices,
    split_words,
)
from tunelake.llm.corpus import store, checkpoint_with_metrics, valid_utf8_text
from tunelake.llm.count_exchange import (
    REQUEST_SCHEMA,
    CountExchange,
    pack,
    read_totals,
    unpack,
)
from tunelake.operators.combine import union_by_name

_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "in_target": pa.list_(pa.bool_()),
        "lengths": pa.list_(pa.int64()),
        "words": pa.binary(),
        "tokens": pa.binary(),
        "vocabulary_share": pa.float64(),
    }
)
_SCORE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_tokens", "n_unknown"], pa.int64())
    | dict.fromkeys(["target_loss", "background_loss"], pa.float64())
)

# Reserved hashes for the end-of-document and unknown tokens.
_END, _UNKNOWN = np.uint64(1), np.uint64(2)


@dataclass(frozen=True)
class NgramModel:
    """Settings shared by the target and background models.

    The vocabulary contains the words that occur at least ``min_count`` times in the target; all others map
    to one unknown token. Unigrams use add-one smoothing. Each higher order adds ``prior`` pseudo-counts,
    distributed according to the next lower order. Background counts are scaled to the target's size, so
    that smoothing has the same weight in both models. ``block_bytes``, ``shard_entries`` and
    ``fan_out`` bound per-task memory and don't affect the scores.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 100.0
    block_bytes: int = 4 * 2**20
    shard_entries: int = 2_000_000
    fan_out: int = 8192

    def __post_init__(self) -> None:
        if self.order < 1 or self.min_count < 1 or self.prior <= 0 or self.fan_out < 2:
            raise ValueError(
                "order, min_count and prior must be positive, and fan_out at least 2"
            )


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, model: NgramModel = NgramModel()
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_unknown``, both losses and their difference, ``score``, per input row.

    The target model is trained on the rows whose ``doc_id`` is in ``target``, and the background model on
    all rows. To score against other texts, add them as rows. A document's own counts are excluded from the
    models that score it (leave-one-out). Losses are in bits per token. Texts are split on ASCII whitespace,
    and an end-of-document token is appended.

    A null or empty text has only the end token, and a null id is never in the target. Duplicate rows count
    as separate documents. If the target is empty, every score is 0. Other columns are ignored, and empty
    input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    raw_blocks, corpus_metrics = checkpoint_with_metrics(
        texts.mapInArrow(
            partial(_tokenise, block_bytes=model.block_bytes),
            from_arrow_schema(_BLOCK_SCHEMA),
        ),
        tokens=F.expr(
            "coalesce(sum(aggregate(lengths, 0L, (total, n) -> total + n)), 0)"
        ),
        documents=F.sum(F.size("lengths")),
    )
    block_docs = raw_blocks.selectExpr(
        "block AS asker", "posexplode(arrays_zip(doc_ids, lengths)) AS (place, member)"
    )
    target_docs, target_metrics = checkpoint_with_metrics(
        block_docs.join(
            target.select("doc_id"),
            F.col("member.doc_ids") == F.col("doc_id"),
            "left_semi",
        ),
        tokens=F.expr("coalesce(sum(member.lengths), 0)"),
        documents=F.count("*"),
    )
    num_shards = corpus_metrics["tokens"] // model.shard_entries + 1
    word_exchange, ngram_exchange = (
        CountExchange.over(num_shards * order, model.fan_out)
        for order in (1, model.order)
    )
    blocks, num_words = _apply_shared_vocabulary(
        raw_blocks, target_docs.drop("member"), model.min_count, word_exchange
    )
    release_materialized(raw_blocks, target_docs)
    stats = _CorpusStats(
        num_words + 2,
        (target_metrics["tokens"], corpus_metrics["tokens"]),
        (target_metrics["documents"], corpus_metrics["documents"]),
    )

    def request_ngram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_count_requests(
                    _TokenBlock.read(batch, row), model.order, ngram_exchange
                )
                for row in range(len(batch))
            )

    def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _score_block(
            _TokenBlock.read(block), read_totals(replies).T, stats, model
        )

    replies = store(
        ngram_exchange.replies(
            blocks.mapInArrow(request_ngram_counts, from_arrow_schema(REQUEST_SCHEMA))
        )
    )
    scores = _apply_per_block(blocks, replies, score_block, _SCORE_SCHEMA)
    return scores.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _apply_shared_vocabulary(
    blocks: DataFrame, target_docs: DataFrame, min_count: int, exchange: CountExchange
) -> tuple[DataFrame, int]:
    """Flag target documents and replace out-of-vocabulary words. Return the blocks and the number of known words."""

    def read_with_target_flags(table: pa.Table, messages: pa.Table) -> _TokenBlock:
        block = _TokenBlock.read(table)
        return replace(
            block,
            in_target=np.isin(
                np.arange(len(block.lengths)), messages["place"].drop_null()
            ),
        )

    def request_word_counts(block: pa.Table, messages: pa.Table) -> pa.Table:
        return pa.table(
            _build_count_requests(read_with_target_flags(block, messages), 1, exchange)
        )

    def apply_vocabulary(block: pa.Table, messages: pa.Table) -> pa.Table:
        return _replace_oov_words(
            read_with_target_flags(block, messages), read_totals(messages).T, min_count
        )

    replies = exchange.replies(
        _apply_per_block(blocks, target_docs, request_word_counts, REQUEST_SCHEMA)
    )
    remapped_blocks = _apply_per_block(
        blocks, union_by_name([replies, target_docs]), apply_vocabulary, _BLOCK_SCHEMA
    )
    checkpointed, metrics = checkpoint_with_metrics(
        remapped_blocks, words=F.sum("vocabulary_share")
    )
    return checkpointed, round(metrics["words"] or 0)


def _apply_per_block(
    blocks: DataFrame,
    messages: DataFrame,
    func: Callable[..., pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup each block with the messages addressed to it and apply ``func``."""
    return (
        blocks.groupBy("block")
        .cogroup(messages.groupBy("asker"))
        .applyInArrow(func, from_arrow_schema(schema))
    )


@dataclass(frozen=True)
class _CorpusStats:
    """Vocabulary size, plus token and document counts as (target, background) pairs."""

    vocabulary: int
    tokens: tuple[int, int]
    documents: tuple[int, int]


@dataclass(frozen=True)
class _TokenBlock:
    """A batch of complete documents, dictionary-encoded: ``tokens`` index the distinct hashes in ``words``."""

    number: int
    doc_ids: pa.Array
    in_target: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, table: pa.Table | pa.RecordBatch, row: int = 0) -> _TokenBlock:
        block_id, doc_ids, in_target, lengths, words, tokens = (
            table[name][row] for name in _BLOCK_SCHEMA.names[:-1]
        )
        target_flags = in_target.values.to_numpy(zero_copy_only=False)
        doc_lengths = lengths.values.to_numpy()
        hashes = unpack(words.as_py()).view(np.uint64)
        return cls(
            block_id.as_py(),
            doc_ids.values,
            target_flags,
            doc_lengths,
            hashes,
            unpack(tokens.as_py()),
        )

    def write(self, vocabulary_share: float = 0.0) -> pa.RecordBatch:
        doc_fields = (self.doc_ids.to_pylist(), self.in_target, self.lengths)
        values = (
            self.number,
            *doc_fields,
            pack(self.words),
            pack(self.tokens),
            vocabulary_share,
        )
        return pa.record_batch([[value] for value in values], schema=_BLOCK_SCHEMA)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes up to ``order`` and, per n, the index of the one ending at each token."""
        tokens = self.words[self.tokens]
        positions = places(self.lengths)
        hashes_by_order = [tokens]
        for lag in range(1, order):
            hashes_by_order.append(
                splitmix64(
                    splitmix64(hashes_by_order[-1])
                    + np.where(positions >= lag, np.roll(tokens, lag), _END)
                )
            )
        hashes, index = np.unique(
            np.concatenate([self.words, *hashes_by_order[1:]]), return_inverse=True
        )
        return hashes, np.concatenate(
            [index[self.tokens], index[len(self.words) :]]
        ).reshape(order, -1)


def _tokenise(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], block_bytes):
            words = split_words(batch["text"][batch_slice])
            yield _TokenBlock(
                number=next(block_ids),
                doc_ids=batch["doc_id"][batch_slice],
                in_target=np.zeros(len(words.counts), bool),
                lengths=words.counts + 1,
                words=np.append(hash_strings(words.distinct), _END),
                tokens=np.insert(
                    words.ids, np.cumsum(words.counts), len(words.distinct)
                ),
            ).write()


def _build_count_requests(
    block: _TokenBlock, order: int, exchange: CountExchange
) -> pa.RecordBatch:
    """Build requests containing a block's target and background n-gram counts, partitioned by hash range."""
    hashes, index = block.ngrams(order)
    target_index = index[:, np.repeat(block.in_target, block.lengths)]
    counts = np.stack(
        [
            np.bincount(ngram_ids.ravel(), minlength=len(hashes))
            for ngram_ids in (target_index, index)
        ],
        axis=1,
    )
    return exchange.requests(block.number, hashes, counts)


def _replace_oov_words(
    block: _TokenBlock, totals: np.ndarray, min_count: int
) -> pa.Table:
    """Replace out-of-vocabulary words with the unknown token.

    Also record the block's share of each known word's occurrences. Summed over all blocks, these shares
    equal the number of known words.
    """
    hashes, (index,) = block.ngrams(1)
    in_vocabulary = (totals[0] >= min_count) & (hashes != _END)
    vocabulary_share = (
        np.bincount(index)[in_vocabulary] / totals[1][in_vocabulary]
    ).sum()
    words, remapped_ids = np.unique(
        np.where(in_vocabulary | (hashes == _END), hashes, _UNKNOWN),
        return_inverse=True,
    )
    return pa.table(
        replace(block, words=words, tokens=remapped_ids[index]).write(vocabulary_share)
    )


def _score_block(
    block: _TokenBlock, totals: np.ndarray, stats: _CorpusStats, model: NgramModel
) -> pa.Table:
    hashes, index = block.ngrams(model.order)
    doc_index = counts_to_group_indices(block.lengths)
    is_first = places(block.lengths) == 0
    in_doc_counts = np.stack(
        [_count_occurrences(doc_index * len(hashes) + ngram_ids) for ngram_ids in index]
    )
    # Leave-one-out, per model: whether each document is in its training set, and its token total without that document.
    in_training = (block.in_target, np.ones_like(block.in_target))
    token_totals = [
        total - included * block.lengths
        for total, included in zip(stats.tokens, in_training)
    ]

    def compute_mean_loss(model_index: int) -> np.ndarray:
        included = in_training[model_index][doc_index]
        scale = (token_totals[0] / np.maximum(token_totals[model_index], 1))[doc_index]
        counts = (totals[model_index][index] - included * in_doc_counts) * scale
        probability = (counts[0] + 1) / (token_totals[0][doc_index] + stats.vocabulary)
        for lower_order, higher_order in zip(counts, counts[1:]):
            context_counts = np.where(
                is_first,
                (stats.documents[model_index] - included) * scale,
                np.roll(lower_order, 1),
            )
            probability = (higher_order + model.prior * probability) / (
                context_counts + model.prior
            )
        return np.bincount(doc_index, -np.log2(probability)) / block.lengths

    unknown_counts = np.bincount(
        doc_index[block.words[block.tokens] == _UNKNOWN], minlength=len(block.lengths)
    )
    return pa.table(
        [
            block.doc_ids,
            block.lengths,
            unknown_counts,
            compute_mean_loss(0),
            compute_mean_loss(1),
        ],
        schema=_SCORE_SCHEMA,
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, index, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[index]
