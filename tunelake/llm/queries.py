"""Queries that run the corpus operators with production settings on a directory of source tables.

Texts and token ids are reported as digests so that results are easy to compare across runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tunelake.llm.arrays import rows_to_batches, batches_to_rows
from tunelake.llm.byte_bpe import ByteBpe, encode_documents, read_ranks
from tunelake.llm.chat_format import ChatTemplate, format_conversations, part_number
from tunelake.llm.corpus import read_corpus, store, resolve_tokenizer_path
from tunelake.llm.jaccard_join import jaccard_classes
from tunelake.llm.lm_scoring import cross_entropy_difference
from tunelake.llm.mixing import build_mixing_plan
from tunelake.llm.personal_data import PII_DETECTORS
from tunelake.llm.repetition import repetition_report
from tunelake.llm.sanitise import TERM_KIND, sanitise
from tunelake.llm.substring_dedup import remove_repeated_substrings
from tunelake.llm.token_counts import count_tokens
from tunelake.operators.combine import semi_join, anti_join

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_classes(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature sampling plan for mixing the corpus sources."""
    return build_mixing_plan(read_corpus(spark, data_dir))


def target_likeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled high-quality and non-toxic as the target."""
    target_labels = read_corpus(spark, data_dir, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(read_corpus(spark, data_dir), target_labels)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and of terms that disclose PII."""

    def serialise_spans(spans_expr: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    return sanitise(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, s -> s.kind = '{detector.name}'))) AS n_{detector.name}"
            )
            for detector in PII_DETECTORS
        ),
        F.sha2(
            serialise_spans(f"filter(spans, s -> s.kind <> '{TERM_KIND}')"), 256
        ).alias("base_sha256"),
        serialise_spans("spans").alias("spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition_report(read_corpus(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the context window."""
    counts = count_tokens(
        read_corpus(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""

    @F.arrow_udf("string")
    def ids_digest(id_lists: pa.Array) -> pa.Array:
        packed_ids = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed_ids], pa.string()
        )

    codec = ByteBpe(spark, read_ranks(resolve_tokenizer_path(ENCODING_RANKS)))
    return encode_documents(read_corpus(spark, data_dir), codec).select(
        "doc_id",
        "n_tokens",
        ids_digest("ids").alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations and return their :func:`chat_digests`.

    Conversations that fit in their first part are parsed in the task that formats them, so only
    the text of long conversations is shuffled a second time.
    """
    selected_turns = turns.select("conv_id", "turn", "role", "text")
    long_conv_ids = store(
        selected_turns.where(part_number() != 0).select("conv_id").distinct()
    )
    short_convs = format_conversations(
        anti_join(selected_turns, long_conv_ids, ["conv_id"]), template
    )
    long_convs = format_conversations(
        semi_join(selected_turns, long_conv_ids, ["conv_id"]), template
    )
    return _parse_and_digest(short_convs, template).union(
        chat_digests(long_convs, template)
    )


def chat_digests(
    pieces: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and hash each one's turns and the text covered by its loss mask.

    Hashing is sequential, so a conversation's pieces are streamed through a single task in order.
    """
    return _parse_and_digest(
        pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece"),
        template,
    )


def _parse_and_digest(pieces: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse and hash conversations. Each one's pieces must be contiguous and ordered within one partition."""

    def digest_conversation(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, loss_spans in rows:
            parsed_turns = template.parse(text)
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in loss_spans
            )
            turns_hash.update(
                "".join(
                    f"{turn.role}\n{turn.text}\n" for turn, _, _ in parsed_turns
                ).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(parsed_turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(batches_to_rows(batches), itemgetter(0))
        return rows_to_batches(
            (digest_conversation(conv_id, rows) for conv_id, rows in conversations),
            _CHAT_DIGEST_SCHEMA,
        )

    return pieces.select("conv_id", "text", "loss_spans").mapInArrow(
        digest_partition, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    )
