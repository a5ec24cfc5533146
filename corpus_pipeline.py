"""From raw documents to token ids: filter, deduplicate, sanitise, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input schema. The first stage drops null and empty texts and the second drops
duplicates; see the underlying operators for how each stage handles such rows when run in isolation.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.execution import release_materialized
from tunelake.llm.byte_bpe import ByteBpe, encode_documents, read_ranks
from tunelake.llm.corpus import (
    configure_for_text,
    read_corpus,
    store,
    resolve_tokenizer_path,
    valid_utf8_text,
)
from tunelake.llm.jaccard_join import drop_near_duplicates
from tunelake.llm.mixing import mix_documents
from tunelake.llm.queries import ENCODING_RANKS
from tunelake.llm.repetition import drop_repetitive
from tunelake.llm.sanitise import sanitise_documents
from tunelake.session import start_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including those with null or empty text."""
    configure_for_text(spark)
    return drop_repetitive(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates."""
    configure_for_text(spark)
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, then recompute ``n_chars``. No rows are dropped."""
    configure_for_text(spark)
    return sanitise_documents(docs).withColumn(
        "n_chars", F.length(valid_utf8_text()).cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice appears twice."""
    configure_for_text(spark)
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ``ids``; ``lossless`` flags whether they decode to the text."""
    codec = ByteBpe(
        configure_for_text(spark), read_ranks(resolve_tokenizer_path(ENCODING_RANKS))
    )
    lossless = (codec.decode("ids") == valid_utf8_text().cast("binary")).alias(
        "lossless"
    )
    return encode_documents(docs, codec).select(
        "doc_id", "lang", "source", "n_tokens", "ids", lossless
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.tables).write.parquet(args.output)
