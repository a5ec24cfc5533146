"""Shared input and checkpointing helpers for the corpus operators.

Documents are rows with a ``doc_id`` and a ``text``. All operators follow the same rules: null text is
treated as an empty string, ids may be null or duplicated, extra columns never cause name collisions,
and empty input yields empty output.
"""

from __future__ import annotations

import os
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.execution import materialize, materialize_with_metrics
from tunelake.session import configure

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Spark's default Arrow batch size assumes short rows. Applied only if the session doesn't set its own value.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, plus those that limit Python worker memory on long texts."""
    for key, value in TEXT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return (
        configure_for_text(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def valid_utf8_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def document_key() -> Column:
    """Build a join key that matches results to input rows even when ids are null or shared by different texts."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(valid_utf8_text()).alias("text_hash"),
    )


def wrap_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid collisions with operator columns."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def checkpoint_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` to the shared scratch directory, compute ``metrics`` and clean up upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return (
            materialize_with_metrics(df, **metrics)
            if metrics
            else (materialize(df), {})
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def store(df: DataFrame) -> DataFrame:
    return checkpoint_with_metrics(df)[0]
