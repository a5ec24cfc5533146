"""Tests for pipeline stages and behaviour common to all corpus queries. All texts and addresses are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    generate_text,
)
from tunelake.llm import queries
from tunelake.llm.byte_bpe import read_ranks
from tunelake.llm.chat_format import format_conversations
from tunelake.llm.corpus import (
    TABLE_SCHEMAS,
    read_corpus,
    store,
    resolve_tokenizer_path,
)
from tunelake.llm.fingerprints import fingerprint_documents

STAGES = dict(corpus_pipeline.STAGES)

QUERIES = {
    "classes": queries.near_duplicate_classes,
    "chat": lambda spark, data_dir: format_conversations(
        read_corpus(spark, data_dir, "conversations")
    ),
    "mix": queries.source_mix,
    "scores": queries.target_likeness_scores,
    "personal_data": queries.personal_data_spans,
    "substrings": queries.repeated_substrings,
    "quality": queries.repetition_quality,
    "counts": queries.document_token_counts,
    "bpe": queries.bpe_round_trip,
    "fingerprints": lambda spark, data_dir: fingerprint_documents(
        read_corpus(spark, data_dir)
    ),
    "pipeline": corpus_pipeline.run,
}


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, no_rows, name):
    assert QUERIES[name](spark, no_rows).collect() == []


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(60, doc_id), "small" if doc_id % 5 == 0 else "large")
        for doc_id in range(200)
    ]
    pii_row = (200, f"{generate_text(60, 200)} ada@mail.example", "small")
    rejected_texts = [
        None,
        "too short",
        "spam and eggs " * 40,
        clean_rows[5][1],
        replace_random_words(generate_text(900, 1), 2, 1),
    ]
    rows = [
        *clean_rows,
        pii_row,
        (201, generate_text(900, 1), "small"),
        *((300 + i, text, "small") for i, text in enumerate(rejected_texts)),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens_by_id = {
        rank: token
        for token, rank in read_ranks(
            resolve_tokenizer_path(queries.ENCODING_RANKS)
        ).items()
    }
    decoded_texts = {
        row.doc_id: b"".join(map(tokens_by_id.get, row.ids)).decode() for row in encoded
    }
    assert all(row.lossless for row in encoded) and max(decoded_texts) == 201
    assert decoded_texts.pop(200) == f"{generate_text(60, 200)} [EMAIL]"
    assert all(text == rows[doc_id][1] for doc_id, text in decoded_texts.items())
    sources = [row.source for row in encoded]
    # The large source's quota is 0.583 of 13,163 tokens, enough for 125 of its 160 documents (61 tokens each).
    assert sources.count("small") > 42 and sources.count("large") == 125


@pytest.mark.parametrize(
    "name, rows",
    {
        "quality_rules": [6],
        "near_duplicates": [9],
        "personal_data": [len(EDGE_CASE_DOCUMENTS)],
        "source_mixing": [len(EDGE_CASE_DOCUMENTS)],
        "bpe_encoding": [len(EDGE_CASE_DOCUMENTS)],
    }.items(),
)
def test_each_stage_handles_edge_cases_in_isolation(spark, name, rows):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    result_df = store(STAGES[name](spark, docs, ""))
    assert result_df.count() in rows
    assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes


@pytest.mark.parametrize("name", ["personal_data", "source_mixing"])
def test_sanitising_and_mixing_avoid_python_udfs_and_cross_joins(
    spark, small_dir, monkeypatch, name
):
    def capture_plan_and_write(writer, path, write=DataFrameWriter.parquet):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, path)

    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    store(STAGES[name](spark, read_corpus(spark, small_dir), small_dir))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
