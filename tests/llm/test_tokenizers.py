"""Test BPE encoding and token counts against the reference tokenizer libraries."""

from __future__ import annotations

import random
import struct
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, read_source_documents
from tunelake.llm import queries
from tunelake.llm.byte_bpe import ByteBpe, Vocabulary, encode_documents, read_ranks
from tunelake.llm.corpus import resolve_tokenizer_path
from tunelake.llm.perfect_hash import PerfectHash
from tunelake.llm.pretokens import BYTE_LEVEL_PATTERN
from tunelake.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(queries.ENCODING_RANKS))


@pytest.fixture(scope="module")
def encode(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def rows():
    """Return edge-case documents, random texts that exercise the pre-tokenizer regex, and a broad Unicode sample."""
    rng = random.Random(1)
    fragments = [
        *"  \n\t\r'!a7é月\x1c\x85\xa0",
        "'s",
        "'LL",
        "the",
        "ing",
        "2025",
        "<|endoftext|>",
        "<|endof",
    ]
    characters = [
        chr(code)
        for code in range(0, sys.maxunicode // 4, 23)
        if not 0xD800 <= code < 0xE000
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    return [*enumerate([*texts, "'s".join(characters)]), *EDGE_CASE_DOCUMENTS]


def test_hash_is_minimal_and_perfect(ranks):
    keys = pa.array(ranks.keys(), pa.binary())
    hash_table = PerfectHash(keys)
    assert (
        sorted(hash_table.slots(keys))
        == hash_table.find(keys).tolist()
        == list(range(len(keys)))
    )
    assert set(
        hash_table.find(pa.array([b"", *(b"\xff\x00" + key for key in ranks)]))
    ) == {-1}


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, encode, rows):
    codec = ByteBpe(spark, ranks)
    actual_df = encode_documents(documents(spark, rows), codec).select(
        "doc_id", "ids", codec.decode("ids"), "key"
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, encode(text), (text or "").encode(), "clash")
            for doc_id, text in rows
        ],
    )


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"xyz": 300, b"aa": 301}
    )
    assert vocabulary.encode(pa.array(["xyz", "xyzaaa"])).to_pylist() == [
        [300],
        [*b"xyz", 301, ord("a")],
    ]
    assert vocabulary.decode(pa.array([[300, 200], None])).to_pylist() == [
        b"xyz\xc8",
        b"",
    ]
    for unknown_id in (299, 302, -1):
        with pytest.raises(IndexError):
            vocabulary.decode(pa.array([[unknown_id]]))


@pytest.mark.parametrize("frequent", [0, 40, 500_000])
def test_token_counts_match_reference_for_any_broadcast_size(
    spark, count, rows, frequent
):
    actual_df = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER),
        frequent,
    )
    assert_rows_equal(
        actual_df,
        [(doc_id, len((text or "").encode()), count(text)) for doc_id, text in rows],
    )


def test_token_counts_match_sentencepiece(spark, rows):
    model = SentencePieceProcessor(
        model_file=(path := resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    input_rows = [
        *rows,
        *enumerate(
            [
                " ",
                "a ",
                " a",
                "a" + " " * 40 + "b  ",
                "\u2581 a\u2581b",
                "<s>a</s> <unk>",
            ]
        ),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(model.encode(text or "")))
        for doc_id, text in input_rows
    ]
    assert_rows_equal(
        count_tokens(documents(spark, input_rows), path, frequent=40), expected
    )


def test_rejects_unsupported_pre_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))


def test_round_trip_and_token_count_queries_match_reference(
    spark, small_dir, encode, count
):
    def compute_count_and_digests(text):
        ids = encode(text)
        return len(ids), *(
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )

    source_rows = read_source_documents(small_dir)
    assert_rows_equal(
        queries.bpe_round_trip(spark, small_dir),
        [(doc_id, *compute_count_and_digests(text)) for doc_id, text in source_rows],
    )
    expected_counts = [
        (doc_id, len(text.encode()), count(text), count(text) > 1024)
        for doc_id, text in source_rows
    ]
    assert_rows_equal(queries.document_token_counts(spark, small_dir), expected_counts)
