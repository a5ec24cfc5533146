"""Tokenizer loading for two-step token counting: split a text into pre-tokens, then count the subwords in each."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from tunelake.llm.arrays import TokenBatch
from tunelake.llm.byte_bpe import read_vocabulary_file
from tunelake.llm.pretokens import PreTokenizer

SplitFunction = Callable[[pa.Array], TokenBatch]

# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"
_SPACED_WORD_PATTERN = re.compile(f"{_SPACE_MARKER}+[^{_SPACE_MARKER}]*")


class SubwordModel(NamedTuple):
    """A pre-tokenizer (``split``) and a subword counter (``count``).

    Subwords never cross pre-token boundaries, so the counts per pre-token sum to the text's token count.
    """

    split: SplitFunction
    count: Callable[[list[str]], list[int]]


def load_subword_model(path: str) -> SubwordModel:
    """Load a SentencePiece ``.model`` or a byte-level BPE JSON file, rejecting unsupported pre-tokenization."""
    return (
        _load_sentencepiece(path) if path.endswith(".model") else _load_byte_level(path)
    )


def _load_byte_level(path: str) -> SubwordModel:
    config_json = read_vocabulary_file(path).decode()
    config = json.loads(config_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_boundary_flags = any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_boundary_flags
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    special = tuple(token["content"] for token in added_tokens)
    count_subwords = partial(
        _count_byte_level, Tokenizer.from_str(config_json), frozenset(special)
    )
    return SubwordModel(PreTokenizer(special=special).split, count_subwords)


def _count_byte_level(
    tokenizer: Tokenizer, special: frozenset[str], pretokens: list[str]
) -> list[int]:
    tokenize = tokenizer.model.tokenize
    to_byte_level = normalizers.ByteLevel().normalize_str
    return [
        1 if pretoken in special else len(tokenize(to_byte_level(pretoken)))
        for pretoken in pretokens
    ]


def _load_sentencepiece(path: str) -> SubwordModel:
    """Load a SentencePiece model. A pre-token is a word with its leading spaces, the first of which the model adds."""
    model = SentencePieceProcessor(model_proto=read_vocabulary_file(path))
    has_multiword_piece = any(
        _SPACE_MARKER in model.id_to_piece(piece_id).lstrip(_SPACE_MARKER)
        for piece_id in range(model.get_piece_size())
    )
    if has_multiword_piece or not model.normalize("a").startswith(_SPACE_MARKER):
        raise ValueError(
            f"{path} must put a space before each text and have no piece that spans two words"
        )
    return SubwordModel(
        partial(_split_spaced_words, model), partial(_count_spaced_words, model)
    )


def _split_spaced_words(model: SentencePieceProcessor, texts: pa.Array) -> TokenBatch:
    words = pa.array(
        (
            _SPACED_WORD_PATTERN.findall(model.normalize(text))
            for text in texts.to_pylist()
        ),
        pa.list_(pa.string()),
    )
    return TokenBatch.of(
        words.flatten(), words.value_lengths().to_numpy().astype(np.int64)
    )


def _count_spaced_words(model: SentencePieceProcessor, words: list[str]) -> list[int]:
    """Count the subwords in each word. The model adds no prefix space to empty text, so count a lone space as 1."""
    return [len(model.encode(word[1:])) or 1 for word in words]
