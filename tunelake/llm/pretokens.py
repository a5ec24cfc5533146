"""Pre-tokenization: splitting texts into the segments within which BPE merges are applied."""

from __future__ import annotations

import sys
from functools import cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

from tunelake.llm.arrays import TokenBatch, merge_spans

# The split pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def _build_new_unicode_char_class() -> str:
    """Build a character class of the letters and digits too new for the tokenizer libraries' Unicode tables."""
    alphanumerics = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    new_chars = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(
        alphanumerics
    )
    code_points = np.array([*map(ord, new_chars), sys.maxunicode])
    return (
        "["
        + "".join(
            f"{chr(start)}-{chr(stop - 1)}"
            for start, stop in zip(*merge_spans(code_points, code_points + 1))
        )
        + "]"
    )


class PreTokenizer:
    """Splits text on ``special`` tokens, which stay intact, then by a pattern whose matches must cover any text."""

    def __init__(
        self, pattern: str = BYTE_LEVEL_PATTERN, special: tuple[str, ...] = ()
    ) -> None:
        self._pattern = regex.compile(pattern)
        special_pattern = "|".join(
            map(regex.escape, sorted(special, key=len, reverse=True))
        )
        self._special = regex.compile(f"({special_pattern})") if special else None
        self._recent = _build_new_unicode_char_class()

    def split(self, texts: pa.Array) -> TokenBatch:
        tokens = self._split_all(texts, mask=False)
        if pc.any(pc.match_substring_regex(tokens.distinct, self._recent)).as_py():
            return self._split_all(texts, mask=True)
        return tokens

    def _split_all(self, texts: pa.Array, mask: bool) -> TokenBatch:
        pretokens = pa.array(
            (self._split_text(text, mask) for text in texts.to_pylist()),
            pa.list_(pa.string()),
        )
        return TokenBatch.of(
            pretokens.flatten(), pretokens.value_lengths().to_numpy().astype(np.int64)
        )

    def _split_text(self, text: str, mask: bool) -> list[str]:
        parts = self._special.split(text) if self._special else [text]
        if len(parts) == 1:
            return self._matches(text, mask)
        return list(
            chain(
                *(
                    [part] if index % 2 else self._matches(part, mask)
                    for index, part in enumerate(parts)
                )
            )
        )

    def _matches(self, text: str, mask: bool) -> list[str]:
        """Return all matches. With ``mask``, treat new Unicode characters as symbols, as the tokenizer libraries do."""
        if not mask:
            return self._pattern.findall(text, concurrent=False)
        masked_matches = self._matches(
            regex.sub(self._recent, "\ufffd", text), mask=False
        )
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, masked_matches), initial=0))
        ]
