"""Render conversations as training text that is verified to parse back into the original turns.

The template is a small grammar::

    conversation = { opening role separator text closing }

in which the escape character makes the next character literal. Turns are first rendered without
escaping. The result is then parsed, and turns that fail the round trip are rendered again at
increasing escaping levels until the parsed turns are identical to the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tunelake.llm.arrays import rows_to_batches, batches_to_rows
from tunelake.llm.corpus import valid_utf8_text

TURNS_PER_PART = 1024
CHUNK_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "piece": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_turns": pa.int64(),
        "n_escaped": pa.int64(),
    }
)


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the code point offsets of its text in the rendered string."""

    turn: Turn
    start: int
    end: int


class Escaping(IntEnum):
    NONE = 0
    CONTROL_STRINGS = 1
    CONTROL_CHARACTERS = 2


class GrammarError(ValueError):
    """Raised when text doesn't match the template grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the roles whose text is included in the loss."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        delimiters = (self.opening, self.separator, self.closing)
        if (
            len(self.escape) != 1
            or not all(delimiters)
            or self.escape in "".join(delimiters)
        ):
            raise ValueError(
                "marks must not be empty, and the escape must be one character that none of them holds"
            )

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
        """Render ``turns`` losslessly and return the text, the parsed turns and the number of escaped turns."""
        levels = [Escaping.NONE] * len(turns)
        while True:
            rendered = list(map(self._render_turn, turns, levels))
            text = "".join(rendered)
            if (parsed := self._recover(text, turns)) is not None:
                return text, parsed, sum(level > Escaping.NONE for level in levels)
            failed_indices = [
                i
                for i, turn in enumerate(turns)
                if self._recover(rendered[i], [turn]) is None
            ]
            if not failed_indices:
                raise GrammarError("the template's marks run into each other")
            for i in failed_indices:
                levels[i] = Escaping(levels[i] + 1)

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse turns left to right without backtracking. Raises :class:`GrammarError` on an unexpected delimiter."""
        turns, pos = [], 0
        while pos < len(text):
            role_start = self._expect(text, pos, self.opening)
            role_end = self._role.match(text, role_start).end()
            start = self._expect(text, role_end, self.separator)
            end = self._text.match(text, start).end()
            pos = self._expect(text, end, self.closing)
            turn = Turn(
                self.unescape(text[role_start:role_end]), self.unescape(text[start:end])
            )
            turns.append(ParsedTurn(turn, start, end))
        return turns

    def unescape(self, content: str) -> str:
        if self.escape not in content:
            return content
        return re.sub(f"{re.escape(self.escape)}(.)", r"\1", content, flags=re.DOTALL)

    @cached_property
    def _text_controls(self) -> tuple[str, ...]:
        """Control strings that must be escaped in turn text. Delimiters match even without their trailing whitespace."""
        return self.escape, *(
            delimiter.rstrip() or delimiter
            for delimiter in (self.opening, self.closing)
        )

    @cached_property
    def _role_controls(self) -> tuple[str, ...]:
        return *self._text_controls, self.separator

    @cached_property
    def _text(self) -> re.Pattern:
        return self._content_before(self._text_controls)

    @cached_property
    def _role(self) -> re.Pattern:
        return self._content_before(self._role_controls)

    def _content_before(self, controls: Sequence[str]) -> re.Pattern:
        plain_text_pattern = (
            f"[^{re.escape(''.join(control[0] for control in controls))}]++"
        )
        return re.compile(
            f"(?:{plain_text_pattern}|{re.escape(self.escape)}.|(?!{_build_alternation_pattern(controls)}).)*+",
            re.DOTALL,
        )

    def _render_turn(self, turn: Turn, level: Escaping) -> str:
        role = self._escaped(turn.role, self._role_controls, level)
        text = self._escaped(turn.text, self._text_controls, level)
        return f"{self.opening}{role}{self.separator}{text}{self.closing}"

    def _escaped(self, content: str, controls: Sequence[str], level: Escaping) -> str:
        """Escape ``content``. The highest level also covers control strings that span it and the next delimiter."""
        if level is Escaping.NONE:
            return content
        conflicts = (
            controls
            if level is Escaping.CONTROL_STRINGS
            else [control[0] for control in controls]
        )
        return re.sub(
            f"(?={_build_alternation_pattern(conflicts)})",
            lambda _: self.escape,
            content,
        )

    def _recover(self, text: str, turns: Sequence[Turn]) -> list[ParsedTurn] | None:
        try:
            parsed = self.parse(text)
        except GrammarError:
            return None
        return (
            parsed
            if [parsed_turn.turn for parsed_turn in parsed] == list(turns)
            else None
        )

    @staticmethod
    def _expect(text: str, pos: int, delimiter: str) -> int:
        if not text.startswith(delimiter, pos):
            raise GrammarError(f"expected {delimiter!r} at {pos}")
        return pos + len(delimiter)


def _build_alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def part_number(part_turns: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part that contains each row's ``turn``."""
    return F.expr(f"coalesce(turn DIV {part_turns}, {2**63 - 1})")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
    piece_chars: int = 2**20,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as ``text``, with ``loss_spans`` as code point offsets into it.

    Most conversations produce one row. Long ones are partitioned into parts of ``part_turns`` turn
    numbers, and each part is split at turn boundaries into chunks of about ``piece_chars`` characters.
    Each chunk parses independently, and ordering by ``part`` and ``piece`` reconstructs the conversation.

    Null roles and texts are treated as empty strings, and null turn numbers sort last. Rows that share a
    turn number, including duplicates, are all kept and ordered by role and text. Rows with a null id form
    a single conversation. Other columns are ignored, and empty input yields empty output.
    """
    normalized_df = turns.select(
        F.col("conv_id").cast("bigint"),
        part_number(part_turns).alias("part"),
        "turn",
        *(valid_utf8_text(name).alias(name) for name in ("role", "text")),
    )
    sort_keys = ("conv_id", "part", F.asc_nulls_last("turn"), "role", "text")
    sorted_df = (
        normalized_df.repartition("conv_id", "part")
        .sortWithinPartitions(*sort_keys)
        .drop("turn")
    )
    return sorted_df.mapInArrow(
        partial(_format_batches, template=template, piece_chars=piece_chars),
        from_arrow_schema(CHUNK_SCHEMA),
    )


def _format_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, piece_chars: int
) -> Iterator[pa.RecordBatch]:
    def iter_chunk_rows() -> Iterator[tuple]:
        for (conv_id, part), rows in groupby(
            batches_to_rows(batches), itemgetter(0, 1)
        ):
            for chunk_index, turns in enumerate(
                _chunk_turns((Turn(*row[2:]) for row in rows), piece_chars)
            ):
                text, parsed, n_escaped = template.render(turns)
                loss_spans = [
                    (start, end)
                    for turn, start, end in parsed
                    if turn.role in template.loss_roles
                ]
                yield conv_id, part, chunk_index, text, loss_spans, len(
                    turns
                ), n_escaped

    return rows_to_batches(iter_chunk_rows(), CHUNK_SCHEMA)


def _chunk_turns(turns: Iterable[Turn], piece_chars: int) -> Iterator[list[Turn]]:
    chunk, size = [], 0
    for turn in turns:
        if size >= piece_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(turn)
        size += len(turn.role) + len(turn.text) + 1
    yield chunk
