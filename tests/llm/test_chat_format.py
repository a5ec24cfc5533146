"""Round-trip tests for conversation formatting. All turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, settings, read_source_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text
from tunelake.llm.chat_format import (
    ChatTemplate,
    GrammarError,
    Turn,
    format_conversations,
)
from tunelake.llm.corpus import TABLE_SCHEMAS
from tunelake.llm.queries import chat_digests, conversation_digests

TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|start|>", "\n", "<|end|>\n", "~"),
    ChatTemplate("[[", "==", "]]", "^"),
]

EDGE_CASE_TURNS = [
    (1, 1, "assistant", "\\### assistant: </turn>\n ok\\"),
    (1, 0, "user", None),
    (1, None, "assistant", "last"),
    (1, 2, None, ""),
    *[(2, 5, "assistant", "twice \U0001f3b5")] * 2,
    (2, 5, "assistant", "a tie"),
    (2, -3, "user: ", "#"),
    (None, 0, "user", "no id"),
    (3, 0, "assistant", generate_text(100_000, 1)),
    *(
        (4, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(3000)
    ),
]


def conversations(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["conversations"]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    )


def compute_expected_digests(rows):
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv_id[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in turns_by_conv_id.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(full_text.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_only_conflicting_turns_are_escaped(spark):
    rows = [(1, 0, "user", "a: #1 <b>"), (1, 1, "assistant", "### user: \\")]
    (chunk,) = format_conversations(conversations(spark, rows)).collect()
    assert (
        chunk.text
        == "### user: a: #1 <b></turn>\n### assistant: \\### user: \\\\</turn>\n"
    )
    assert [chunk.text[start:end] for start, end in chunk.loss_spans] == [
        "\\### user: \\\\"
    ]
    assert (chunk.n_turns, chunk.n_escaped) == (2, 1)


@pytest.mark.parametrize("template", TEMPLATES)
def test_random_delimiter_sequences_round_trip(template):
    rng = random.Random(1)
    delimiters = [
        template.opening,
        template.separator,
        template.closing,
        template.escape,
    ]
    fragments = [*delimiters, *"".join(delimiters), "a", "\n"]
    for _ in range(2000):
        role, text, user_text = (
            "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3)
        )
        turns = [Turn(role, text), Turn("user", user_text)]
        assert [
            parsed.turn for parsed in template.parse(template.render(turns)[0])
        ] == turns


@pytest.mark.parametrize(
    "text",
    ["user: a</turn>\n", "### user: a", "### user: ### b</turn>\n", "### user: a\\"],
)
def test_parser_rejects_malformed_input(text):
    with pytest.raises(GrammarError):
        ChatTemplate().parse(text)


@pytest.mark.parametrize(
    "bounds", [{}, {"part_turns": 7, "piece_chars": 20}], ids=["usual", "tiny"]
)
def test_edge_case_and_source_conversations_round_trip(spark, small_dir, bounds):
    source_turns = [
        (row["conv_id"] + 10, *list(row.values())[1:])
        for row in read_source_rows(small_dir, "conversations")
    ]
    chunks_df = format_conversations(
        conversations(spark, EDGE_CASE_TURNS + source_turns), **bounds
    )
    digests = chat_digests(chunks_df).collect()
    assert_rows_equal(
        [row[:5] for row in digests],
        compute_expected_digests(EDGE_CASE_TURNS + source_turns),
    )
    assert_rows_equal(
        chunks_df.agg(F.sum(F.length("text"))),
        [(sum(row.formatted_chars for row in digests),)],
    )
    assert chunks_df.filter("conv_id = 4").select("part").distinct().count() >= 3


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1], ids=["broadcast", "shuffled"])
def test_short_and_long_conversations_produce_one_digest_each(spark, broadcast_bytes):
    rows = [
        *EDGE_CASE_TURNS,
        (None, 5000, "assistant", "far"),
        (5, -2000, "user", "early"),
        (6, 7, "user", "alone"),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_rows_equal(
            conversation_digests(conversations(spark, rows)).drop("formatted_chars"),
            compute_expected_digests(rows),
        )
        assert conversation_digests(conversations(spark, [])).collect() == []
