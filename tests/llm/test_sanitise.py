"""Tests for masking PII and terms that could disclose it. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_source_documents,
    generate_text,
)
from tunelake.llm import queries
from tunelake.llm.sanitise import DisclosurePolicy, sanitise, sanitise_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return (
            14 <= len(digits) <= 19
            and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10
            == 0
        )
    return kind == "email" or 10 <= len(digits) <= 15


def find_expected_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])],
        key=lambda s: s[1],
    )


def test_pii_spans_match_reference_regexes_on_random_text(spark):
    fragments = [
        *"@.-+_ ()a7é\U0001f3b5\n",
        "a@b.example",
        "192.0.2.1",
        "256",
        "0000000000255",
        "+1 (555) 555-0100",
    ]
    fragments += ["4111 1111 1111 1111", "4111-1111-1111-1112", "30000000000004"]
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(12)))) for i in range(3000)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS[:-1],
        (1, "a@b.c_d@e.f"),
        (2, "30000000000004@b.example"),
    ]
    actual = sanitise(
        documents(spark, rows), DisclosurePolicy(min_support=10_000)
    ).collect()
    expected = [(doc_id, find_expected_spans(text)) for doc_id, text in rows]
    assert_rows_equal(
        [(row.doc_id, [span[:3] for span in row.spans]) for row in actual], expected
    )
    assert {span[0] for _, spans in expected for span in spans} == set(PATTERNS)


def test_long_repetitive_text_does_not_hang_or_overflow(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "7 " * 200_000,
        "+7" + " " * 300_000,
        "7" * 300_000 + ".7",
    ]
    actual_df = sanitise(
        documents(
            spark,
            enumerate(
                [*(f"{text}; a@b.example" for text in texts), "a@b" + ".c" * 200_000]
            ),
        )
    )
    # These terms only occur with the email address, so all are redacted: 200,000 replacements in one document.
    masked_rows = [
        (re.sub("7+|a+", "[REDACTED]", text) + "; [EMAIL]",) for text in texts
    ]
    assert_rows_equal(actual_df.select("text"), [*masked_rows, ("[EMAIL]",)])


def test_disclosing_terms_are_generalised_or_redacted(spark):
    background_rows = [
        (i, f"{generate_text(20, i)} write to the harbour office") for i in range(200)
    ]
    background_rows += [
        *[(201, "the office is at the harbour")] * 20,
        *EDGE_CASE_DOCUMENTS,
    ]

    def make_corpus(signature, duplicated_text, standalone_term):
        signed_rows = [
            (300 + i, f"{generate_text(3, i, 10**9)} {signature}") for i in range(12)
        ]
        return [
            *background_rows,
            *signed_rows,
            *[(400, duplicated_text)] * 5,
            (200, standalone_term),
        ]

    source = make_corpus(
        "write to Zyxwell, the Harbinger: zyx@mail.example",
        "Quillon is at 192.0.2.1 +30000000000004.",
        "Harbinger",
    )
    expected = make_corpus(
        "write to [REDACTED], the har…: [EMAIL]",
        "[REDACTED] is at [IP] [PHONE].",
        "har…",
    )
    assert_rows_equal(
        sanitise_documents(documents(spark, source).drop("n_chars")),
        documents(spark, expected).drop("n_chars"),
    )


def test_redacts_only_rare_terms_near_a_single_occurrence_address(spark):
    background_rows = [(i, "one two three four") for i in range(50)]
    template = "Aardwolf {} one two three four {} one two three four {} zeugma"
    actual_df = sanitise(
        documents(
            spark,
            [*background_rows, (50, template.format("Quillon", "192.0.2.1", "Vexley"))],
        )
    )
    assert_rows_equal(
        actual_df.select("doc_id", "text"),
        [*background_rows, (50, template.format("[REDACTED]", "[IP]", "[REDACTED]"))],
    )


def test_risky_term_is_redacted_in_documents_without_its_entity(spark):
    def make_corpus(name, address):
        background_rows = [
            (i, f"ask for room {i % 30} at the desk") for i in range(300)
        ]
        signed_rows = [
            (300 + i, f"ask {name} for room {i} at the desk {address}")
            for i in range(30)
        ]
        return [*background_rows, *signed_rows, *[(400, f"ask for {name.upper()}")] * 2]

    actual_df = sanitise(documents(spark, make_corpus("Zyxwell", "zyx@mail.example")))
    assert_rows_equal(
        actual_df.select("doc_id", "text"), make_corpus("[REDACTED]", "[EMAIL]")
    )


def test_entity_in_every_document_has_no_risky_terms(spark):
    actual_df = sanitise(
        documents(spark, [(i, f"note {'x' * i} by a@b.example") for i in range(5)])
    )
    assert_rows_equal(actual_df.select("spans.kind"), [(["email"],)] * 5)


def test_personal_data_spans_query_matches_reference(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, medium_dir).collect()
    }
    for doc_id, text in read_source_documents(medium_dir):
        spans, row = find_expected_spans(text), rows_by_id.pop(doc_id)
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == serialised_spans
        assert spans or not row.spans
    assert not rows_by_id
