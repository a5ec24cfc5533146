"""Patterns of personal data, and their positions in texts, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Of 14 to 19 digits that pass the Luhn check, in which every second digit from the right is doubled."""

    def weighted(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (1 + place % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    from_right = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(from_right, weighted), F.lit(0), lambda total, term: total + term
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


class PiiDetector(NamedTuple):
    """A kind of personal data: a ``cue`` that any text with it matches, its ``pattern``, and a test of a match."""

    name: str
    cue: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive repeats and look-behinds keep the matching linear and off the stack on long runs of digits or letters.
PII_DETECTORS = (
    PiiDetector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    PiiDetector(
        "ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    PiiDetector("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiDetector(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)


def contains_pii(text: Column) -> Column:
    """Whether any kind has a valid match."""
    found = F.lit(False)
    for kind in PII_DETECTORS:
        matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
        found = found | F.when(
            text.rlike(kind.cue), F.exists(matches, kind.is_valid)
        ).otherwise(False)
    return F.when(text.rlike("[0-9@]"), found).otherwise(False)


def find_pattern_spans(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """The leftmost non-overlapping matches of each pattern in ``texts`` (key, text), whose keys are distinct.

    The result has key, ``kind`` (the pattern's name), ``value``, and ``start`` and ``end`` in code points.
    No function reports all positions, so they are summed up from the matches and the gaps before them.
    """

    def matches(kind: str, pattern: str) -> Column:
        values = F.regexp_extract_all("text", F.lit(pattern), 0)
        gaps = F.split("text", pattern)
        pairs = F.arrays_zip(
            values.alias("value"), F.transform(gaps, F.length).alias("gap")
        )
        return F.struct(F.lit(kind).alias("kind"), pairs.alias("pairs"))

    per_kind = texts.select(
        "key",
        F.inline(
            F.array(*(matches(kind, pattern) for kind, pattern in patterns.items()))
        ),
    )
    numbered = per_kind.select(
        "key", "kind", F.posexplode("pairs").alias("number", "pair")
    )
    found = numbered.filter("pair.value IS NOT NULL")
    so_far = (
        Window.partitionBy("key", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ended = found.withColumn(
        "end", F.sum(F.col("pair.gap") + F.length("pair.value")).over(so_far)
    )
    return ended.selectExpr(
        "key", "kind", "pair.value", "end - length(pair.value) AS start", "end"
    )


def find_pii_spans(texts: DataFrame) -> DataFrame:
    """:func:`locate` for all kinds. A match that fails its test is dropped, and nothing inside it is tried."""
    valid = F.coalesce(
        *(
            F.when(F.col("kind") == kind.name, kind.is_valid(F.col("value")))
            for kind in PII_DETECTORS
        )
    )
    return find_pattern_spans(
        texts, {kind.name: kind.pattern for kind in PII_DETECTORS}
    ).filter(valid)
