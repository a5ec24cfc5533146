"""An exact edit-distance join that compares only texts with a signature in common."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.execution import materialize


def fuzzy_join(
    probes: DataFrame, entries: DataFrame, blocking_key: Sequence[str], max_edits: int
) -> DataFrame:
    """Join probes to entries with the same blocking key where ``text`` is within ``max_edits`` of ``entry_text``.

    The result has the columns of both sides plus ``distance``, and may contain duplicate pairs.
    """
    probe_signatures, entry_signatures = with_signatures(
        probes, entries, blocking_key, max_edits
    )
    candidates = probe_signatures.join(entry_signatures, ["signature", *blocking_key])
    with_distance = candidates.withColumn(
        "distance", F.levenshtein("text", "entry_text", max_edits)
    )
    return with_distance.filter("distance >= 0").drop("signature")


def with_signatures(
    probes: DataFrame, entries: DataFrame, blocking_key: Sequence[str], max_edits: int
) -> tuple[DataFrame, DataFrame]:
    """Explode both sides to one row per ``signature``.

    Texts within ``max_edits`` share a signature, and the number of signatures doesn't grow with text length.
    If an entry is split into ``max_edits`` + 2 disjoint segments, a matching text contains two of them
    unchanged and near their original offsets (based on Li et al., "Pass-Join"). Segments come from the
    region where a block's entries of that length differ, so a common prefix or suffix, as in numbered
    titles, doesn't make every pair a candidate.
    """
    num_segments = max_edits + 2
    with_size = entries.withColumn("size", F.length("entry_text"))
    regions = materialize(_find_varying_regions(with_size, blocking_key))

    def add_signatures(df: DataFrame, text_col: str, edits: int) -> DataFrame:
        def extract_segment(index_col: str, shift_col: str) -> Column:
            start = f"({index_col} * width div {num_segments})"
            end = f"(({index_col} + 1) * width div {num_segments})"
            return F.expr(
                f"substr({text_col}, skipped + {start} + {shift_col} + 1, {end} - {start})"
            )

        shifts = range(-edits, edits + 1)
        alignments = [
            f"struct({first} AS first, {second} AS second, {first_shift} AS early, {second_shift} AS late)"
            for (first, second), first_shift, second_shift in product(
                combinations(range(num_segments), 2), shifts, shifts
            )
            if abs(first_shift) + abs(second_shift - first_shift) <= edits
            and (second > first + 1 or second_shift == first_shift)
        ]
        signature = F.xxhash64(
            "size",
            "first",
            "second",
            extract_segment("first", "early"),
            extract_segment("second", "late"),
        )
        return (
            df.withColumn(
                "size",
                F.explode(
                    F.sequence(F.length(text_col) - edits, F.length(text_col) + edits)
                ),
            )
            .join(regions, [*blocking_key, "size"])
            .selectExpr("*", f"inline(array({', '.join(alignments)}))")
            .filter(
                f"abs(early) + abs(late - early) + abs(length({text_col}) - size - late) <= {edits}"
            )
            # A single signature is enough when all entries are identical.
            .filter("width > 0 OR (second = 1 AND early = 0)")
            .select(*df.columns, signature.alias("signature"))
        )

    return add_signatures(probes, "text", max_edits), add_signatures(
        entries, "entry_text", 0
    )


def _find_varying_regions(entries: DataFrame, blocking_key: Sequence[str]) -> DataFrame:
    """Per block and size, return the common prefix length (``skipped``) and the ``width`` up to the common suffix."""

    def common_prefix_length(text: Column) -> Column:
        """Return the length of the group's common prefix, which equals that of its minimum and maximum text."""
        char_matches = F.zip_with(
            F.split(F.min(text), ""),
            F.split(F.max(text), ""),
            lambda left, right: left == right,
        )
        return F.least(
            F.array_position(F.array_append(char_matches, False), False) - 1,
            F.col("size"),
        ).cast("int")

    affix_lengths = entries.groupBy(*blocking_key, "size").agg(
        common_prefix_length(F.col("entry_text")).alias("skipped"),
        common_prefix_length(F.reverse("entry_text")).alias("trailing"),
    )
    return affix_lengths.selectExpr(
        *blocking_key,
        "size",
        "skipped",
        "greatest(size - skipped - trailing, 0) AS width",
    )
