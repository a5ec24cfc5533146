"""Redaction of PII and of terms that disclose it, using only DataFrame operations.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization". The
protected *entities* are the addresses and numbers matched by the PII patterns. An entity e has information
content -log p(e), of which a term t reveals their pointwise mutual information log p(e, t) / (p(e) p(t)),
where p is the relative document frequency. The *disclosure* is the fraction revealed, and is 1 for a term
that never appears without the entity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.execution import release_materialized
from tunelake.llm.corpus import wrap_rows_with_key, store, valid_utf8_text
from tunelake.llm.personal_data import (
    PII_DETECTORS,
    contains_pii,
    find_pattern_spans,
    find_pii_spans,
)
from tunelake.operators.combine import join_aggregate, union_by_name

TERM_KIND = "term"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SPAN_KINDS = (*(detector.name for detector in PII_DETECTORS), TERM_KIND)
REDACTION_PLACEHOLDER = "[REDACTED]"

_PAGE_SIZE = 256
_BITMAP_FILTER_SIZE = 2**20


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for redacting risky terms, which disclose more than ``max_disclosure`` of an entity.

    Any rare word appears to disclose whatever it co-occurs with, so a term-entity pair needs a support of
    at least ``min_support``. Each distinct text containing both adds one, or two if the term occurs
    within ``reach`` words of the entity. A risky term is generalised to its first ``stem``
    characters if that prefix is safe, and fully redacted otherwise.
    """

    max_disclosure: float = 0.95
    min_support: int = 2
    stem: int = 3
    reach: int = 5


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the redacted ``text`` for each input row.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points of the input, and a
    ``replacement``. Spans are sorted by start, then in ``SPAN_KINDS`` order; overlapping spans share the
    first one's replacement. Terms are runs of letters and digits, compared in lower case.
    They are counted over all documents, and a risky term is replaced wherever it occurs, since it also
    discloses its entity in texts that don't mention the entity explicitly.

    Null and empty texts have no spans and are unchanged. Duplicate rows and texts count as separate
    documents, but only once towards the support. An entity present in every document carries no
    information and has no risky terms. Ids may be null or duplicated, other columns are ignored, and
    empty input produces empty output.
    """
    return _with_spans(docs, policy).select(
        "row.doc_id", "spans", _apply_edits().alias("text")
    )


def sanitise_documents(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact ``text`` as in :func:`sanitise`, preserving all input rows and columns."""
    return (
        _with_spans(docs, policy)
        .select(F.col("row").withField("text", _apply_edits()).alias("row"))
        .select("row.*")
    )


def _text_key() -> Column:
    return F.unhex(F.sha2(valid_utf8_text(), 256))


def _with_spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    texts = docs.select(valid_utf8_text().alias("text"))
    pii_candidates = texts.filter(contains_pii(F.col("text")))
    pii_texts = store(
        pii_candidates.groupBy("text")
        .agg(F.count("*").alias("copies"))
        .withColumn("key", _text_key())
    )
    pii_spans = store(find_pii_spans(pii_texts))
    term_doc_counts = store(
        docs.select(_explode_distinct_terms())
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    risky_terms = store(
        _find_risky_terms(pii_texts, pii_spans, term_doc_counts, docs.count(), policy)
    )

    keyed_texts = texts.withColumn("key", _text_key())
    affected_keys = store(
        _filter_to_risky_terms(
            keyed_texts.select("key", _explode_distinct_terms()), risky_terms
        )
        .select("key")
        .distinct()
    )
    term_spans = _filter_to_risky_terms(
        _find_term_spans(
            keyed_texts.join(affected_keys, "key", "left_semi").distinct()
        ),
        risky_terms,
    )
    pii_replacements = pii_spans.withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )
    spans = store(
        _collect_spans_and_edits(pii_replacements.unionByName(term_spans.drop("term")))
    )
    release_materialized(
        pii_texts, pii_spans, term_doc_counts, risky_terms, affected_keys
    )
    joined = wrap_rows_with_key(docs, _text_key()).join(spans, "key", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _explode_distinct_terms() -> Column:
    """Explode a text into one row per distinct term."""
    terms = F.regexp_extract_all(F.lower(valid_utf8_text()), F.lit(TERM_PATTERN), 0)
    return F.explode(F.array_distinct(terms)).alias("term")


def _find_term_spans(texts: DataFrame) -> DataFrame:
    """Return the span of every ``term`` occurrence."""
    return find_pattern_spans(texts, {TERM_KIND: TERM_PATTERN}).withColumn(
        "term", F.lower("value")
    )


def _filter_to_risky_terms(occurrences: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Keep the rows whose ``term`` is risky and add its ``replacement``.

    A size-bounded bitmap filter with no false negatives drops most other terms before the join's shuffle.
    """
    bucket = F.pmod(F.xxhash64("term"), F.lit(_BITMAP_FILTER_SIZE))
    bit_mask = F.expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(term), 58)))")
    bitmap = risky_terms.groupBy(bucket.alias("cell")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    candidates = (
        occurrences.withColumn("cell", bucket)
        .join(F.broadcast(bitmap), "cell")
        .filter(bit_mask.bitwiseAND(F.col("bits")) != 0)
    )
    return candidates.drop("cell", "bits").join(risky_terms, "term")


def _find_risky_terms(
    pii_texts: DataFrame,
    pii_spans: DataFrame,
    term_doc_counts: DataFrame,
    n_docs: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return each ``term`` that discloses an entity, with its ``replacement``."""

    def exceeds_max_disclosure(joint_count_col: str, term_count_col: str) -> Column:
        information_content = F.log(n_docs / F.col("with_entity"))
        pmi = (
            F.log(F.col(joint_count_col) / F.col(term_count_col)) + information_content
        )
        return pmi > policy.max_disclosure * information_content

    mentions = store(_find_entity_mentions(pii_texts, pii_spans))
    text_entities = mentions.select("key", "entity", "with_entity").distinct()
    text_terms = pii_texts.select("key", "copies", _explode_distinct_terms()).join(
        term_doc_counts, "term"
    )
    # Prune early: most terms are too common to be risky even if they co-occur with every mention of an entity.
    cooccurrences = text_terms.join(text_entities, "key").filter(
        exceeds_max_disclosure("with_entity", "with_term")
    )
    context_terms = _find_context_terms(
        _find_term_spans(pii_texts), mentions, policy.reach
    ).withColumn("is_near", F.lit(True))
    pair_stats = (
        cooccurrences.join(context_terms, ["key", "entity", "term"], "left")
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(
            F.sum("copies").alias("together"),
            (F.count("*") + F.count("is_near")).alias("support"),
        )
    )
    risky_pairs = store(
        pair_stats.filter(
            (F.col("support") >= policy.min_support)
            & exceeds_max_disclosure("together", "with_term")
        )
    )
    release_materialized(mentions)

    # A stem occurs in at least as many documents as its most frequent term, and at worst in all that contain the entity.
    stem = F.substring("term", 1, policy.stem)
    stem_doc_counts = term_doc_counts.groupBy(stem.alias("stem")).agg(
        F.max("with_term").alias("with_stem")
    )
    stem_safety = join_aggregate(
        risky_pairs.withColumn("stem", stem), stem_doc_counts, ["stem"]
    ).select(
        "entity",
        "term",
        (
            (F.length("term") > policy.stem)
            & ~exceeds_max_disclosure("with_entity", "with_stem")
        ).alias("safe"),
    )
    replacement = F.when(F.every("safe"), F.concat(stem, F.lit("…"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    return stem_safety.groupBy("term").agg(replacement.alias("replacement"))


def _find_entity_mentions(pii_texts: DataFrame, pii_spans: DataFrame) -> DataFrame:
    """Return the span of every ``entity`` mention, with the entity's document frequency.

    Entities that occur in exactly the same texts have the same statistics and are merged. This avoids a
    join explosion between the addresses and words of a directory that lists thousands of addresses.
    """
    normalised_spans = pii_spans.withColumn("value", F.lower("value"))
    text_entities = (
        normalised_spans.select("key", "kind", "value")
        .distinct()
        .join(pii_texts.select("key", "copies"), "key")
    )
    entity_stats = text_entities.groupBy("kind", "value").agg(
        F.bit_xor(F.xxhash64("key")).alias("entity"),
        F.sum("copies").alias("with_entity"),
    )
    return join_aggregate(normalised_spans, entity_stats, ["kind", "value"]).select(
        "key", "start", "end", "entity", "with_entity"
    )


def _find_context_terms(
    term_spans: DataFrame, mentions: DataFrame, reach: int
) -> DataFrame:
    """Return each ``term`` within ``reach`` words of either end of a mention, per text ``key`` and ``entity``."""
    boundaries = mentions.select(
        "key", "entity", F.explode(F.array("start", "end")).alias("start")
    )
    running_window = Window.partitionBy("key").orderBy(
        "start", F.col("term").isNotNull()
    )
    indexed = union_by_name(
        [term_spans.select("key", "start", "term"), boundaries]
    ).withColumn("place", F.count("term").over(running_window))
    offset = F.explode(
        F.lit(list(range(1 - reach, reach + 1))).cast("array<int>")
    ).alias("offset")
    boundary_offsets = indexed.filter("term IS NULL").select(
        "key", "entity", "place", offset
    )
    context_positions = boundary_offsets.withColumn(
        "place", F.col("place") + F.col("offset")
    )
    context_terms = context_positions.join(
        indexed.filter("term IS NOT NULL").drop("entity"), ["key", "place"]
    )
    return context_terms.select("key", "entity", "term").distinct()


def _collect_spans_and_edits(spans: DataFrame) -> DataFrame:
    """Collect each text's sorted ``spans`` and the ``edits`` that locate the unchanged text between them."""
    kind_priority = F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", kind_priority)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev_end = spans.withColumn(
        "resume", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    # Drop term spans that are already covered by a PII span, such as a word inside an address.
    filtered_spans = with_prev_end.filter(
        (F.col("kind") != TERM_KIND) | (F.col("end") > F.col("resume"))
    )
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct("start", kind_priority, "kind", "end", "replacement", "resume")
        )
    )
    return (
        filtered_spans.groupBy("key")
        .agg(sorted_spans.alias("ordered"), F.max("end").alias("last_end"))
        .selectExpr(
            "key",
            "transform(ordered, s -> struct(s.kind, s.start, s.end, s.replacement)) AS spans",
            "filter(ordered, s -> s.start >= s.resume) AS edits",
            "last_end",
        )
    )


def _apply_edits() -> Column:
    """Apply the edits to the text, first splitting it into short pages because offset lookup is a linear scan."""

    def substring_sql(start: str, end: str) -> str:
        page_range_sql = f"transform(sequence({start} DIV {_PAGE_SIZE}, {end} DIV {_PAGE_SIZE}), page -> get(pages, int(page)))"
        return f"substring(array_join({page_range_sql}, ''), {start} % {_PAGE_SIZE} + 1, {end} - {start})"

    edits_sql = f"array_join(transform(edits, e -> {substring_sql('e.resume', 'e.start')} || e.replacement), '')"
    pages_sql = (
        f"regexp_extract_all(make_valid_utf8(row.text), '(?s).{{1,{_PAGE_SIZE}}}', 0)"
    )
    redacted_sql = f"transform(array({pages_sql}), pages -> {edits_sql} || {substring_sql('last_end', f'(size(pages) * {_PAGE_SIZE})')})[0]"
    return F.expr(f"if(edits IS NULL, row.text, {redacted_sql})")
