"""Temperature-based source mixing, using only DataFrame operations.

A source with share p of the corpus's tokens gets a weight proportional to p ** exponent: 1 keeps
the natural mix and 0 weights all sources equally. Its quota of the token budget is then filled from
successive random permutations of its documents, so no document is sampled twice until every document
in its source has been sampled once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.corpus import (
    document_key,
    wrap_rows_with_key,
    store,
    checkpoint_with_metrics,
)
from tunelake.operators.combine import join_aggregate
from tunelake.operators.ordered import with_preceding_aggregate

# Each job evaluates all midpoints reachable in this many bisection steps.
_HALVINGS_PER_JOB, _BISECTION_JOBS = 7, 3
_ROUNDING_TOLERANCE = 1e-12
_COPIES_PER_CHUNK = 1024


@dataclass(frozen=True)
class Mix:
    """Settings for source mixing.

    The exponent is lowered until the weights' entropy reaches ``target_entropy`` times the maximum,
    or until a source would exceed ``max_epochs`` epochs; a corpus that is already balanced enough
    keeps its proportions. ``budget`` is the size of the mix as a multiple of the corpus's token count.
    """

    target_entropy: float = 0.98
    max_epochs: float = 2.0
    budget: float = 1.0
    block_documents: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.target_entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "the target entropy must be from 0 to 1, and the budget positive and within max_epochs"
            )


def estimate_token_count() -> Column:
    """Estimate a text's token count as its word count plus one end-of-document token."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + 1


def build_mixing_plan(
    docs: DataFrame, settings: Mix = Mix(), tokens: Column | None = None
) -> DataFrame:
    """Return a sampling plan with one row per sample.

    The columns are ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``position``, ``weight`` and ``exponent``.
    ``tokens`` is the document size, :func:`estimate_token_count` by default, clamped to at least 1.
    ``position`` is the fraction of the source's quota filled before the sample, so ordering by it
    interleaves the sources evenly. No source exceeds its quota or falls short by more than one
    document. The plan depends on the rows and the seed, not on row order or partitioning.

    A null source is treated as its own source. Null and empty texts have one token. Rows with the same
    id, text, source and size are sampled as separate documents. Other columns are ignored,
    and empty input produces empty output.
    """
    key_counts = docs.groupBy(_sampling_key(tokens).alias("key")).agg(
        F.count("*").alias("copies")
    )
    columns = (
        "key.doc_id",
        "key.source",
        "key.n_tokens",
        "epoch",
        "position",
        "weight",
        "exponent",
    )
    return _sample_copies(_explode_copies(key_counts, F.lit(0)), settings).select(
        *columns
    )


def mix_documents(
    docs: DataFrame, settings: Mix = Mix(), tokens: Column | None = None
) -> DataFrame:
    """Return each full input row as many times as :func:`build_mixing_plan` samples it."""
    rows = wrap_rows_with_key(docs, _sampling_key(tokens)).withColumn(
        "variant", _row_discriminator()
    )
    join_keys = ["key", "variant"]
    key_counts, metrics = checkpoint_with_metrics(
        rows.groupBy(join_keys).agg(F.count("*").alias("copies")), most=F.max("copies")
    )
    with_offsets = with_preceding_aggregate(
        key_counts, ["key"], ["variant"], F.shiftright("variant", 54), F.sum, "copies"
    )
    samples = store(
        _sample_copies(
            _explode_copies(with_offsets, F.coalesce("preceding", F.lit(0))), settings
        ).select(join_keys)
    )
    if metrics["most"] == 1:
        return samples.join(rows, join_keys).select("row.*")
    # Deduplicate so that each sample matches one row, at the cost of a second shuffle of the texts.
    return join_aggregate(samples, rows.dropDuplicates(join_keys), join_keys).select(
        "row.*"
    )


def _sampling_key(tokens: Column | None) -> Column:
    token_count = F.greatest(
        (estimate_token_count() if tokens is None else tokens).cast("bigint"), F.lit(1)
    )
    return (
        document_key()
        .withField("source", F.col("source"))
        .withField("n_tokens", token_count)
    )


def _row_discriminator() -> Column:
    """Return a hash that distinguishes rows with the same key, regardless of column types.

    The JSON encoding preserves nulls, and the string cast preserves microseconds.
    """
    metadata = F.col("row").withField("text", F.col("row.text").isNull())
    return F.xxhash64("row.text", F.to_json(metadata), metadata.cast("string"))


def _explode_copies(key_counts: DataFrame, offset: Column) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered in the key from ``offset``. Large counts are split across tasks."""
    last_index = F.col("copies") - 1
    chunks = key_counts.withColumn(
        "lot", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK)))
    )
    copy_indices = F.sequence(
        "lot", F.least(last_index, F.col("lot") + _COPIES_PER_CHUNK - 1)
    )
    copies = chunks.repartition(*chunks.columns).withColumn(
        "copy", F.explode(copy_indices)
    )
    return copies.withColumn(
        "key", F.col("key").withField("copy", offset + F.col("copy"))
    ).drop("copies", "lot", "copy")


def _sample_copies(copies: DataFrame, settings: Mix) -> DataFrame:
    """Sample the output of :func:`_explode_copies`, returning one row per sample without the copy index."""
    # Wrap the source in a struct to make the join key null-safe.
    docs = store(
        copies.withColumns(
            {"origin": F.struct("key.source"), "size": F.col("key.n_tokens")}
        )
    )
    source_weights = store(_compute_source_weights(docs, settings))
    block = F.pmod(F.xxhash64("key", F.lit(settings.seed)), F.col("blocks"))
    block_docs = docs.join(source_weights, "origin").withColumn("block", block)

    block_sizes = block_docs.groupBy("origin", "block", "epochs").agg(
        F.sum("size").alias("size")
    )
    block_epochs = block_sizes.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
    )
    permuted_blocks = block_epochs.withColumn(
        "turn", F.xxhash64("origin", "block", "epoch", F.lit(settings.seed))
    )
    # The leading bits of the sort key (turn) split even the largest source into chunks that are summed separately.
    chunk = F.struct("epoch", F.shiftright("turn", 54))
    block_offsets = with_preceding_aggregate(
        store(permuted_blocks), ["origin"], ["turn", "block"], chunk, F.sum, "size"
    )
    block_offsets = block_offsets.select(
        "origin",
        "block",
        "epoch",
        F.coalesce("preceding", F.lit(0)).alias("block_start"),
    )

    doc_sort_key = F.xxhash64("epoch", "key", F.lit(settings.seed))
    block_window = Window.partitionBy("origin", "block", "epoch").orderBy(
        doc_sort_key, "key"
    )
    samples = block_docs.join(block_offsets, ["origin", "block"]).filter(
        "block_start < quota"
    )
    samples = samples.withColumn(
        "end", F.col("block_start") + F.sum("size").over(block_window)
    ).filter("end <= quota")
    samples = samples.withColumn("key", F.col("key").dropFields("copy"))
    return samples.selectExpr(
        *copies.columns,
        "epoch",
        "(end - size) / quota AS position",
        "weight",
        "exponent",
    )


def _compute_source_weights(docs: DataFrame, settings: Mix) -> DataFrame:
    """Compute each source's weight, token quota, and number of blocks and epochs."""
    sources, metrics = checkpoint_with_metrics(
        docs.groupBy("origin").agg(
            F.sum("size").alias("tokens"), F.count("*").alias("documents")
        ),
        tokens=F.coalesce(F.sum("tokens"), F.lit(1)),
    )
    shares = sources.withColumn("share", F.col("tokens") / metrics["tokens"])
    exponent, normaliser = _bisect_exponent(shares, settings)
    weight = F.pow("share", exponent) / normaliser
    quota = F.floor(
        weight * (settings.budget * metrics["tokens"] * (1 + _ROUNDING_TOLERANCE))
    )
    return shares.select(
        "origin",
        weight.alias("weight"),
        F.lit(exponent).alias("exponent"),
        quota.alias("quota"),
        F.ceil(quota / F.col("tokens")).alias("epochs"),
        F.ceil(F.col("documents") / settings.block_documents).alias("blocks"),
    ).filter("quota > 0")


def _bisect_exponent(shares: DataFrame, settings: Mix) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and epoch limits, and its normalising constant.

    Entropy and maximum epochs both fall as the exponent rises. There may be many sources, so they are
    aggregated and never collected to the driver.
    """
    low, high, normaliser = 0.0, 1.0, 1.0
    raw_weight = F.pow("share", "exponent")
    num_steps = 2**_HALVINGS_PER_JOB
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    epochs = settings.budget * F.max(raw_weight / F.col("share")) / F.sum(raw_weight)
    is_feasible = (
        entropy <= settings.target_entropy * F.log(F.count("*")) + _ROUNDING_TOLERANCE
    ) & (epochs <= settings.max_epochs)
    for _ in range(_BISECTION_JOBS):
        step = (high - low) / num_steps
        midpoints = F.expr(
            f"transform(sequence(0, {num_steps}), number -> {low}d + number * {step}d)"
        )
        candidates = shares.withColumn("exponent", F.explode(midpoints))
        evaluated = candidates.groupBy("exponent").agg(
            F.sum(raw_weight).alias("normaliser"), is_feasible.alias("allowed")
        )
        best = evaluated.filter("allowed").orderBy("exponent").first()
        if best is None:
            break
        high, normaliser = best.exponent, best.normaliser
        low = max(low, high - step)
    return high, normaliser
