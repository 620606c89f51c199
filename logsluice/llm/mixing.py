"""Temperature mixing: resample a corpus to balance token shares across its sources.

A source with token share p gets a weight proportional to p ** exponent. An exponent of 1 keeps
the original distribution, and 0 weights all sources equally. The implementation uses only
DataFrame functions, and no step assumes a small number of sources.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from logsluice.llm.columns import WORD_PATTERN, pack_row, text_or_empty, unpack_row
from logsluice.llm.staging import stage
from logsluice.operators.joins import adaptive_lookup_join
from logsluice.operators.running import BLOCK, Ordering, sum_of

# A single aggregation evaluates every exponent that the next few bisection steps could need.
_BISECTIONS_PER_PASS = 5
_PASSES = 5
_HASH_RANGE = 2.0**64


@dataclass(frozen=True)
class Mixture:
    """The sampled ``docs``, the selected ``exponent``, and the per-source ``weights``."""

    docs: DataFrame
    exponent: float
    weights: DataFrame


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.998,
    max_epochs: float = 4.0,
    budget_tokens: int | None = None,
    block_tokens: int = 16_384,
    seed: int = 0,
    n_tokens: Column | None = None,
) -> Mixture:
    """Sample and repeat documents so that each ``source`` fills its share of a token budget.

    Each source's documents are hashed into blocks. Every epoch visits the blocks in its own
    pseudorandom order, and sampling stops before the first document that would exceed the
    source's quota. The result is deterministic for a given input and seed.

    Args:
        target_entropy: Target normalized entropy of the weights, from 0 to 1 (uniform).
        max_epochs: Maximum epochs per source; takes precedence over ``target_entropy``.
        budget_tokens: Maximum number of tokens to emit; defaults to the corpus size.
        n_tokens: Document size expression; defaults to the word count of ``text``.

    The output has one row per sampled occurrence of a document, with ``n_tokens``, ``epoch``,
    ``block`` and ``mix_position``. Sorting by position (0 to 1) interleaves the sources evenly.

    A null source is treated as a regular source. Documents without tokens, such as null and empty
    texts, are dropped. Rows with the same ``doc_id`` and text are sampled or skipped together.
    Output columns overwrite input columns of the same name. Empty input yields an empty result
    and an exponent of 1.
    """
    if not 0 <= target_entropy <= 1 or max_epochs <= 0 or block_tokens < 1:
        raise ValueError(
            "Expected an entropy from 0 to 1, and positive epochs and block size"
        )
    token_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if n_tokens is None
        else n_tokens
    )
    keyed_docs = docs.select(
        to_json(struct("source")).alias("source_key"),
        xxhash64(lit(seed), "doc_id", "text").alias("doc_key"),
        token_count.cast("bigint").alias("n_tokens"),
        pack_row(),
    )
    doc_totals = keyed_docs.groupBy("source_key", "row.source", "doc_key").agg(
        _sum_column("n_tokens")
    )
    doc_sizes = stage(doc_totals.filter(col("n_tokens") > 0), "document-sizes")
    source_sizes = stage(
        doc_sizes.groupBy("source_key", "source").agg(_sum_column("n_tokens")),
        "source-sizes",
    )

    exponent, weights = _compute_source_weights(
        source_sizes, target_entropy, max_epochs, budget_tokens
    )
    sampling_plan = weights.select(
        "source_key",
        ceil(col("n_tokens") / block_tokens).alias("n_blocks"),
        expr("quota div n_tokens").alias("last_epoch"),
        (col("quota") % col("n_tokens")).alias("last_quota"),
    )
    sampling_plan = stage(
        sampling_plan.join(
            _find_quota_cutoffs(doc_sizes, sampling_plan, seed), "source_key", "left"
        ),
        "source-walks",
    )
    return Mixture(
        _sample_epochs(keyed_docs, sampling_plan, seed),
        exponent,
        weights.drop("source_key"),
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _compute_source_weights(
    source_sizes: DataFrame,
    target_entropy: float,
    max_epochs: float,
    budget: int | None,
) -> tuple[float, DataFrame]:
    """Binary search for the most uniform weights within the entropy and epoch limits.

    Both quantities decrease as the exponent increases, and the smallest source has the most epochs.
    """
    stats = source_sizes.agg(count("*"), F.sum("n_tokens"), F.min("n_tokens"))
    n_sources, total_tokens, min_tokens = stats.first()
    total_tokens = total_tokens or 1
    budget = total_tokens if budget is None else budget
    if n_sources and not 0 <= budget <= max_epochs * total_tokens:
        raise ValueError(
            f"{max_epochs} epochs of {total_tokens} tokens cannot fill a budget of {budget}"
        )
    log_share = log(col("n_tokens") / total_tokens)

    def evaluate_exponents(exponents: list[float]) -> dict[float, bool]:
        exponent = col("exponent")
        mass = exp(exponent * log_share)
        entropy = log(F.sum(mass)) - exponent * F.sum(mass * log_share) / F.sum(mass)
        epochs = (
            F.pow(min_tokens / total_tokens, exponent)
            / F.sum(mass)
            * (budget / min_tokens)
        )
        exceeds_limit = (entropy > target_entropy * math.log(n_sources) + 1e-12) | (
            epochs > max_epochs
        )
        candidates = source_sizes.withColumn("exponent", explode(lit(exponents)))
        return dict(candidates.groupBy(exponent).agg(exceeds_limit).collect())

    low, high = 0.0, 1.0
    for _ in range(_PASSES if n_sources > 1 else 0):
        n_points = 2**_BISECTIONS_PER_PASS
        limit_exceeded = evaluate_exponents(
            [low + (high - low) * i / n_points for i in range(1, n_points)]
        )
        for _ in range(_BISECTIONS_PER_PASS):
            mid = (low + high) / 2
            low, high = (mid, high) if limit_exceeded[mid] else (low, mid)

    # Sum as decimals so that the result does not depend on row order.
    mass = exp(high * log_share)
    total_mass = float(
        source_sizes.agg(F.sum(mass.cast("decimal(28, 20)"))).first()[0] or 1
    )
    quota = floor(mass / total_mass * budget * (1 + 1e-14))
    return high, source_sizes.withColumns({"weight": mass / total_mass, "quota": quota})


def _block() -> Column:
    return pmod("doc_key", "n_blocks")


def _epoch_sort_key(epoch: Column, seed: int) -> Column:
    """Return a document's sort key within an epoch: its block's hash, then its document key."""
    block_hash = xxhash64(lit(seed), "source_key", epoch, _block())
    return struct(block_hash.alias("turn"), "doc_key")


def _epoch_progress(sort_key: Column) -> Column:
    """Map a sort key to its relative position within the epoch, from 0 to 1."""
    return zeroifnull(sort_key["turn"] / _HASH_RANGE + 0.5)


def _find_quota_cutoffs(
    doc_sizes: DataFrame, sampling_plan: DataFrame, seed: int
) -> DataFrame:
    """Find the last sort key in each source's final epoch that still fits within its quota.

    The running token total is computed within segments of the epoch and then across segments.
    Using sqrt(n_blocks) segments avoids skew: neither sum sends a large source to a single task.
    """
    sort_key = _epoch_sort_key(col("last_epoch"), seed)
    segment = floor(_epoch_progress(sort_key) * sqrt("n_blocks"))
    last_epoch_docs = adaptive_lookup_join(
        doc_sizes, sampling_plan, ["source_key"], ["doc_key"], "inner"
    ).select(
        "source_key",
        "n_tokens",
        "last_quota",
        sort_key.alias("step"),
        segment.alias(BLOCK),
    )
    last_epoch_docs = stage(last_epoch_docs, "last-epoch")
    ordering = Ordering(by=["source_key"], order=["step"], with_block=lambda df: df)
    return (
        ordering.with_preceding(last_epoch_docs, spent=sum_of(col("n_tokens")))
        .filter(col("spent") + col("n_tokens") <= col("last_quota"))
        .groupBy("source_key")
        .agg(F.max("step").alias("last_step"))
    )


def _sample_epochs(
    keyed_docs: DataFrame, sampling_plan: DataFrame, seed: int
) -> DataFrame:
    epoch = col("epoch")
    last_epoch = col("last_epoch")
    cutoff_key = col("last_step")
    within_cutoff = _epoch_sort_key(last_epoch, seed) <= cutoff_key
    sampled_epochs = F.filter(
        sequence(lit(0), last_epoch), lambda i: (i < last_epoch) | within_cutoff
    )
    sampled_docs = adaptive_lookup_join(
        keyed_docs, sampling_plan, ["source_key"], ["doc_key"], "inner"
    ).withColumn("epoch", explode(when(col("n_tokens") > 0, sampled_epochs)))
    position = (epoch + _epoch_progress(_epoch_sort_key(epoch, seed))) / (
        last_epoch + _epoch_progress(cutoff_key)
    )
    output_columns = {
        "epoch": epoch.cast("int"),
        "block": _block(),
        "mix_position": position,
    }
    return unpack_row(sampled_docs, {"n_tokens": col("n_tokens"), **output_columns})
