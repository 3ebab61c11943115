"""Temperature-based source mixing: each source is weighted by its token share raised to a power."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from plumbline.llm.batches import append_batch_columns
from plumbline.llm.words import split_words
from plumbline.session import materialize_and_clean_shuffle

BLOCK_TOKENS = 1 << 18

# A single task sorts a source's blocks, so cap the block count and let blocks grow instead.
_MAX_BLOCKS = 1 << 19
_BISECTION_STEPS = 50


def with_word_counts(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add `n_tokens`, the number of words delimited by ASCII whitespace (0 for null text)."""
    drop_cols = [] if keep_text else ["text"]
    return append_batch_columns(
        docs, lambda texts: [split_words(texts).counts], "n_tokens long", drop=drop_cols
    )


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = 0.95,
    max_epochs: float | None = 2.0,
    budget: int | None = None,
    seed: int = 0,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Sample a mix of `budget` tokens (default: the corpus size), one row per document occurrence.

    `docs` requires `doc_id, source, n_tokens`. `choose_exponent` uses `target_entropy` and
    `max_epochs` to determine each source's `weight`, and hence its `source_budget`. A source's
    documents are hashed into blocks of up to about `block_tokens`. Every `epoch` reshuffles the
    blocks and reads them until the budget is reached; the last document may exceed it. Occurrence
    counts within a source therefore differ by at most one. `offset` is the number of the source's
    tokens preceding an occurrence, and sorting by `position` (0 to 1) interleaves sources evenly.

    A null source is treated as a separate source. Rows without a positive `n_tokens` are dropped,
    so input with no tokens yields an empty result. Duplicate rows and rows with a null id each
    count as a document. Rows that share an id are distinguished by `text`, if present, and then by
    their other columns, never by input order. Input columns are preserved unless an added column
    has the same name.
    """
    keyed_df = _with_shuffle_keys(docs, seed)
    sizes_df = materialize_and_clean_shuffle(keyed_df.drop("row"))
    # Safe to collect: totals that sum to n have under sqrt(2n) distinct values for any source count.
    totals_df = (
        sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("total"))
        .groupBy("total")
        .count()
    )
    token_totals, n_sources = (
        column.to_numpy() for column in totals_df.toArrow().sort_by("total").columns
    )
    budget = int(token_totals @ n_sources) if budget is None else budget
    exponent = choose_exponent(
        token_totals, n_sources, budget, target_entropy, max_epochs
    )
    weight = F.pow("total", lit(exponent)) / (
        float(token_totals**exponent @ n_sources) or 1.0
    )

    block_id = _block_id(max(budget, int(token_totals.max(initial=0))), block_tokens)
    blocks_df = (
        sizes_df.groupBy("origin", block_id)
        .agg(F.sum("size").alias("size"))
        .withColumn("total", F.sum("size").over(Window.partitionBy("origin")))
        .withColumn("weight", weight)
        .withColumn("source_budget", F.round(col("weight") * budget).cast("long"))
    )
    tie_breaker = xxhash64(to_json(col("row").dropFields("text")))
    block_window = Window.partitionBy("origin", "block").orderBy("draw", tie_breaker)
    samples_df = (
        keyed_df.select("*", block_id)
        .withColumn("offset", _preceding_size_sum(block_window))
        .join(_expand_block_epochs(blocks_df, seed), ["origin", "block"])
        .withColumn("offset", col("offset") + col("block_offset"))
        .filter(col("offset") < col("source_budget"))
    )
    added_cols = {
        "exponent": lit(exponent),
        **{name: col(name) for name in ("weight", "source_budget", "epoch", "offset")},
        "position": col("offset") / col("source_budget"),
    }
    input_cols = {name: col("row")[name] for name in docs.drop(*added_cols).columns}
    return samples_df.select(
        *(column.alias(name) for name, column in (input_cols | added_cols).items())
    )


def compute_reading_order(
    mixed_df: DataFrame, seed: int = 0, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Reconstruct `doc_id, source, epoch, offset, position` from the sampled rows of a mix.

    A document's n-th copy is assigned to the n-th epoch, and blocks are shuffled as in
    `mix_sources`. Offsets match the original mix unless exceeding the budget doubled the number of
    blocks. `position` is the fraction of the source's sampled tokens that precede an occurrence.
    """
    keyed_df = _with_shuffle_keys(mixed_df, seed).withColumn("row", col("row.doc_id"))
    counts_df = keyed_df.groupBy(*keyed_df.columns).count()
    samples_df = materialize_and_clean_shuffle(
        counts_df.withColumn("epoch", explode(sequence(lit(0), col("count") - 1)))
    )
    samples_df = samples_df.select(
        "*", _block_id(samples_df.agg(F.sum("size")).first()[0] or 0, block_tokens)
    )

    block_keys = ["origin", "epoch", "block"]
    source_window = Window.partitionBy("origin")
    block_offset = _preceding_size_sum(
        source_window.orderBy("epoch", *_block_sort_keys(seed))
    ).alias("block_offset")
    blocks_df = samples_df.groupBy(*block_keys).agg(F.sum("size").alias("size"))
    blocks_df = blocks_df.select(
        *block_keys, block_offset, F.sum("size").over(source_window).alias("total")
    )
    offset = col("block_offset") + _preceding_size_sum(
        Window.partitionBy(*block_keys).orderBy("draw")
    )
    offsets_df = samples_df.join(blocks_df, block_keys).withColumn("offset", offset)
    position = (col("offset") / col("total")).alias("position")
    return offsets_df.select(
        col("row").alias("doc_id"), "origin.source", "epoch", "offset", position
    )


def choose_exponent(
    token_totals: np.ndarray,
    n_sources: np.ndarray,
    budget: int,
    target_entropy: float | None,
    max_epochs: float | None,
) -> float:
    """Choose the sampling exponent, from 0 (uniform weights) to 1 (proportional to source size).

    Start from the highest exponent at which the weights' normalized entropy reaches
    `target_entropy`, or from 0 if there is no target. Then increase it until no source is read more
    than `max_epochs` times. Raises `ValueError` if no exponent fits the budget within that limit.
    """
    if not len(token_totals):
        return 1.0
    if max_epochs is not None and budget > max_epochs * (token_totals @ n_sources):
        raise ValueError(
            f"a budget of {budget} tokens takes more than {max_epochs} epochs"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return token_totals**exponent / (token_totals**exponent @ n_sources)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ n_sources
        )
        return target_entropy is None or entropy < target_entropy * math.log(
            n_sources.sum()
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            max_epochs is None
            or (budget * compute_weights(exponent) / token_totals).max() <= max_epochs
        )

    return max(
        _bisect_exponent(is_below_target_entropy),
        _bisect_exponent(is_within_max_epochs),
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _with_shuffle_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Return each `row` that has tokens, with its `origin` key, `size` and shuffle hash `draw`."""
    hash_cols = [
        name for name in ("doc_id", "n_tokens", "text") if name in docs.columns
    ]
    return docs.filter(col("n_tokens") > 0).select(
        struct("*").alias("row"),
        # Wrap the join key in a struct to make it null-safe: structs with null fields still match.
        struct("source").alias("origin"),
        col("n_tokens").cast("long").alias("size"),
        xxhash64(lit(seed), *hash_cols).alias("draw"),
    )


def _block_id(n_tokens: int, block_tokens: int) -> Column:
    """Return a row's block id, using a power-of-two count sized for one source with all tokens."""
    n_blocks = min(1 << (n_tokens // block_tokens).bit_length(), _MAX_BLOCKS)
    return pmod("draw", lit(n_blocks)).alias("block")


def _block_sort_keys(seed: int) -> list:
    return [xxhash64(lit(seed), "origin", "epoch", "block"), "block"]


def _expand_block_epochs(blocks_df: DataFrame, seed: int) -> DataFrame:
    """Explode each block into one row per epoch that reads it, with its per-source token offset."""
    epochs = sequence(lit(0), expr("(source_budget - 1) div total"))
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        *_block_sort_keys(seed)
    )
    return (
        blocks_df.filter(col("source_budget") > 0)
        .withColumn("epoch", explode(epochs))
        .withColumn(
            "block_offset",
            col("epoch") * col("total") + _preceding_size_sum(epoch_window),
        )
        .filter(col("block_offset") < col("source_budget"))
        .drop("size", "total")
    )


def _preceding_size_sum(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("size").over(cumulative_window) - col("size")
