"""Multiple-testing correction for timing signals with arbitrary correlation.

Thousands of signals on similar benchmarks amount to far fewer independent tests. The null
distribution is sampled by flipping the signs of whole months, using the same flips for every
signal. This preserves both cross-signal correlation and within-month autocorrelation. Each signal
is then compared with the maximum resampled score over itself and all lower-scoring signals (the
step-down procedure of Westfall and Young, 1993).

The signals-by-draws matrix is never stored or shuffled. Signals are range-partitioned into blocks
by score, and tasks exchange only each block's maximum score per draw.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)

from plumbline.functions.numeric import MONTHS_PER_YEAR
from plumbline.operators.ordered import (
    BLOCK_COLUMN,
    assign_range_blocks,
    lookup_block_value,
)
from plumbline.operators.relational import repartition_for_compute, union_all
from plumbline.operators.research.timing import timing_payoffs
from plumbline.session import reliable_checkpoint, get_shuffle_parallelism
from plumbline.settings import TimingSettings

N_DRAWS = 999
MIN_PERIODS = 12

_SIGNAL_KEY = ["benchmark_id", "horizon"]
_CELLS_AT_ONCE = 1 << 21
_TIE_TOLERANCE = 1e-9


def timing_signal_step_down(
    daily: DataFrame,
    settings: TimingSettings = TimingSettings(),
    error_rate: float = 0.05,
) -> DataFrame:
    """Run `step_down_tests` on the payoffs of each benchmark and horizon, summed by calendar month.

    If monthly payoffs are independent and symmetric under the null hypothesis of no skill, the
    family-wise error rate of the `significant` flag is at most `error_rate`.
    """
    month = (year("trade_date") * MONTHS_PER_YEAR + F.month("trade_date")).alias(
        "period"
    )
    by_month = timing_payoffs(daily, settings).groupBy(*_SIGNAL_KEY, month)
    tests = step_down_tests(by_month.agg(F.sum("payoff").alias("payoff")), _SIGNAL_KEY)
    return tests.withColumn(
        "significant", coalesce(col("p_value") <= error_rate, lit(False))
    )


def step_down_tests(
    payoffs: DataFrame,
    key: Sequence[str],
    n_draws: int = N_DRAWS,
    min_periods: int = MIN_PERIODS,
) -> DataFrame:
    """Compute `n_periods, mean_payoff, score` and an adjusted one-sided `p_value` for each key.

    `payoffs` must have one `payoff` per key and integer `period`. The score is the sum of the
    payoffs divided by their L2 norm, which is invariant to sign flips. Keys with fewer than
    `min_periods` periods, or only zero payoffs, get a null score and p-value and are excluded from
    the multiple-testing adjustment. Sign flips come from a hash of the draw and period, so results
    are deterministic across cluster configurations and task retries.
    """
    norm = sqrt(F.sum(col("payoff") ** 2))
    score = when(count("*") >= min_periods, try_divide(F.sum("payoff"), norm))
    tests = reliable_checkpoint(
        payoffs.groupBy(*key).agg(
            count("*").alias("n_periods"),
            avg("payoff").alias("mean_payoff"),
            score.alias("score"),
            norm.alias("norm"),
            collect_list(struct("period", "payoff")).alias("periods"),
        )
    )
    blocked_tests = assign_range_blocks(tests.filter(isnotnull("score")), "score", *key)
    raw_p_values = reliable_checkpoint(_with_raw_p_values(blocked_tests, key, n_draws))

    # Enforce monotonicity: no signal may have a smaller p-value than a higher-scoring signal.
    block_maxima = dict(raw_p_values.groupBy(BLOCK_COLUMN).max("chance").collect())
    reversed_maxima = (
        block_maxima.get(block, 0.0)
        for block in range(get_shuffle_parallelism(tests.sparkSession))[:0:-1]
    )
    later_blocks_max = lookup_block_value(
        [*accumulate(reversed_maxima, max, initial=0.0)][::-1]
    )
    running_max = F.max("chance").over(
        Window.partitionBy(BLOCK_COLUMN).orderBy(desc("score"))
    )
    adjusted = raw_p_values.withColumn(
        "p_value", greatest(running_max, later_blocks_max)
    )
    all_tests = union_all([adjusted, tests.filter(isnull("score"))], fill_missing=True)
    return all_tests.select(*key, "n_periods", "mean_payoff", "score", "p_value")


def _with_raw_p_values(
    blocked_tests: DataFrame, key: Sequence[str], n_draws: int
) -> DataFrame:
    """Add `chance`, the step-down p-value before monotonicity is enforced.

    This is the fraction of draws in which this test or a lower-scoring one reaches this test's
    observed score. The observed data counts as one additional draw.
    """
    passthrough_schema = blocked_tests.drop("norm", "periods").schema
    passthrough_columns = passthrough_schema.names

    def compute_p_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_max = np.full((1, n_draws), -np.inf)
        for chunk, null_scores in _iter_sign_flip_scores(batches, n_draws):
            # A block's carry-in row covers all preceding blocks, including those in this task.
            is_carry_row = chunk["carried"].is_valid().to_numpy(zero_copy_only=False)
            null_scores[is_carry_row] = (
                chunk["carried"].flatten().to_numpy().reshape(-1, n_draws)
            )
            running_max = np.maximum(
                np.maximum.accumulate(null_scores), running_max[-1]
            )
            scores = chunk["score"].to_numpy(zero_copy_only=False)
            p_values = (
                (running_max >= scores[:, None] - _TIE_TOLERANCE).sum(axis=1) + 1
            ) / (n_draws + 1)
            yield chunk.select(passthrough_columns).append_column(
                "chance", pa.array(p_values)
            ).filter(~is_carry_row)

    combined = union_all(
        [blocked_tests, _compute_prior_block_maxima(blocked_tests, n_draws)],
        fill_missing=True,
    )
    combined = repartition_for_compute(combined, BLOCK_COLUMN).sortWithinPartitions(
        BLOCK_COLUMN, asc_nulls_first("score"), *key
    )
    return combined.mapInArrow(
        compute_p_values, passthrough_schema.toNullable().add("chance", "double")
    )


def _compute_prior_block_maxima(blocked_tests: DataFrame, n_draws: int) -> DataFrame:
    """Return a carry-in row for every block except the first.

    Its `carried` column holds each draw's maximum score over all preceding blocks.
    """

    def compute_partial_maxima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, null_scores in _iter_sign_flip_scores(batches, n_draws):
            block_ids = chunk[BLOCK_COLUMN].to_numpy()
            for block_id in np.unique(block_ids):
                max_scores = null_scores[block_ids == block_id].max(axis=0)
                columns = np.full(n_draws, block_id), np.arange(n_draws), max_scores
                yield pa.record_batch(list(columns), [BLOCK_COLUMN, "draw", "best"])

    prior_blocks = (
        Window.partitionBy("draw")
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    maxima_by_draw = sort_array(collect_list(struct("draw", "best")))["best"]
    return (
        blocked_tests.select(BLOCK_COLUMN, "norm", "periods")
        .mapInArrow(
            compute_partial_maxima, f"{BLOCK_COLUMN} int, draw bigint, best double"
        )
        .groupBy(BLOCK_COLUMN, "draw")
        .agg(F.max("best").alias("best"))
        .withColumn("best", F.max("best").over(prior_blocks))
        .dropna()
        .groupBy(BLOCK_COLUMN)
        .agg(maxima_by_draw.alias("carried"))
    )


def _iter_sign_flip_scores(
    batches: Iterator[pa.RecordBatch], n_draws: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded-size chunks of tests, each with its tests-by-draws matrix of resampled scores."""
    chunk_size, sign_cache = max(_CELLS_AT_ONCE // n_draws, 1), {}
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            periods, payoffs = (
                field.to_numpy() for field in chunk["periods"].flatten().flatten()
            )
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["periods"].value_lengths().fill_null(0)
            )
            periods, period_indices = np.unique(periods, return_inverse=True)
            normalized = np.zeros((len(chunk), len(periods)))
            normalized[row_indices, period_indices] = (
                payoffs / chunk["norm"].to_numpy(zero_copy_only=False)[row_indices]
            )
            sign_cache |= {
                period: _generate_random_signs(period, n_draws)
                for period in periods
                if period not in sign_cache
            }
            yield chunk, normalized @ np.reshape(
                [sign_cache[period] for period in periods], (-1, n_draws)
            )


def _generate_random_signs(period: int, n_draws: int) -> np.ndarray:
    hash_bytes = [
        sha256(f"{draw}:{period}".encode()).digest()[0] for draw in range(n_draws)
    ]
    return np.where(np.array(hash_bytes) < 128, 1.0, -1.0)
