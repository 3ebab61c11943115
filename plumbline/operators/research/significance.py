"""Statistical significance tests for timing signal payoffs.

Standard errors are robust to autocorrelation (Newey and West, 1987). With thousands of signals,
some appear significant by chance, so the false discovery rate is also controlled (Benjamini and
Hochberg, 1995).
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    least,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from plumbline.operators.ordered import (
    BLOCK_COLUMN,
    assign_range_blocks,
    lookup_block_value,
)
from plumbline.operators.research.timing import timing_payoffs
from plumbline.session import reliable_checkpoint, get_shuffle_parallelism
from plumbline.settings import TimingSettings

_SIGNAL_KEY = ["benchmark_id", "horizon"]


def compute_timing_signal_significance(
    daily: DataFrame,
    settings: TimingSettings = TimingSettings(),
    n_lags: int = 21,
    min_days: int = 63,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Run a one-sided test of the mean `factor_timing_backtest` payoff per benchmark and horizon.

    Signals with fewer than `min_days` payoffs, or with constant payoffs, aren't tested: their
    standard error and derived statistics are null, they aren't significant, and they don't count
    toward the number of tests.
    """
    can_test = (col("n_days") >= min_days) & col("varies")
    tests = (
        compute_newey_west_means(
            timing_payoffs(daily, settings), _SIGNAL_KEY, "at", "payoff", n_lags
        )
        .withColumnsRenamed({"n": "n_days", "mean": "mean_payoff"})
        .withColumn("std_error", when(can_test, col("std_error")))
        .withColumn("t_stat", try_divide("mean_payoff", "std_error"))
        .withColumn("p_value", _normal_survival("t_stat"))
        .drop("varies")
    )
    is_significant = coalesce(col("q_value") <= false_discovery_rate, lit(False))
    return with_q_values(reliable_checkpoint(tests), _SIGNAL_KEY).withColumn(
        "significant", is_significant
    )


def compute_newey_west_means(
    df: DataFrame, key_cols: Sequence[str], order_col: str, value_col: str, n_lags: int
) -> DataFrame:
    """Return `n`, `mean`, `varies` and the mean's Bartlett-weighted `std_error` for each series.

    The weighted sum of autocovariances equals the mean square of the moving sums over `n_lags + 1`
    demeaned values, including the partial sums at both ends. These are derived from one running
    sum, so the cost is independent of the number of lags and the variance can't be negative.
    """
    series_window = Window.partitionBy(*key_cols)
    window_size = n_lags + 1
    ordered_window = series_window.orderBy(order_col)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sum = col("running")
    moving_sum = running_sum - lag(running_sum, window_size, 0).over(ordered_window)
    # Demeaned values sum to 0, so the sum of those after this row is its negated running sum.
    is_near_end = lead(running_sum, window_size).over(ordered_window).isNull()
    squares = moving_sum**2 + when(is_near_end, running_sum**2).otherwise(0)
    return (
        df.select(*key_cols, order_col, value_col)
        .withColumn("demeaned", col(value_col) - avg(value_col).over(series_window))
        .withColumn("running", F.sum("demeaned").over(cumulative_window))
        .withColumn("squares", squares)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n"),
            avg(value_col).alias("mean"),
            (F.min(value_col) < F.max(value_col)).alias("varies"),
            (sqrt(F.sum("squares") / window_size) / count("*")).alias("std_error"),
        )
    )


def with_q_values(tests: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add `q_value`: the minimum of `p_value * n_tests / rank` at a row's rank or any later one.

    Rows with a null `p_value` don't count as tests. The rest are ranked in range-partitioned
    blocks, one per task, and only each block's count and minimum are collected to the driver. Ties
    get equal values even if they span blocks. `tests` must be unique on `key_cols` and is read
    several times.
    """
    p_value = col("p_value")
    blocks = range(get_shuffle_parallelism(tests.sparkSession))
    partitioned = assign_range_blocks(
        tests.where(p_value.isNotNull()), "p_value", *key_cols
    )
    rank_window = Window.partitionBy(BLOCK_COLUMN).orderBy(p_value, *key_cols)

    block_sizes = dict(partitioned.groupBy(BLOCK_COLUMN).count().collect())
    *offsets, n_tests = accumulate(
        (block_sizes.get(block, 0) for block in blocks), initial=0
    )
    ranked = partitioned.withColumn(
        "rank", lookup_block_value(offsets) + row_number().over(rank_window)
    )
    scaled = ranked.withColumn("q_value", p_value * n_tests / col("rank"))

    block_minima = dict(scaled.groupBy(BLOCK_COLUMN).min("q_value").collect())
    suffix_minima = accumulate(
        (block_minima.get(block, 1.0) for block in blocks[:0:-1]), min, initial=1.0
    )
    reverse_window = Window.partitionBy(BLOCK_COLUMN).orderBy(desc("rank"))
    q_value = least(
        F.min("q_value").over(reverse_window),
        lookup_block_value([*suffix_minima][::-1]),
    )
    adjusted = scaled.select(*tests.columns, q_value.alias("q_value"))
    return adjusted.unionByName(tests.where(p_value.isNull()), allowMissingColumns=True)


def _normal_survival(score_col: str) -> Column:
    """Return the standard normal upper-tail probability. Uses a UDF because Spark lacks `erfc`."""

    @arrow_udf("double")
    def survival_udf(scores: pa.Array) -> pa.Array:
        scaled_scores = scores.to_numpy(zero_copy_only=False) / math.sqrt(2)
        return pa.array(
            np.vectorize(math.erfc, [float])(scaled_scores) / 2, from_pandas=True
        )

    return survival_udf(score_col)
