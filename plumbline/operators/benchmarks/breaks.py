"""Detect scale changes in a return feed, such as a unit change, a frozen feed or a regime shift.

Each series is split into the segments that minimize a penalized likelihood cost on their variances.
The search is exact, using pruned dynamic programming (PELT; Killick, Fearnhead and Eckley, 2012).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    get,
    lag,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
)

from plumbline.functions.vectors import dot
from plumbline.operators.relational import repartition_for_compute

MIN_SEGMENT_LENGTH = 21
PENALTY_WEIGHT = 3.0

# Added to each segment's mean square, so that a frozen feed has a finite cost.
_VARIANCE_FLOOR = 1e-12
_TIE_TOLERANCE = 1e-9


def detect_return_feed_breaks(
    daily_returns: DataFrame,
    min_segment_length: int = MIN_SEGMENT_LENGTH,
    penalty_weight: float = PENALTY_WEIGHT,
) -> DataFrame:
    """Return each series' segments, with their RMS return and its ratio to the previous segment's.

    Segments are numbered in date order. `daily_returns` has one row per benchmark and date, so
    series length is bounded by the number of dates. In a series of N returns, a segment of n returns
    with mean square v costs `n * ln(v) + penalty_weight * ln(N)`. Each segment has at least
    `min_segment_length` returns, unless the whole series is shorter. A ratio near 100 means that
    the vendor has switched to percent; the ratio is null after an all-zero segment.
    """

    @arrow_udf("array<int>")
    def changepoints_udf(batch: pa.Array) -> pa.Array:
        squared_series = (row.values.to_numpy() ** 2 for row in batch)
        changepoints = [
            find_optimal_changepoints(squares, min_segment_length, penalty_weight)
            for squares in squared_series
        ]
        return pa.array(changepoints, pa.list_(pa.int32()))

    sorted_days = sort_array(collect_list(struct("trade_date", "return"))).alias("days")
    series = (
        repartition_for_compute(daily_returns, "benchmark_id")
        .groupBy("benchmark_id")
        .agg(sorted_days)
    )
    starts = F.slice("cuts", 1, size("cuts") - 1)
    segments = transform(
        starts, lambda start, i: F.slice("days", start + 1, get("cuts", i + 1) - start)
    )
    returns = col("days.return")
    dates = col("days.trade_date")
    previous_rms = lag("rms_return").over(
        Window.partitionBy("benchmark_id").orderBy("segment_no")
    )
    return (
        series.withColumn("cuts", changepoints_udf(returns))
        .select("benchmark_id", posexplode(segments).alias("at", "days"))
        .select(
            "benchmark_id",
            (col("at") + 1).cast("bigint").alias("segment_no"),
            array_min(dates).alias("start_date"),
            array_max(dates).alias("end_date"),
            size("days").cast("bigint").alias("n_obs"),
            sqrt(dot(returns, returns) / size("days")).alias("rms_return"),
        )
        .withColumn("scale_ratio", try_divide("rms_return", previous_rms))
    )


def find_optimal_changepoints(
    squared_returns: np.ndarray, min_segment_length: int, penalty_weight: float
) -> list[int]:
    """Return the start indices of the minimum-cost segmentation, followed by the series length.

    Ties are broken by the earliest start, working backwards from the last segment. End positions
    are evaluated in blocks of `min_segment_length`, since ends that close cannot depend on each other.
    """
    n_obs = len(squared_returns)
    penalty = penalty_weight * math.log(n_obs)
    best_cost = np.full(n_obs + 1, np.inf)
    last_start = np.zeros(n_obs + 1, int)
    best_cost[0] = 0
    # Track the candidate starts and the sum of squares since each. Differencing a single cumulative
    # sum would lose precision in a low-variance segment that follows a high-variance one.
    starts, sums = np.zeros(1, int), np.zeros(1)
    for offset in range(0, n_obs, min_segment_length):
        block = squared_returns[offset : offset + min_segment_length]
        ends = offset + 1 + np.arange(len(block))
        lengths = ends - starts[:, None]
        segment_sums = sums[:, None] + block.cumsum()
        costs = best_cost[starts, None] + lengths * np.log(
            segment_sums / lengths + _VARIANCE_FLOOR
        )
        valid_costs = np.where(lengths >= min_segment_length, costs, np.inf)
        best_cost[ends] = valid_costs.min(axis=0) + penalty
        last_start[ends] = starts[
            (valid_costs <= valid_costs.min(axis=0) + _TIE_TOLERANCE).argmax(axis=0)
        ]

        # Splitting never increases the likelihood cost, so prune any start that is worse by a full
        # penalty at the block's first end: that end is a better start for all ends in later blocks.
        keep_mask = ~(costs[:, 0] > best_cost[ends[0]] + 2 * _TIE_TOLERANCE)
        suffix_sums = np.append(block[:0:-1].cumsum()[::-1], 0)
        starts = np.append(starts[keep_mask], ends)
        sums = np.append(segment_sums[keep_mask, -1], suffix_sums)

    changepoints = [n_obs]
    while changepoints[-1]:
        changepoints.append(int(last_start[changepoints[-1]]))
    return changepoints[::-1]
