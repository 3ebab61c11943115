"""Root-cause classification of scale breaks in a feed, and repair of values in the wrong units.

A break alone doesn't imply a vendor error. Three signals distinguish a data fault from a real
change: the median absolute return, which is robust to outliers; the secondary vendor's feed over
the same days; and how many other series broke in the same direction at about the same time.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    lag,
    lit,
    log,
    median,
    signum,
    try_divide,
    when,
)

from plumbline.functions.numeric import null_to_zero
from plumbline.operators.relational import (
    explode_values,
    repartition_for_compute,
    union_all,
)
from plumbline.operators.returns import DAY_KEY

UNIT_FACTOR = 100
NEARBY_DAYS = 10
MARKET_SHARE = 0.1

# A unit change may coincide with a real scale change of up to this factor in either direction.
_UNIT_TOLERANCE = 3
# In order: the outlier threshold, in median absolute returns; the tolerance for two feeds to match,
# in median absolute differences; and the floor on that median, to allow for vendor rounding.
_WILD_MEDIANS, _NEAR_GAPS, _ROUNDING = 20, 6, 1e-6


def break_causes(
    segments: DataFrame,
    primary_returns: DataFrame,
    secondary_returns: DataFrame,
    nearby_days: int = NEARBY_DAYS,
    market_share: float = MARKET_SHARE,
) -> DataFrame:
    """Return each break between consecutive segments, with its evidence and `cause`.

    `segments` is the output of `detect_return_feed_breaks` for `primary_returns`.

    `median_ratio` is the ratio of the median absolute return to that of the previous segment, and
    `second_ratio` is the same ratio in `secondary_returns`; each is null if the previous median is
    0 or missing. `peer_share` is the fraction of the other reporting series that broke in the same
    direction within `nearby_days`. The first matching rule determines the cause:

    - 'frozen', 'thawed': most returns start, or stop, repeating the previous value.
    - 'units': the median changed about 100-fold, and the secondary feed doesn't confirm it.
    - 'outliers': the median doesn't confirm the change of scale.
    - 'market': `peer_share` is at least `market_share`.
    - 'regime': the secondary feed confirms the change. Otherwise the cause is 'unconfirmed'.

    One ratio confirms another if its logarithm has the same sign and at least half the magnitude.
    """
    breaks = _compute_break_evidence(
        segments, primary_returns, secondary_returns
    ).filter("segment_no > 1")
    nearby_counts = _count_nearby_breaks(breaks, primary_returns, nearby_days)
    n_same_direction = when(col("is_rise"), col("n_rises")).otherwise(col("n_falls"))
    peer_share = null_to_zero(try_divide(n_same_direction - 1, col("n_reporting") - 1))
    cause = (
        when(col("is_frozen"), "frozen")
        .when(col("was_frozen"), "thawed")
        .when(col("unit_step") != 0, "units")
        .when(~_confirms_ratio("median_ratio", "scale_ratio"), "outliers")
        .when(peer_share >= market_share, "market")
        .when(_confirms_ratio("second_ratio", "median_ratio"), "regime")
        .otherwise("unconfirmed")
    )
    return breaks.join(nearby_counts, "trade_date").select(
        "benchmark_id",
        col("trade_date").alias("break_date"),
        "scale_ratio",
        "median_ratio",
        "second_ratio",
        peer_share.alias("peer_share"),
        cause.alias("cause"),
    )


def repair_returns(
    segments: DataFrame, primary_returns: DataFrame, secondary_returns: DataFrame
) -> DataFrame:
    """Return each primary row with its `delivered` value, corrected `return` and any `repair` type.

    - 'rescaled': 'units' breaks put the row's segment above the series' smallest unit.
    - 'withheld': set to null because it repeats the previous return after a 'frozen' break.
    - 'slip': an isolated value in percent, too brief to form a segment. It is an outlier in its
      segment and doesn't match the secondary feed, but matches within tolerance once divided by
      100.

    A series that is in percent or constant throughout has no break and is left unchanged. So is an
    outlier that the secondary feed also reports, or has no value for.
    """
    benchmark_window = Window.partitionBy("benchmark_id")
    unit_exponent = F.sum("unit_step").over(benchmark_window.orderBy("segment_no"))
    unit_divisor = F.pow(
        lit(UNIT_FACTOR), col("level") - F.min("level").over(benchmark_window)
    )
    segment_rules = (
        _compute_break_evidence(segments, primary_returns, secondary_returns)
        .withColumn("level", unit_exponent)
        .select(
            "benchmark_id",
            "segment_no",
            "is_frozen",
            "median",
            unit_divisor.alias("unit"),
        )
    )
    rescaled = col("return") / col("unit")
    secondary = col("second")
    median_diff = greatest(
        median(F.abs(rescaled - secondary)).over(benchmark_window), lit(_ROUNDING)
    )
    is_unit_error = (
        (F.abs("return") > _WILD_MEDIANS * col("median"))
        & (F.abs(rescaled - secondary) > col("near"))
        & (F.abs(rescaled / UNIT_FACTOR - secondary) <= col("near"))
    )
    is_stale = col("is_frozen") & col("repeats") & (col("segment_no") > 1)
    repaired_return = (
        when(is_stale, None)
        .when(is_unit_error, rescaled / UNIT_FACTOR)
        .otherwise(rescaled)
    )
    repair_type = (
        when(is_stale, "withheld")
        .when(is_unit_error, "slip")
        .when(col("unit") > 1, "rescaled")
    )
    return (
        _assign_segments(segments, primary_returns, secondary_returns)
        .join(segment_rules, ["benchmark_id", "segment_no"])
        .withColumn("near", _NEAR_GAPS * median_diff)
        .select(*DAY_KEY, "return", repaired_return, repair_type)
        .toDF(*DAY_KEY, "delivered", "return", "repair")
    )


def _assign_segments(
    segments: DataFrame, primary_returns: DataFrame, secondary_returns: DataFrame
) -> DataFrame:
    """Add `segment_no`, the secondary feed's value (`second`) and a `repeats` flag to each return.

    The three inputs are unioned and the segment number is forward-filled, avoiding a range join.
    """
    segment_starts = segments.withColumnRenamed("start_date", "trade_date")
    input_dfs = [
        primary_returns,
        secondary_returns.withColumnRenamed("return", "second"),
        segment_starts,
    ]
    aggs = (
        F.max(name).alias(name)
        for name in ("return", "second", "segment_no", "rms_return")
    )
    benchmark_window = Window.partitionBy("benchmark_id").orderBy("trade_date")
    return (
        repartition_for_compute(union_all(input_dfs, fill_missing=True), "benchmark_id")
        .groupBy(*DAY_KEY)
        .agg(*aggs)
        .filter(col("return").isNotNull())
        .withColumn("segment_no", F.max("segment_no").over(benchmark_window))
        .withColumn(
            "repeats", col("return").eqNullSafe(lag("return").over(benchmark_window))
        )
    )


def _compute_break_evidence(
    segments: DataFrame, primary_returns: DataFrame, secondary_returns: DataFrame
) -> DataFrame:
    """Compare each segment's statistics with the previous one's. `trade_date` is its first day."""

    def previous(name: str) -> Column:
        return lag(name).over(Window.partitionBy("benchmark_id").orderBy("segment_no"))

    scale_cols = ("scale", "median", "second")
    ratios = {f"{name}_ratio": try_divide(name, previous(name)) for name in scale_cols}
    flags = {
        "is_rise": col("scale") > previous("scale"),
        "was_frozen": previous("is_frozen"),
    }
    log_ratio = log("median_ratio")
    is_unit_change = (
        (F.abs(F.abs(log_ratio) - math.log(UNIT_FACTOR)) < math.log(_UNIT_TOLERANCE))
        & ~(col("is_frozen") | col("was_frozen"))
        & ~_confirms_ratio("second_ratio", "median_ratio")
    )
    return (
        _assign_segments(segments, primary_returns, secondary_returns)
        .groupBy("benchmark_id", "segment_no")
        .agg(
            F.min("trade_date").alias("trade_date"),
            F.max("rms_return").alias("scale"),
            median(F.abs("return")).alias("median"),
            median(F.abs("second")).alias("second"),
            (2 * count_if("repeats") > count("*")).alias("is_frozen"),
        )
        .withColumns(ratios | flags)
        .withColumn("unit_step", when(is_unit_change, signum(log_ratio)).otherwise(0))
    )


def _count_nearby_breaks(
    breaks: DataFrame, primary_returns: DataFrame, nearby_days: int
) -> DataFrame:
    """Count upward breaks, downward breaks and peak daily reporting series around each date.

    Rows are pre-aggregated by date, so only a calendar-sized table is exploded over `nearby_days`.
    """
    events = union_all(
        [primary_returns, breaks.select("trade_date", "is_rise")], fill_missing=True
    )
    daily_counts = events.groupBy("trade_date").agg(
        count("return").alias("n_reporting"),
        count_if("is_rise").alias("n_rises"),
        count_if(~col("is_rise")).alias("n_falls"),
    )
    totals = (F.sum(name).alias(name) for name in ("n_rises", "n_falls"))
    return (
        explode_values(
            daily_counts, "offset", range(-nearby_days, nearby_days + 1), "int"
        )
        .groupBy(date_add("trade_date", "offset").alias("trade_date"))
        .agg(F.max("n_reporting").alias("n_reporting"), *totals)
    )


def _confirms_ratio(evidence_col: str, ratio_col: str) -> Column:
    return coalesce(try_divide(log(evidence_col), log(ratio_col)) >= 0.5, lit(False))
