"""Strategic asset allocation (SAA) using mean-variance optimization (Markowitz, 1952).

Spark aggregates member returns to asset class returns. Each rebalance is then a small optimization
within one task, on a dates-by-classes matrix whose size doesn't depend on the number of benchmarks.
"""

from collections.abc import Callable, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from plumbline.functions.dates import month_start
from plumbline.functions.numeric import TRADING_DAYS, compound_returns
from plumbline.functions.solvers import (
    annualized_covariance,
    long_only_weights,
    mean_variance_weights,
)
from plumbline.operators.research.timing import expand_by_as_of_date
from plumbline.settings import AllocationSettings

MIN_WEIGHT = 1e-6


def compute_saa_tilts(
    class_returns: DataFrame,
    dates: Sequence[date],
    settings: AllocationSettings = AllocationSettings(),
) -> DataFrame:
    """Compute optimal zero-sum tilts per as-of date, profile and asset class; null if undetermined.

    Tilts are otherwise unconstrained and can be large. Use `compute_saa_long_only_weights` for an
    investable allocation.
    """
    allocations = _optimize_per_profile(
        class_returns, dates, settings, _solve_zero_sum_tilts
    )
    return allocations.select(
        "as_of",
        lit(settings.base_saa_id).alias("base_saa_id"),
        "profile",
        "risk_aversion",
        "asset_class",
        col("weight").alias("tilt"),
    )


def compute_saa_long_only_weights(
    class_returns: DataFrame,
    dates: Sequence[date],
    settings: AllocationSettings = AllocationSettings(),
) -> DataFrame:
    """Compute optimal fully invested, long-only weights per as-of date, profile and asset class."""
    weight = col("weight")
    allocations = _optimize_per_profile(
        class_returns, dates, settings, long_only_weights
    )
    return allocations.withColumn(
        "weight", when(weight < MIN_WEIGHT, 0.0).otherwise(weight)
    )


def _solve_zero_sum_tilts(mean: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    return mean_variance_weights(mean, penalty, budget=0.0)


def _optimize_per_profile(
    class_returns: DataFrame,
    dates: Sequence[date],
    settings: AllocationSettings,
    optimize: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Run `optimize(mean, penalty)` per as-of date and profile, on dates common to all classes."""
    risk_aversion_by_profile = dict(settings.risk_aversion)

    def optimize_weights(history: pd.DataFrame) -> pd.DataFrame:
        aligned_returns = history.pivot(
            index="trade_date", columns="asset_class", values="return"
        ).dropna()
        mean = aligned_returns.mean().to_numpy() * TRADING_DAYS
        covariance = annualized_covariance(aligned_returns.to_numpy())
        expected_returns = pd.DataFrame(
            {"asset_class": aligned_returns.columns, "expected_return": mean}
        )
        return pd.concat(
            expected_returns.assign(
                as_of=history["as_of"].iloc[0],
                profile=profile,
                risk_aversion=float(risk_aversion),
                weight=(
                    np.nan
                    if covariance is None
                    else optimize(mean, risk_aversion * covariance)
                ),
            )
            for profile, risk_aversion in risk_aversion_by_profile.items()
        )

    schema = (
        "as_of date, profile string, risk_aversion double, asset_class string, "
        "expected_return double, weight double"
    )
    return (
        expand_by_as_of_date(class_returns, dates)
        .groupBy("as_of")
        .applyInPandas(optimize_weights, schema)
    )


def backtest_saa(
    class_returns: DataFrame,
    risk_aversion: float = 3.0,
    lookback_days: int = TRADING_DAYS,
) -> DataFrame:
    """Backtest monthly tilts estimated on the prior `lookback_days` dates common to all classes."""
    n_classes = class_returns.agg(count_distinct("asset_class")).scalar()
    aligned_returns = class_returns.withColumn(
        "n_reporting", count("*").over(Window.partitionBy("trade_date"))
    ).where(col("n_reporting") == n_classes)

    ordered_returns = sort_array(collect_list(struct("trade_date", "return")))["return"]
    prior_months_window = Window.partitionBy("asset_class").orderBy("month")
    prior_months_window = prior_months_window.rowsBetween(Window.unboundedPreceding, -1)
    rebalance_inputs = (
        aligned_returns.groupBy("asset_class", month_start("trade_date").alias("month"))
        .agg(
            compound_returns("return").alias("class_return"),
            ordered_returns.alias("returns"),
        )
        .withColumn(
            "returns", flatten(collect_list("returns").over(prior_months_window))
        )
        .where(size("returns") >= lookback_days)
        .withColumn("returns", F.slice("returns", -lookback_days, lookback_days))
    )

    def optimize_tilts(month_inputs: pd.DataFrame) -> pd.DataFrame:
        return_matrix = np.column_stack(month_inputs.pop("returns").tolist())
        covariance = annualized_covariance(return_matrix)
        if covariance is None:
            return month_inputs.assign(tilt=np.nan)
        mean = return_matrix.mean(axis=0) * TRADING_DAYS
        return month_inputs.assign(
            tilt=_solve_zero_sum_tilts(mean, risk_aversion * covariance)
        )

    schema = "month date, asset_class string, tilt double, class_return double"
    tilts = rebalance_inputs.groupBy("month").applyInPandas(optimize_tilts, schema)
    return tilts.withColumn("contribution", col("tilt") * col("class_return"))
