"""Arithmetic on returns, weights and money. Returns and weights are fractions: 0.3 is 30%."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expm1,
    lit,
    log1p,
    nanvl,
    percentile_approx,
    product,
    stddev_samp,
    when,
)

TRADING_DAYS = 252
MONTHS_PER_YEAR = 12

# A daily move beyond this is far more often a vendor error than a market event.
EXTREME_RETURN_THRESHOLD = 0.3


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(values: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return null_to_zero(F.sum(values))


def array_sum(values: Column | str) -> Column:
    """Sum an array's non-null elements. Returns null only if the array itself is null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + null_to_zero(x))


def compound_returns(returns: Column | str) -> Column:
    """Aggregate function: compute `product(1 + return) - 1`, or null if all returns are null.

    A total loss is unrecoverable, so any return of -1 or less makes the result -1.
    """
    returns = as_column(returns)
    return when(F.min(returns) <= -1, -1.0).otherwise(product(1 + returns) - 1)


def annualized_volatility(daily_returns: Column | str) -> Column:
    """Aggregate function: compute the annualized sample standard deviation of daily returns."""
    return stddev_samp(daily_returns) * math.sqrt(TRADING_DAYS)


def approx_percentiles(
    values: str, levels: Sequence[int], accuracy: int
) -> list[Column]:
    """Build approximate percentile aggregates, named like `p05`, that share a single sketch."""
    percentiles = percentile_approx(values, [level / 100 for level in levels], accuracy)
    return [percentiles[i].alias(f"p{level:02d}") for i, level in enumerate(levels)]


def convert_to_usd(local_amount: Column | str) -> Column:
    """Multiply by the row's `fx_rate_to_usd`, defaulting to 1 because vendors omit it for USD."""
    return as_column(local_amount) * coalesce("fx_rate_to_usd", lit(1.0))


def is_extreme_return(
    daily_return: Column | str, limit: float = EXTREME_RETURN_THRESHOLD
) -> Column:
    return F.abs(daily_return) > limit


def is_positive(value: Column | str) -> Column:
    """Check `value > 0`, returning false for null so the result is safe to negate."""
    return coalesce(as_column(value) > 0, lit(False))


def annuity_factor(rate: Column, periods: Column) -> Column:
    """Return the future value of an ordinary annuity that pays 1 at the end of each period.

    `expm1` and `log1p` avoid the precision loss of `(1 + rate) ** periods - 1` for rates near 0.
    """
    return (
        when(rate == 0, periods)
        .when(F.abs(rate) < 1e-4, expm1(periods * log1p(rate)) / rate)
        .otherwise((F.pow(1 + rate, periods) - 1) / rate)
    )


def future_value(
    principal: Column, rate: Column, contribution: Column, periods: Column
) -> Column:
    """Compound `principal` at `rate` in closed form, adding `contribution` after each period."""
    return principal * F.pow(1 + rate, periods) + contribution * annuity_factor(
        rate, periods
    )
