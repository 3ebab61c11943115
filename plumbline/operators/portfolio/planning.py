"""Growth projections and savings goals.

Assumes fixed weights, a monthly return of one twelfth of the expected annual return, and
contributions made at the end of each month, after growth is applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    log1p,
    rint,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from plumbline.functions.numeric import (
    MONTHS_PER_YEAR,
    annuity_factor,
    array_sum,
    future_value,
    null_to_zero,
)
from plumbline.operators.portfolio.policies import (
    action_setting,
    asset_class_field,
    build_portfolio_book,
)

PROJECTION_MONTHS = 12


def with_growth_terms(book: DataFrame) -> DataFrame:
    """Add the monthly `rate` and `contribution` to the output of `build_portfolio_book`."""

    def expected_annual_gain(allocation: Column) -> Column:
        return allocation["value"] * asset_class_field(
            "expected_returns", allocation["asset_class"], "annual_return"
        )

    annual_gain = array_sum(transform("classes", expected_annual_gain))
    return book.withColumns(
        {
            "rate": null_to_zero(
                try_divide(annual_gain, MONTHS_PER_YEAR * col("total_value"))
            ),
            "contribution": action_setting("monthly_contribution", 0.0),
        }
    )


def value_after(months: Column) -> Column:
    """Return the projected portfolio value after `months`. Requires `with_growth_terms` columns."""
    return future_value(col("total_value"), col("rate"), col("contribution"), months)


def month_sequence(months: int) -> Column:
    """Return the array 1 to `months`. Unlike a plain `sequence(1, 0)`, it is empty for 0."""
    return F.slice(sequence(lit(1), lit(months).cast("bigint")), 1, max(months, 0))


def growth_projection(months: int = PROJECTION_MONTHS) -> Column:
    """Return an array of `(month, projected_value)`. Requires `with_growth_terms` columns."""
    return transform(
        month_sequence(months),
        lambda month: struct(
            month.alias("month"), value_after(month).alias("projected_value")
        ),
    )


def project_growth(
    holdings: DataFrame, portfolios: DataFrame, months: int = PROJECTION_MONTHS
) -> DataFrame:
    """Project each portfolio's month-end value for the next `months` months."""
    return (
        with_growth_terms(build_portfolio_book(holdings, portfolios))
        .withColumn("month", explode(month_sequence(months)))
        .select(
            "portfolio_id", "month", value_after(col("month")).alias("projected_value")
        )
    )


def track_goals(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute the month each goal is reached within its horizon and the minimum contribution needed.

    Results are null when long and short positions push the absolute monthly rate to 100% or more.
    """
    years = col("user_profile.investment_horizon_years")
    goal = col("goal_amount")
    initial_value = col("total_value")
    rate = col("rate")
    horizon = col("horizon_months")
    shortfall = goal - initial_value * F.pow(1 + rate, horizon)
    metrics = {
        "final_value": value_after(horizon),
        "goal_month": when(col("reached_in") <= horizon, col("reached_in")),
        "required_contribution": when(
            shortfall > 0, try_divide(shortfall, annuity_factor(rate, horizon))
        ).otherwise(0.0),
    }
    return (
        with_growth_terms(build_portfolio_book(holdings, portfolios))
        .filter((goal > 0) & (years > 0))
        .withColumn("horizon_months", years.cast("bigint") * MONTHS_PER_YEAR)
        .withColumn("nearest_month", rint(_months_to_goal(goal)).try_cast("bigint"))
        .withColumn(
            "reached_in", _first_month_reaching_goal(goal, col("nearest_month"))
        )
        .select(
            "portfolio_id",
            horizon,
            *(
                when(F.abs(rate) < 1, metric).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )


def _months_to_goal(goal: Column) -> Column:
    """Solve the future value formula for fractional months; null or negative if unreachable."""
    initial_value = col("total_value")
    rate = col("rate")
    first_month_change = initial_value * rate + col("contribution")
    linear_months = try_divide(goal - initial_value, first_month_change)
    return when(rate == 0, linear_months).otherwise(
        try_divide(log1p(linear_months * rate), log1p(rate))
    )


def _first_month_reaching_goal(goal: Column, nearest_month: Column) -> Column:
    """Return the first whole month in which the goal is met.

    The value is monotonic in time, so only the months adjacent to the exact solution need checking.
    """
    return (
        when(col("total_value") >= goal, 0)
        .when(nearest_month < 0, None)
        .when(value_after(nearest_month) >= goal, nearest_month)
        .when(value_after(nearest_month + 1) >= goal, nearest_month + 1)
    )
