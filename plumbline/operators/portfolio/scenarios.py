"""Stress tests: portfolio profit and loss (P&L) under shocks to asset classes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    exists,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    try_element_at,
    zip_with,
)

from plumbline.functions.numeric import (
    array_sum,
    nan_to_null,
    null_to_zero,
    approx_percentiles,
)
from plumbline.functions.text import fill, format_percent
from plumbline.operators.portfolio.policies import (
    asset_class_field,
    build_portfolio_book,
)

# The shock for this class is the fallback for any asset class that a scenario doesn't list.
DEFAULT_CLASS = "default"

STRESS_MESSAGE = "In the {scenario} scenario this portfolio would lose over {limit}."

# Prevents floating-point error from triggering an alert when a uniform shock equals the limit.
_FLOAT_TOLERANCE = 1e-12


def shock_impact(entries_col: str, amount_field: str, scenario: Column) -> Column:
    """Sum each entry's amount multiplied by the scenario's shock to its asset class."""

    def entry_impact(entry: Column) -> Column:
        class_shock = asset_class_field(
            scenario["shocks"], entry["asset_class"], "shock"
        )
        default_shock = asset_class_field(
            scenario["shocks"], lit(DEFAULT_CLASS), "shock"
        )
        return nan_to_null(entry[amount_field]) * coalesce(class_shock, default_shock)

    return array_sum(transform(entries_col, entry_impact))


def scenario_pnls() -> Column:
    """Return the P&L per scenario in document order. Requires `build_portfolio_book` columns."""
    return transform(
        "stress_tests", lambda scenario: shock_impact("classes", "value", scenario)
    )


def stress_results() -> Column:
    """Return an array of `(scenario, description, pnl, pnl_pct)`.

    Requires `build_portfolio_book` columns.
    """
    return zip_with(
        "stress_tests",
        scenario_pnls(),
        lambda scenario, pnl: struct(
            scenario["scenario"].alias("scenario"),
            coalesce(scenario["description"], lit("")).alias("description"),
            pnl.alias("pnl"),
            null_to_zero(try_divide(pnl, "total_value")).alias("pnl_pct"),
        ),
    )


def stress_tests(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute each portfolio's P&L under each scenario in its document."""
    return build_portfolio_book(holdings, portfolios).select(
        "portfolio_id", inline(stress_results())
    )


def build_stress_alerts(
    holdings: DataFrame, portfolios: DataFrame, max_loss: float = 0.15
) -> DataFrame:
    """Build a push notification for each portfolio whose worst relative loss exceeds `max_loss`.

    Ties between scenarios are broken by document order.
    """
    pnls = col("results.pnl")
    worst_result = try_element_at(
        "results", array_position(pnls, array_min(pnls)).cast("int")
    )
    message = fill(STRESS_MESSAGE, limit=format_percent(lit(max_loss), 0))
    return (
        build_portfolio_book(holdings, portfolios)
        .filter(col("total_value") > 0)
        .withColumn("results", stress_results())
        .select("portfolio_id", "user_id", inline(array(worst_result)))
        .filter(col("pnl_pct") < -max_loss - _FLOAT_TOLERANCE)
        .select(
            "portfolio_id",
            "user_id",
            "scenario",
            "pnl",
            "pnl_pct",
            message.alias("message"),
        )
    )


def compare_rebalanced_stress_results(
    holdings: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Compare each scenario's P&L under the current and target allocations."""
    has_target = exists(
        "policy_targets.target_weight", lambda w: nan_to_null(w).isNotNull()
    )

    def compare_pnl(scenario: Column) -> Column:
        pnl_at_target = col("total_value") * shock_impact(
            "policy_targets", "target_weight", scenario
        )
        return struct(
            scenario["scenario"].alias("scenario"),
            shock_impact("classes", "value", scenario).alias("pnl_held"),
            pnl_at_target.alias("pnl_at_target"),
        )

    book = build_portfolio_book(holdings, portfolios.filter(has_target))
    return book.select("portfolio_id", inline(transform("stress_tests", compare_pnl)))


def compute_stress_loss_percentiles(
    holdings: DataFrame, portfolios: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Aggregate stress results across all portfolios by scenario and risk tolerance.

    Percentiles of relative loss are approximated with a mergeable sketch; the rank error is at
    most `1 / accuracy` of the group size.
    """
    risk_tolerance = coalesce("user_profile.risk_tolerance", lit("unknown"))
    return (
        build_portfolio_book(holdings, portfolios)
        .select(risk_tolerance.alias("risk_tolerance"), inline(stress_results()))
        .groupBy("scenario", "risk_tolerance")
        .agg(
            count("*").alias("n_portfolios"),
            F.sum("pnl").alias("total_pnl"),
            *approx_percentiles("pnl_pct", [5, 50, 95], accuracy),
        )
    )
