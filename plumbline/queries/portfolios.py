"""Report queries for household portfolios."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from plumbline.operators.portfolio import (
    actions,
    crossing,
    exposure,
    marking,
    orders,
    planning,
    policies,
    scenarios,
    snapshots,
    valuation,
    value_at_risk,
)
from plumbline.operators.portfolio.imports import get_latest_imports
from plumbline.plans import end_to_end, household_documents, portfolio_review
from plumbline.plans.household_loads import positions_table
from plumbline.queries import DEFAULT_AS_OF
from plumbline.session import create_scratch_dir, materialize
from plumbline.sources.household_documents import OK
from plumbline.sources.warehouse import Warehouse


def _read_holdings_and_portfolios(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return Warehouse(spark, data_dir).tables("holdings", "portfolios")


def portfolio_review_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the full portfolio review pipeline and return summary metrics per portfolio."""
    output_dir = create_scratch_dir(spark, "portfolio-review")
    outputs = portfolio_review.run_portfolio_review(
        Warehouse(spark, data_dir), as_of, output_dir
    )
    return snapshots.summarize_snapshots(outputs["snapshots"])


def merged_book_review_run(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 10)
) -> DataFrame:
    """Merge imports and prices, review the result and return summary metrics per portfolio."""
    output_dir = create_scratch_dir(spark, "merged-review")
    join_key = "portfolio_id"
    outputs = end_to_end.review_merged_book(
        Warehouse(spark, data_dir), as_of, output_dir
    )
    latest_imports = get_latest_imports(positions_table(spark, output_dir).imported())
    base_cols = [
        "as_of",
        join_key,
        "user_id",
        "import_id",
        "n_positions",
        "total_value",
        "weight_sum",
    ]
    metric_cols = [
        "herfindahl_index",
        "worst_pnl",
        "projected_value",
        "n_actions",
        "market_value",
    ]
    return (
        snapshots.summarize_snapshots(outputs["snapshots"])
        .join(outputs["tiles"].select(join_key, "weight_sum", "market_value"), join_key)
        .join(latest_imports, join_key, "left")
        .select(*base_cols, *metric_cols)
    )


def household_documents_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Review raw household documents and return each document's status and summary metrics."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = create_scratch_dir(spark, "documents")
    outputs = household_documents.review_household_documents(
        warehouse, as_of, output_dir
    )
    first_action = get("actions.message", 0).alias("first_action")
    reviewed = snapshots.summarize_snapshots(outputs["snapshots"], first_action)
    id_cols = ["as_of", "portfolio_id", "user_id"]
    quarantined = outputs["quarantined_documents"].select(
        *id_cols, col("reason").alias("status")
    )
    return quarantined.unionByName(
        reviewed.withColumn("status", lit(OK)), allowMissingColumns=True
    )


def portfolio_snapshots(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write a nested snapshot per portfolio and return the snapshots flattened into rows."""
    output_dir = create_scratch_dir(spark, "snapshots")
    published = portfolio_review.publish_snapshots(
        Warehouse(spark, data_dir), as_of, output_dir
    )
    return snapshots.flatten_snapshots(published)


def portfolio_statements(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write a Markdown statement for each portfolio."""
    output_dir = create_scratch_dir(spark, "statements")
    return portfolio_review.publish_statements(
        Warehouse(spark, data_dir), as_of, output_dir
    )


def load_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load holdings with the declared schema, reading missing numeric values as null."""
    return Warehouse(spark, data_dir).table("holdings")


def explode_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode policy targets, expected returns and shocks into one long-format table."""
    return policies.explode_policies(Warehouse(spark, data_dir).table("portfolios"))


def value_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's value and portfolio weight."""
    return valuation.value_holdings(load_holdings(spark, data_dir)).select(
        "holding_id",
        "portfolio_id",
        "symbol",
        "asset_class",
        "value",
        "total_value",
        "weight",
    )


def asset_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's value and weight by asset class."""
    return valuation.compute_asset_allocation(load_holdings(spark, data_dir))


def user_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's value and weight by asset class across all their portfolios."""
    return valuation.compute_user_allocation(
        *_read_holdings_and_portfolios(spark, data_dir)
    )


def top_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's five largest positions."""
    return valuation.get_top_positions(load_holdings(spark, data_dir))


def herfindahl_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's Herfindahl concentration index."""
    return valuation.herfindahl_index(load_holdings(spark, data_dir))


def factor_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's beta and duration exposure, overall and by theme."""
    return valuation.compute_factor_exposures(load_holdings(spark, data_dir))


def cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantity, average cost and unrealized P&L by portfolio and symbol."""
    return valuation.compute_cost_basis(load_holdings(spark, data_dir))


def stress_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's P&L under each of its stress scenarios."""
    return scenarios.stress_tests(*_read_holdings_and_portfolios(spark, data_dir))


def what_if_rebalanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stress test P&L at current weights with P&L at the policy's target weights."""
    return scenarios.compare_rebalanced_stress_results(
        *_read_holdings_and_portfolios(spark, data_dir)
    )


def stress_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a push notification for each portfolio whose worst-case scenario loss exceeds 15%."""
    return scenarios.build_stress_alerts(
        *_read_holdings_and_portfolios(spark, data_dir)
    )


def stress_loss_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of stress test results across all portfolios."""
    return scenarios.compute_stress_loss_percentiles(
        *_read_holdings_and_portfolios(spark, data_dir)
    )


def project_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each portfolio's expected value over the next twelve months."""
    return planning.project_growth(*_read_holdings_and_portfolios(spark, data_dir))


def goal_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the projected completion month and required contribution for each savings goal."""
    return planning.track_goals(*_read_holdings_and_portfolios(spark, data_dir))


def rebalance_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trades that rebalance each portfolio to its target weights."""
    return actions.build_rebalance_actions(
        *_read_holdings_and_portfolios(spark, data_dir)
    )


def concentration_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top positions that exceed their portfolio's concentration limit."""
    return actions.build_concentration_actions(
        *_read_holdings_and_portfolios(spark, data_dir)
    )


def action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered list of trades, concentration warnings and notes for each portfolio."""
    return actions.build_action_plan(*_read_holdings_and_portfolios(spark, data_dir))


def portfolio_daily_pnl(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each portfolio's market value and P&L for every trading day, month to date."""
    inputs = Warehouse(spark, data_dir).tables("holdings", "prices_snapshots")
    return marking.compute_portfolio_daily_pnl(*inputs, as_of.replace(day=1), as_of)


def portfolio_value_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each portfolio's one-day historical value at risk from a year of price returns."""
    inputs = Warehouse(spark, data_dir).tables("holdings", "prices_snapshots")
    return value_at_risk.compute_portfolio_value_at_risk(*inputs, as_of)


def fund_look_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's look-through sector exposure, including funds of funds."""
    inputs = Warehouse(spark, data_dir).tables(
        "holdings", "benchmark_constituents", "constituent_fundamentals"
    )
    return exposure.compute_look_through_exposure(*inputs)


def symbol_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of portfolios and users holding each symbol, with the value held."""
    return exposure.estimate_symbol_reach(
        *_read_holdings_and_portfolios(spark, data_dir)
    )


def whole_share_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert rebalancing actions into whole-share orders within each portfolio's limits."""
    return orders.build_whole_share_orders(
        *_read_holdings_and_portfolios(spark, data_dir)
    )


def block_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate whole-share orders by symbol, split into internally crossed and market shares."""
    return crossing.block_orders(whole_share_orders(spark, data_dir))


def crossed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate internally crossed shares to orders pro rata, leaving the rest for the market."""
    return crossing.crossed_orders(materialize(whole_share_orders(spark, data_dir)))
