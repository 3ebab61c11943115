"""Run the household review for all portfolios in a single job.

Writes four tables under the output directory, each partitioned by `as_of`: `snapshots`,
`holdings`, `actions` and `statements`. Statements are stored as rows, because one file per
portfolio would create millions of small files. Use `write_statement_files` to export a subset.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from plumbline.operators.portfolio.snapshots import (
    build_portfolio_snapshots,
    build_snapshot_actions,
    build_snapshot_holdings,
)
from plumbline.operators.portfolio.statements import render_portfolio_statements
from plumbline.operators.portfolio.valuation import with_position_value, value_holdings
from plumbline.sinks.dated import publish_tables
from plumbline.sinks.files import StorageDirectory
from plumbline.sources.warehouse import Warehouse


def run_portfolio_review(
    warehouse: Warehouse,
    as_of: date,
    output_dir: str,
    with_weights: bool = False,
    negligible: float = 0.0,
) -> dict[str, DataFrame]:
    """Compute the valuation, stress tests, projections and action plan for every portfolio.

    `with_weights` adds each holding's weight, which requires a shuffle of all holdings. Totals
    within `negligible` of 0 are treated as 0. Returns the written tables by name.
    """
    holdings, portfolios = warehouse.tables("holdings", "portfolios")
    publish = partial(publish_tables, output_dir, as_of)
    published = publish(
        snapshots=build_portfolio_snapshots(holdings, portfolios, as_of, negligible)
    )
    # The written snapshots contain every portfolio-level metric, so reuse them to avoid recomputing.
    snapshots = published["snapshots"]
    valued_df = (
        value_holdings(holdings, totals=snapshots)
        if with_weights
        else with_position_value(holdings)
    )
    return published | publish(
        holdings=build_snapshot_holdings(valued_df, as_of),
        actions=build_snapshot_actions(snapshots),
        statements=render_portfolio_statements(snapshots),
    )


def publish_snapshots(warehouse: Warehouse, as_of: date, output_dir: str) -> DataFrame:
    """Write only the snapshots."""
    snapshots = build_portfolio_snapshots(
        *warehouse.tables("holdings", "portfolios"), as_of
    )
    return publish_tables(output_dir, as_of, snapshots=snapshots)["snapshots"]


def publish_statements(warehouse: Warehouse, as_of: date, output_dir: str) -> DataFrame:
    """Write only the statements."""
    snapshots = build_portfolio_snapshots(
        *warehouse.tables("holdings", "portfolios"), as_of
    )
    statements = render_portfolio_statements(snapshots)
    return publish_tables(output_dir, as_of, statements=statements)["statements"]


def write_statement_files(statements: DataFrame, as_of: date, output_dir: str) -> None:
    """Write each statement to `reports/portfolios/<date>/portfolio_id=<id>` from the executors."""
    directory = StorageDirectory(
        statements.sparkSession, f"{output_dir}/reports/portfolios"
    )
    staging_dir = directory.new_draft()
    writer = statements.select("portfolio_id", "statement").write.partitionBy(
        "portfolio_id"
    )
    writer.text(directory.path(staging_dir))
    directory.swap_in(staging_dir, str(as_of))
