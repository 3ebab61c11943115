"""End-to-end jobs that merge raw deliveries into tables and publish analytics from them.

The jobs are idempotent: loads apply each delivery exactly once, and analytics overwrite only their
own as-of date. An interrupted job can safely be rerun from the start.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.portfolio.imports import QUANTITY_TOLERANCE
from plumbline.operators.portfolio.marking import (
    get_last_two_closes,
    mark_to_market,
    build_portfolio_tiles,
)
from plumbline.operators.prices import get_usd_closes_from_merged
from plumbline.plans.household_loads import merge_broker_holdings
from plumbline.plans.market_loads import merge_price_revisions, merge_return_files
from plumbline.plans.portfolio_review import run_portfolio_review
from plumbline.plans.research import ResearchOutputs, run_research
from plumbline.session import run_concurrently, materialize
from plumbline.settings import ResearchSettings
from plumbline.sinks.dated import publish_tables
from plumbline.sources.warehouse import TableLocation, Warehouse


def review_merged_book(
    warehouse: Warehouse, as_of: date, output_dir: str
) -> dict[str, DataFrame]:
    """Merge broker imports and vendor prices, then run the portfolio review on the merged tables.

    Publishes the review tables, with a `weight` column on holdings, and a `tiles` table. `tiles`
    values each portfolio at the latest valid prices and includes the `weight_sum` of its published
    holdings. Returns the published tables, keyed by name.
    """
    load_tasks = [
        partial(merge_broker_holdings, warehouse, output_dir),
        partial(merge_price_revisions, warehouse, output_dir),
    ]
    run_concurrently(warehouse.spark, load_tasks)
    merged_warehouse = warehouse.with_locations(
        holdings=TableLocation("positions", f"{output_dir}/positions"),
        prices_snapshots=TableLocation("merged", f"{output_dir}/prices"),
    )
    holdings, prices = merged_warehouse.tables("holdings", "prices_snapshots")
    review_warehouse = merged_warehouse.with_frames(holdings=holdings)

    options = {"with_weights": True, "negligible": QUANTITY_TOLERANCE}
    review_task = partial(
        run_portfolio_review, review_warehouse, as_of, output_dir, **options
    )
    closes_task = partial(
        materialize, get_last_two_closes(get_usd_closes_from_merged(prices))
    )
    review_tables, closes = run_concurrently(
        warehouse.spark, [review_task, closes_task]
    )
    # Reprice the published holdings and sum their weights in a single pass.
    marked_holdings = mark_to_market(review_tables["holdings"], closes)
    tiles = build_portfolio_tiles(marked_holdings, F.sum("weight").alias("weight_sum"))
    return review_tables | publish_tables(output_dir, as_of, tiles=tiles)


def run_research_on_merged_returns(
    warehouse: Warehouse,
    as_of: date,
    output_dir: str,
    settings: ResearchSettings = ResearchSettings(),
) -> ResearchOutputs:
    """Merge vendor files into the return history, then run the daily research job on it."""
    merge_return_files(warehouse, output_dir)
    history_location = TableLocation("merged", f"{output_dir}/return_history")
    merged_warehouse = warehouse.with_locations(benchmark_returns=history_location)
    return run_research(merged_warehouse, "daily", as_of, output_dir, settings)
