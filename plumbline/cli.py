"""Run a job from the command line: `python -m plumbline <job> --input ... --output ...`."""

import argparse
import logging
from collections.abc import Mapping
from datetime import date
from functools import partial
from pathlib import Path

import yaml
from pyspark.sql import SparkSession

from plumbline.plans import (
    benchmark_analytics,
    end_to_end,
    household_loads,
    market_loads,
    portfolio_review,
    publications,
)
from plumbline.plans.allocation_proposals import run_saa_proposals
from plumbline.plans.gated_publishing import publish_gated_returns
from plumbline.plans.household_documents import review_household_documents
from plumbline.plans.research import CADENCES, backfill_research, run_research
from plumbline.plans.risk_metrics import run_risk_metrics
from plumbline.plans.series_store import publish_index_levels, refresh_return_feeds
from plumbline.session import session_builder, materialize
from plumbline.settings import ResearchSettings
from plumbline.sinks.files import resolve_path
from plumbline.sources.documents import build_household_tables, build_universe_table
from plumbline.sources.remote import RemoteWarehouse, fetch_returns
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming import actions, portfolios, returns, silence

# Jobs that take `(warehouse, as_of, output_dir)`.
DASHBOARDS = {
    "benchmark-overview": benchmark_analytics.publish_overview,
    "benchmark-composition": benchmark_analytics.publish_composition,
    "benchmark-valuation": benchmark_analytics.publish_valuation,
    "benchmark-attribution": benchmark_analytics.publish_attribution,
    "health-board": benchmark_analytics.publish_health_board,
}
DATED_JOBS = {
    **DASHBOARDS,
    "portfolio-review": portfolio_review.run_portfolio_review,
    "benchmark-analytics": benchmark_analytics.run_benchmark_analytics,
    "risk-metrics": run_risk_metrics,
    "saa-proposals": run_saa_proposals,
    "gated-returns": publish_gated_returns,
    "household-documents": review_household_documents,
    "tax-lots": publications.publish_tax_lots,
    "orders": publications.publish_orders,
    "feed-breaks": publications.publish_feed_breaks,
    "nearest-benchmarks": publications.publish_nearest_benchmarks,
    "signal-significance": publications.publish_signal_significance,
    "active-management": publications.publish_active_management,
    "merged-research": end_to_end.run_research_on_merged_returns,
    "merged-review": end_to_end.review_merged_book,
    "standardize-return-files": market_loads.standardize_return_files,
    "load-broker-holdings": household_loads.load_broker_holdings,
    "merge-action-queue": household_loads.merge_action_queue,
}

# Jobs that take `(warehouse, output_dir)`.
TABLE_JOBS = {
    "merge-return-files": market_loads.merge_return_files,
    "merge-price-revisions": market_loads.merge_price_revisions,
    "build-usd-returns": market_loads.build_usd_returns,
    "index-levels": publish_index_levels,
    "refresh-series-store": refresh_return_feeds,
    "merge-broker-holdings": household_loads.merge_broker_holdings,
}

STREAMS = {
    job.name: job
    for job in (
        returns.UsdReturnsStream,
        returns.MonthlyReturnsStream,
        returns.ExtremeReturnAlertsStream,
        returns.UniverseCoverageStream,
        returns.FeedFreshnessStream,
        silence.SilenceAlertsStream,
        portfolios.PortfolioTilesStream,
        portfolios.RebalanceNudgesStream,
        portfolios.BrokerImportReviewsStream,
        actions.ActionQueueStream,
        actions.ActionResponsesStream,
    )
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_job(
        name: str, description: str, dated: bool = False
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(name, help=description.splitlines()[0])
        job.add_argument(
            "--input", help="folder of <table>.parquet inputs (default: the catalog)"
        )
        job.add_argument("--output", required=True, help="folder to publish into")
        job.add_argument("--settings", type=Path, help="YAML or JSON settings file")
        job.add_argument(
            "--household",
            type=Path,
            action="append",
            help="YAML or JSON portfolio document, instead of the holdings and portfolios tables",
        )
        if dated:
            job.add_argument("--as-of", type=date.fromisoformat, default=date.today())
        return job

    runs = [
        add_job(cadence, f"Do the {cadence} research run.", dated=True)
        for cadence in CADENCES
    ]
    backfill = add_job(
        "backfill", "Do the scheduled research runs that haven't finished."
    )
    backfill.add_argument("--start", type=date.fromisoformat, required=True)
    backfill.add_argument("--end", type=date.fromisoformat, required=True)
    backfill.add_argument("--cadences", nargs="+", choices=CADENCES, default=CADENCES)
    parser.set_defaults(remote_returns=False)
    for job in (*runs, backfill):
        job.add_argument(
            "--remote-returns",
            action="store_true",
            help="fetch returns from the remote warehouse",
        )
    for name, job_func in (DATED_JOBS | TABLE_JOBS).items():
        add_job(name, job_func.__doc__, dated=name in DATED_JOBS)
    stream = add_job("stream", "Keep a table current as rows arrive.")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute' (default: catch up, then stop)"
    )
    return parser


def load_yaml(path: Path) -> dict:
    return yaml.safe_load(path.read_text("utf-8")) or {}


def open_warehouse(
    spark: SparkSession, options: argparse.Namespace, settings: Mapping
) -> Warehouse:
    frames = {}
    if "universe" in settings:
        frames["benchmark_universe"] = build_universe_table(spark, settings["universe"])
    if options.household:
        frames |= build_household_tables(
            spark, [load_yaml(path) for path in options.household]
        )
    remote = RemoteWarehouse(**settings.get("remote", {})).with_environment()
    warehouse_config = settings.get("warehouse", {})
    make_warehouse = partial(
        Warehouse, spark, options.input, remote=remote, **warehouse_config
    )
    if options.remote_returns:
        universe = make_warehouse(frames=frames).table("benchmark_universe")
        end_date = options.end if options.job == "backfill" else options.as_of
        # Several steps read the returns, so materialize them to query the database only once.
        frames["benchmark_returns"] = materialize(
            fetch_returns(remote, universe, end_date)
        )
    return make_warehouse(frames=frames)


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = load_yaml(options.settings) if options.settings else {}
    research = ResearchSettings.from_mapping(settings.get("research", {}))
    warehouse = open_warehouse(spark, options, settings)
    output_dir = options.output
    if options.job in DASHBOARDS and (
        location := settings.get("dashboards", {}).get(options.job)
    ):
        output_dir = resolve_path(output_dir, location)
    settings_by_job = {
        "risk-metrics": [research.risk],
        "merged-research": [research],
        "saa-proposals": [research.allocation],
        "gated-returns": [research.gate],
        "signal-significance": [research.timing],
    }
    extra_args = settings_by_job.get(options.job, [])

    if options.job in CADENCES:
        run_research(warehouse, options.job, options.as_of, output_dir, research)
    elif options.job == "backfill":
        date_range = (options.start, options.end)
        backfill_research(
            warehouse, options.cadences, *date_range, output_dir, research
        )
    elif options.job == "stream":
        stream = STREAMS[options.name](warehouse, output_dir)
        stream.start(options.interval).awaitTermination()
    elif options.job == "portfolio-review" and options.household:
        review = portfolio_review.run_portfolio_review(
            warehouse, options.as_of, output_dir
        )
        portfolio_review.write_statement_files(
            review["statements"], options.as_of, output_dir
        )
    elif options.job in DATED_JOBS:
        DATED_JOBS[options.job](warehouse, options.as_of, output_dir, *extra_args)
    else:
        TABLE_JOBS[options.job](warehouse, output_dir)


def main() -> None:
    options = build_parser().parse_args()
    logging.basicConfig(level=logging.WARNING)
    with session_builder(f"plumbline {options.job}").getOrCreate() as spark:
        run_job(spark, options)
