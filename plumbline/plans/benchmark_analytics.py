"""Batch jobs that publish benchmark reports and dashboards from the six market tables."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from plumbline.operators.benchmarks import dashboards
from plumbline.operators.benchmarks.attribution import build_attribution_fact
from plumbline.operators.benchmarks.composition import get_latest_constituents
from plumbline.operators.benchmarks.fundamentals import compute_weighted_fundamentals
from plumbline.operators.benchmarks.performance import (
    build_benchmark_overview,
    compute_fx_normalized_returns,
    compute_monthly_drawdowns,
)
from plumbline.operators.benchmarks.quality import (
    compute_benchmark_freshness,
    build_data_health_dashboard,
    run_data_quality_checks,
)
from plumbline.session import reliable_checkpoint, run_concurrently, create_config_df
from plumbline.sinks.dated import publish_tables
from plumbline.sinks.exports import export_table
from plumbline.sources.schemas import MARKET_TABLES
from plumbline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_benchmark_analytics(
    warehouse: Warehouse, as_of: date, output_dir: str
) -> dict[str, DataFrame]:
    """Publish the seven reports and a `catalog` of the input tables.

    Data quality checks run first. Any issues are published and logged but do not fail the job.
    Returns the published reports, keyed by name.
    """
    inputs = {spec.name: warehouse.table(spec.name) for spec in MARKET_TABLES}
    master = inputs["benchmark_master"]
    constituents = inputs["benchmark_constituents"]
    returns = inputs["benchmark_returns"]
    usd_returns = inputs["benchmark_returns_fx"]
    fundamentals = inputs["constituent_fundamentals"]
    publish = partial(publish_tables, output_dir, as_of)

    checks = publish(
        data_quality_checks=run_data_quality_checks(
            constituents, usd_returns, fundamentals, as_of
        ),
        catalog=build_table_catalog(warehouse),
    )["data_quality_checks"]
    for check in checks.filter("issue_count > 0").collect():
        log.warning("%s: %d rows as of %s", check.check_name, check.issue_count, as_of)

    # Skip sorting, since published tables do not guarantee row order.
    reports = publish(
        benchmark_freshness=compute_benchmark_freshness(returns, ordered=False),
        fx_normalized_returns=compute_fx_normalized_returns(
            returns, master, as_of, ordered=False
        ),
        monthly_drawdowns=compute_monthly_drawdowns(usd_returns, ordered=False),
        latest_constituents=get_latest_constituents(
            constituents, master, ordered=False
        ),
        weighted_fundamentals=compute_weighted_fundamentals(
            constituents, fundamentals, master, ordered=False
        ),
        attribution_fact=build_attribution_fact(
            usd_returns, constituents, fundamentals, master, as_of
        ),
    )
    return reports | {"data_quality_checks": checks}


def build_table_catalog(warehouse: Warehouse) -> DataFrame:
    """Build a catalog of each market table's location and declared grain, primary key and schema."""
    entries = [
        {
            "table_name": spec.name,
            "location": ":".join(warehouse.locate(spec.name)),
            "description": spec.description,
            "grain": spec.grain,
            "primary_key": list(spec.key),
            "columns": [
                {"name": field.name, "data_type": field.dataType.simpleString()}
                for field in spec.schema
            ],
        }
        for spec in MARKET_TABLES
    ]
    return create_config_df(warehouse.spark, entries)


def publish_overview(warehouse: Warehouse, as_of: date, output_dir: str) -> DataFrame:
    """Export the overview dashboard as JSON and CSV, and return the JSON export.

    CSV does not support nested types, so only the JSON includes `drawdown_series`.
    """
    inputs = warehouse.tables(
        "benchmark_master", "benchmark_returns_fx", "prices_snapshots"
    )
    overview = reliable_checkpoint(build_benchmark_overview(*inputs, as_of))
    flat = overview.drop("drawdown_series")
    return _export_json_and_csv(overview, flat, output_dir, "benchmark_overview")


def publish_composition(
    warehouse: Warehouse, as_of: date, output_dir: str
) -> DataFrame:
    """Export the composition dashboard with the latest constituents, regardless of `as_of`."""
    inputs = warehouse.tables("benchmark_constituents", "benchmark_master")
    return _export_feed(
        dashboards.build_composition_feed(*inputs), output_dir, "benchmark_composition"
    )


def publish_valuation(warehouse: Warehouse, as_of: date, output_dir: str) -> DataFrame:
    """Export the valuation dashboard with all rebalances, regardless of `as_of`."""
    table_names = (
        "benchmark_constituents",
        "constituent_fundamentals",
        "benchmark_master",
    )
    feed = dashboards.build_valuation_feed(*warehouse.tables(*table_names))
    return _export_feed(feed, output_dir, "benchmark_valuation")


def publish_attribution(
    warehouse: Warehouse, as_of: date, output_dir: str
) -> DataFrame:
    """Export the attribution dashboard for all months up to `as_of`."""
    inputs = warehouse.tables(
        "benchmark_constituents",
        "prices_snapshots",
        "constituent_fundamentals",
        "benchmark_master",
    )
    feed = dashboards.build_attribution_feed(*inputs, as_of)
    return _export_feed(feed, output_dir, "benchmark_attribution")


def _export_feed(feed: DataFrame, output_dir: str, name: str) -> DataFrame:
    feed = reliable_checkpoint(feed)
    return _export_json_and_csv(feed, dashboards.flatten_feed(feed), output_dir, name)


def _export_json_and_csv(
    nested: DataFrame, flat: DataFrame, output_dir: str, name: str
) -> DataFrame:
    """Write `nested` as JSON and `flat` as CSV, and return the JSON read back as a DataFrame."""
    exports = [
        partial(export_table, nested, output_dir, name, "json"),
        partial(export_table, flat, output_dir, name, "csv"),
    ]
    return run_concurrently(nested.sparkSession, exports)[0]


def publish_health_board(
    warehouse: Warehouse, as_of: date, output_dir: str
) -> DataFrame:
    """Export the data health dashboard as JSON."""
    inputs = warehouse.tables(
        "benchmark_master",
        "benchmark_returns",
        "benchmark_returns_fx",
        "benchmark_constituents",
    )
    return export_table(
        build_data_health_dashboard(*inputs, as_of),
        output_dir,
        "data_health_board",
        "json",
    )
