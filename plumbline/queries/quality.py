"""Report queries for market data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.benchmarks import audits, break_causes, breaks, quality
from plumbline.operators.research import coverage
from plumbline.operators.returns import current_returns, current_usd_returns
from plumbline.plans.benchmark_analytics import publish_health_board
from plumbline.queries import DEFAULT_AS_OF
from plumbline.session import create_scratch_dir, materialize
from plumbline.sources.warehouse import Warehouse


def benchmark_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark's latest date and row count."""
    return quality.compute_benchmark_freshness(
        Warehouse(spark, data_dir).table("benchmark_returns")
    )


def data_quality_checks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count invalid weights, extreme returns and stale fundamentals."""
    inputs = Warehouse(spark, data_dir).tables(
        "benchmark_constituents", "benchmark_returns_fx", "constituent_fundamentals"
    )
    return quality.run_data_quality_checks(*inputs, as_of)


def data_health_board(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the data health dashboard, with one row per benchmark."""
    return publish_health_board(
        Warehouse(spark, data_dir), as_of, create_scratch_dir(spark, "health")
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting keys in the six market data tables."""
    return quality.count_key_violations(
        Warehouse(spark, data_dir).market_tables(keep_nan=True)
    )


def recency_check(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Check each universe member's data lag against its asset class's staleness threshold."""
    inputs = Warehouse(spark, data_dir).tables(
        "benchmark_universe", "benchmark_returns"
    )
    return coverage.check_recency(*inputs, as_of)


def feed_gaps(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find ranges of missing trading days in each universe member's history."""
    inputs = Warehouse(spark, data_dir).tables(
        "benchmark_universe", "benchmark_returns"
    )
    return coverage.find_feed_gaps(*inputs, as_of)


def constituent_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each constituent list for invalid weights, missing prices, gaps and overlaps."""
    inputs = Warehouse(spark, data_dir).tables(
        "benchmark_constituents", "prices_snapshots"
    )
    return quality.audit_constituent_lists(*inputs)


def price_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each ticker for invalid closing prices, extreme returns and frozen prices."""
    return audits.audit_price_feed(Warehouse(spark, data_dir).table("prices_snapshots"))


def usd_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the local-currency and USD return feeds."""
    inputs = Warehouse(spark, data_dir).tables(
        "benchmark_returns", "benchmark_returns_fx"
    )
    return audits.reconcile_usd_feed(*inputs)


def vendor_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how vendor revisions changed monthly returns after their initial publication."""
    return audits.compute_vendor_revision_impact(
        Warehouse(spark, data_dir).table("benchmark_returns")
    )


def return_feed_breaks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Segment each benchmark's history at structural breaks in the scale of its returns."""
    feed = Warehouse(spark, data_dir).table("benchmark_returns")
    return breaks.detect_return_feed_breaks(current_returns(feed, as_of))


def feed_break_causes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each structural break as a feed error, a market event or a regime change."""
    return break_causes.break_causes(*_load_segments_and_feeds(spark, data_dir, as_of))


def repaired_returns(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Repair the return feed by rescaling values quoted in percent and masking frozen segments."""
    return break_causes.repair_returns(
        *_load_segments_and_feeds(spark, data_dir, as_of)
    )


def _load_segments_and_feeds(
    spark: SparkSession, data_dir: str, as_of: date
) -> list[DataFrame]:
    local_feed, usd_feed = Warehouse(spark, data_dir).tables(
        "benchmark_returns", "benchmark_returns_fx"
    )
    daily_returns = materialize(current_returns(local_feed, as_of))
    return [
        materialize(breaks.detect_return_feed_breaks(daily_returns)),
        daily_returns,
        current_usd_returns(usd_feed, as_of),
    ]
