"""Reports on benchmark performance, composition and attribution."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from plumbline.operators import prices
from plumbline.operators.benchmarks import (
    active_return,
    attribution,
    composition,
    factor_returns,
    fundamentals,
    levels,
    performance,
    targets,
)
from plumbline.operators.benchmarks.dashboards import flatten_feed
from plumbline.operators.relational import union_all
from plumbline.plans.benchmark_analytics import (
    publish_attribution,
    publish_composition,
    publish_overview,
    publish_valuation,
    run_benchmark_analytics,
)
from plumbline.plans.series_store import store_return_feeds
from plumbline.queries import DEFAULT_AS_OF
from plumbline.session import create_scratch_dir, create_config_df
from plumbline.sources.warehouse import Warehouse

MASTER = "benchmark_master"
RETURNS = "benchmark_returns"
USD_RETURNS = "benchmark_returns_fx"
CONSTITUENTS = "benchmark_constituents"
FUNDAMENTALS = "constituent_fundamentals"
PRICES = "prices_snapshots"


def benchmark_analytics_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the seven benchmark reports and return the row and benchmark counts of each."""
    output_dir = create_scratch_dir(spark, "benchmark-analytics")
    reports = run_benchmark_analytics(Warehouse(spark, data_dir), as_of, output_dir)
    combined_df = union_all(
        (
            report_df.withColumn("output", lit(name))
            for name, report_df in reports.items()
        ),
        fill_missing=True,
    )
    counts_df = combined_df.groupBy("output").agg(
        count("*").alias("n_rows"), count_distinct("benchmark_id").alias("n_benchmarks")
    )
    report_metadata = [
        {
            "as_of": as_of,
            "output": name,
            "by_benchmark": "benchmark_id" in report_df.columns,
        }
        for name, report_df in reports.items()
    ]
    return (
        create_config_df(spark, report_metadata)
        .join(counts_df, "output", "left")
        .fillna(0)
        .withColumn("n_benchmarks", when(col("by_benchmark"), col("n_benchmarks")))
        .select("as_of", "output", "n_rows", "n_benchmarks")
    )


def benchmark_overview_feed(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the overview dashboard: trailing returns, drawdowns and price trend."""
    output_dir = create_scratch_dir(spark, "overview")
    return publish_overview(Warehouse(spark, data_dir), as_of, output_dir).drop(
        "drawdown_series"
    )


def benchmark_composition_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the composition dashboard: top constituents, sector/country weights and drift."""
    output_dir = create_scratch_dir(spark, "composition")
    return flatten_feed(
        publish_composition(Warehouse(spark, data_dir), DEFAULT_AS_OF, output_dir)
    )


def benchmark_valuation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valuation dashboard: current weighted ratios and their trend."""
    output_dir = create_scratch_dir(spark, "valuation")
    return flatten_feed(
        publish_valuation(Warehouse(spark, data_dir), DEFAULT_AS_OF, output_dir)
    )


def benchmark_attribution_feed(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the attribution dashboard: monthly contributions by sector, country and style."""
    output_dir = create_scratch_dir(spark, "attribution")
    feed_df = flatten_feed(
        publish_attribution(Warehouse(spark, data_dir), as_of, output_dir)
    )
    key_cols = [
        "benchmark_id",
        "benchmark_name",
        "month",
        col("section").alias("dimension"),
        "bucket",
    ]
    return feed_df.select(*key_cols, "n_member_days", "contribution", "month_total")


def fx_normalized_returns(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the last 12 months of daily local and USD returns, with benchmark names."""
    inputs = Warehouse(spark, data_dir).tables(RETURNS, MASTER)
    return performance.compute_fx_normalized_returns(*inputs, as_of)


def monthly_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark's monthly drawdown from its running peak."""
    return performance.compute_monthly_drawdowns(
        Warehouse(spark, data_dir).table(USD_RETURNS)
    )


def drawdown_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark's maximum and current monthly drawdown."""
    return performance.drawdown_summary(monthly_drawdowns(spark, data_dir))


def drawdown_episodes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return every drawdown deeper than 5%, with its trough and recovery dates."""
    return performance.find_drawdown_episodes(
        Warehouse(spark, data_dir).table(USD_RETURNS), as_of
    )


def trailing_returns(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute USD returns over the trailing 1, 3, 6 and 12 months."""
    return performance.compute_trailing_returns(
        Warehouse(spark, data_dir).table(USD_RETURNS), as_of
    )


def price_returns(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute daily local and USD returns for every ticker and fund."""
    return prices.compute_price_returns(Warehouse(spark, data_dir).table(PRICES), as_of)


def price_vs_sma(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each ticker's latest price with its 20-day simple moving average."""
    return prices.compare_price_to_sma(Warehouse(spark, data_dir).table(PRICES), as_of)


def latest_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benchmark constituents on the latest rebalance date."""
    return composition.get_latest_constituents(
        *Warehouse(spark, data_dir).tables(CONSTITUENTS, MASTER)
    )


def top_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark's top ten constituents by weight."""
    return composition.get_top_constituents(
        *Warehouse(spark, data_dir).tables(CONSTITUENTS, MASTER)
    )


def composition_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weights by sector, by country and by both, for treemaps."""
    return composition.compute_composition_exposure(
        Warehouse(spark, data_dir).table(CONSTITUENTS)
    )


def sector_country_tilts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each benchmark's sector and country tilts relative to the broadest benchmark."""
    return composition.compute_sector_country_tilts(
        Warehouse(spark, data_dir).table(CONSTITUENTS)
    )


def constituent_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest constituent weights with those of the previous rebalance."""
    return composition.compute_constituent_drift(
        Warehouse(spark, data_dir).table(CONSTITUENTS)
    )


def rebalance_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute constituent additions, removals and weight turnover at each rebalance."""
    return composition.compute_rebalance_turnover(
        Warehouse(spark, data_dir).table(CONSTITUENTS)
    )


def weighted_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each benchmark's current weighted valuation and quality ratios."""
    inputs = Warehouse(spark, data_dir).tables(CONSTITUENTS, FUNDAMENTALS, MASTER)
    return fundamentals.compute_weighted_fundamentals(*inputs)


def fundamental_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted fundamental ratios at every rebalance, without look-ahead bias."""
    inputs = Warehouse(spark, data_dir).tables(CONSTITUENTS, FUNDAMENTALS)
    return fundamentals.compute_fundamental_trends(*inputs)


def attribution_fact(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Join daily returns, constituents and fundamentals into a wide fact table for BI tools."""
    inputs = Warehouse(spark, data_dir).tables(
        USD_RETURNS, CONSTITUENTS, FUNDAMENTALS, MASTER
    )
    return attribution.build_attribution_fact(*inputs, as_of)


def attribution_fact_point_in_time(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the attribution fact table for backtests, with no double counting or look-ahead."""
    inputs = Warehouse(spark, data_dir).tables(USD_RETURNS, CONSTITUENTS, FUNDAMENTALS)
    return attribution.build_point_in_time_attribution_fact(*inputs, as_of)


def return_contribution(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Attribute monthly returns to sectors and countries."""
    inputs = Warehouse(spark, data_dir).tables(CONSTITUENTS, PRICES)
    return attribution.compute_return_contribution(*inputs, as_of)


def factor_proxy_contribution(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Attribute monthly returns to value, core and growth constituents."""
    inputs = Warehouse(spark, data_dir).tables(CONSTITUENTS, PRICES, FUNDAMENTALS)
    return attribution.compute_factor_proxy_contribution(*inputs, as_of)


def factor_proxy_returns(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute daily factor returns as the top-minus-bottom quintile spread for each ratio."""
    inputs = Warehouse(spark, data_dir).tables(PRICES, FUNDAMENTALS)
    return factor_returns.compute_factor_proxy_returns(*inputs, as_of)


def benchmark_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the local and USD feeds by benchmark and compute their daily total-return indexes."""
    output_dir = create_scratch_dir(spark, "series")
    table_prefix = f"scratch_{uuid.uuid4().hex}_"
    stored_feeds = store_return_feeds(
        Warehouse(spark, data_dir), output_dir, table_prefix
    )
    return levels.compute_index_levels(*stored_feeds.tables(RETURNS, USD_RETURNS))


def target_weight_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each constituent snapshot's drift from the approved target weights in effect."""
    inputs = Warehouse(spark, data_dir).tables(CONSTITUENTS, "benchmark_target_weights")
    return targets.compute_target_weight_drift(*inputs)


def active_return_attribution(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Split monthly active return vs. the broadest benchmark into allocation and selection."""
    inputs = Warehouse(spark, data_dir).tables(CONSTITUENTS, PRICES)
    return active_return.active_return_attribution(*inputs, as_of)
