"""Reports from the research runs: coverage, summaries, feeds and alerts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from plumbline.operators import returns
from plumbline.operators.relational import union_all
from plumbline.operators.research import reports
from plumbline.plans.end_to_end import run_research_on_merged_returns
from plumbline.plans.gated_publishing import publish_gated_returns
from plumbline.plans.research import (
    ALERTING_CADENCE,
    CADENCES,
    ResearchBatch,
    ResearchOutputs,
    ResearchRun,
    backfill_research,
    run_research,
)
from plumbline.queries import DEFAULT_AS_OF
from plumbline.session import create_scratch_dir
from plumbline.settings import AllocationSettings, ResearchSettings
from plumbline.sinks.merged import read_merged_table
from plumbline.sources.warehouse import Warehouse

GATED_RUN_DATES = (
    date(2025, 10, 31),
    date(2025, 11, 28),
    date(2025, 12, 31),
    date(2026, 1, 16),
)

_COVERAGE_COLUMNS = ["asset_class", "expected", "actual", "coverage"]


def standardize_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full local-currency feed in the standard three-column schema."""
    return returns.standardize_returns(
        Warehouse(spark, data_dir).table("benchmark_returns")
    )


def scan_benchmark_returns(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Read the raw return history for each asset class."""
    inputs = Warehouse(spark, data_dir).tables(
        "benchmark_returns", "benchmark_universe"
    )
    return returns.scan_benchmark_returns(*inputs, as_of)


def universe_coverage(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the fraction of each asset class's benchmark universe that has any data."""
    batch = ResearchBatch(Warehouse(spark, data_dir), [ResearchRun("daily", as_of)])
    return batch.coverage.select(*_COVERAGE_COLUMNS)


def daily_cross_asset_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the daily job and return each asset class's published coverage, alert, signal, tilt."""
    outputs = _run_cadence(spark, data_dir, "daily", as_of)
    asset_class_df = reports.extract_feed_class_rows(
        outputs.read_feeds("cross_asset_heatmap")
    )
    return _with_alert_flag(asset_class_df, outputs).select(
        "as_of", *_COVERAGE_COLUMNS, "alert", "signal_21", "base_tilt"
    )


def merged_returns_research_run(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 16)
) -> DataFrame:
    """Merge vendor files, run the daily job, and return results and freshness per asset class."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = create_scratch_dir(spark, "merged-research")
    outputs = run_research_on_merged_returns(warehouse, as_of, output_dir)
    freshness_df = (
        read_merged_table(spark, f"{output_dir}/return_history")
        .filter(col("trade_date") <= as_of)
        .groupBy("benchmark_id")
        .agg(F.max("trade_date").alias("latest"), count("file_id").alias("n"))
        .join(
            returns.universe_members(warehouse.table("benchmark_universe")),
            "benchmark_id",
        )
        .groupBy("asset_class")
        .agg(F.max("latest").alias("latest_date"), F.sum("n").alias("n_from_files"))
    )
    asset_class_df = reports.extract_feed_class_rows(
        outputs.read_feeds("cross_asset_heatmap")
    )
    model_columns = ["trailing_return_21", "signal_21", "base_tilt"]
    return (
        _with_alert_flag(asset_class_df, outputs)
        .join(freshness_df, "asset_class", "left")
        .fillna({"n_from_files": 0})
        .select(
            "as_of",
            *_COVERAGE_COLUMNS,
            "alert",
            "latest_date",
            "n_from_files",
            *model_columns,
        )
    )


def weekly_factor_review_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the weekly job and return the published timing signal per asset class and horizon."""
    outputs = _run_cadence(spark, data_dir, "weekly", as_of)
    return reports.extract_feed_signals(outputs.read_feeds("factor_timing_grid"))


def monthly_saa_review_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the monthly job and return the published tilt per risk profile and asset class."""
    return reports.extract_feed_tilts(
        _run_cadence(spark, data_dir, "monthly", as_of).read_feeds("saa_proposals")
    )


def research_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run all three cadences in one batch and return the row count of each output."""
    batch = ResearchBatch(
        Warehouse(spark, data_dir),
        [ResearchRun(cadence, as_of) for cadence in CADENCES],
    )
    outputs = ResearchOutputs(spark, create_scratch_dir(spark, "research"))
    outputs.publish(batch)
    output_dfs = {name: batch.found(name) for name in ("coverage", "timing", "tilts")}
    output_dfs |= {"feeds": outputs.read_feeds(), "alerts": outputs.read_alerts()}
    return union_all(
        df.select(lit(name).alias("output"), count("*").alias("n_rows"))
        for name, df in output_dfs.items()
    )


def scheduled_research_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    first_pass_max_runs: int = 10,
) -> DataFrame:
    """Backfill month-to-date runs in two passes and return results per run and asset class."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = create_scratch_dir(spark, "backfill")
    for max_runs in (first_pass_max_runs, None):
        backfill_research(
            warehouse,
            CADENCES,
            as_of.replace(day=1),
            as_of,
            output_dir,
            max_runs=max_runs,
        )
    outputs = ResearchOutputs(spark, output_dir)
    # All feeds from a run contain the same data, so read only the first feed of each cadence.
    first_feeds = {
        feed.cadence: feed.name for feed in reversed(ResearchSettings().feeds)
    }
    asset_class_df = reports.extract_feed_class_rows(
        outputs.read_feeds(*first_feeds.values())
    )
    return _with_alert_flag(asset_class_df, outputs).select(
        "cadence", "as_of", *_COVERAGE_COLUMNS, "alert", "trailing_return_21"
    )


def coverage_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the daily summary and return its coverage lines."""
    settings = ResearchSettings(allocation=AllocationSettings(enabled=False))
    batch = ResearchBatch(
        Warehouse(spark, data_dir), [ResearchRun("daily", as_of)], settings
    )
    ResearchOutputs(spark, create_scratch_dir(spark, "summary")).write_summaries(batch)
    return reports.build_coverage_summary(batch.found("coverage"))


def coverage_alerts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write and return an alert for each asset class whose coverage is below the threshold."""
    batch = ResearchBatch(
        Warehouse(spark, data_dir), [ResearchRun(ALERTING_CADENCE, as_of)]
    )
    outputs = ResearchOutputs(spark, create_scratch_dir(spark, "alerts"))
    outputs.write_alerts(batch, batch.coverage)
    return outputs.read_alerts()


def dashboard_feeds(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the feeds for all cadences and return one row per feed and asset class."""
    batch = ResearchBatch(
        Warehouse(spark, data_dir),
        [ResearchRun(cadence, as_of) for cadence in CADENCES],
    )
    outputs = ResearchOutputs(spark, create_scratch_dir(spark, "feeds"))
    outputs.write_feeds(batch)
    return reports.extract_feed_class_rows(outputs.read_feeds()).select(
        "cadence", "feed", "description", *_COVERAGE_COLUMNS, "signal_21", "base_tilt"
    )


def _run_cadence(
    spark: SparkSession, data_dir: str, cadence: str, as_of: date
) -> ResearchOutputs:
    return run_research(
        Warehouse(spark, data_dir), cadence, as_of, create_scratch_dir(spark, cadence)
    )


def _with_alert_flag(asset_class_df: DataFrame, outputs: ResearchOutputs) -> DataFrame:
    """Add a boolean `alert` column that is true if the run wrote an alert for the asset class."""
    alerts_df = (
        outputs.read_alerts()
        .withColumn("cadence", lit(ALERTING_CADENCE))
        .drop("coverage")
    )
    joined_df = asset_class_df.join(
        alerts_df, ["cadence", "as_of", "asset_class"], "left"
    )
    return joined_df.withColumn("alert", col("title").isNotNull())


def gated_returns_publish_run(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = GATED_RUN_DATES
) -> DataFrame:
    """Publish asset class returns that pass the quality gate on each date; return gate results."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = create_scratch_dir(spark, "gated")
    return union_all(
        [publish_gated_returns(warehouse, as_of, output_dir) for as_of in dates]
    )
