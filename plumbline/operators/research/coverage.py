"""Data coverage and freshness checks for each asset class's universe."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_divide,
    try_element_at,
)

from plumbline.functions.numeric import null_to_zero
from plumbline.functions.text import fill, format_percent
from plumbline.operators.relational import explode_values, lookup_join
from plumbline.operators.returns import universe_members
from plumbline.settings import COVERAGE_ALERT_THRESHOLD

# Alert templates, formatted for an issue tracker.
ALERT_TITLE = "Data quality alert: {asset_class} coverage {coverage} on {as_of}"
ALERT_BODY = (
    "Data coverage for {asset_class} fell below the threshold on {as_of}.\n\n"
    "- Coverage: {coverage}\n\n"
    "Please review data ingestion and vendor feeds."
)


def _coverage() -> Column:
    """Return `actual / expected`, treating an empty asset class as fully covered."""
    return coalesce(try_divide("actual", "expected"), lit(1.0))


def compute_universe_coverage(
    universe: DataFrame, returns: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute coverage per as-of date and asset class: distinct members with data over entries.

    A member listed twice counts twice in `expected`. Any row on or before the as-of date counts as
    data, however old; `check_recency` checks freshness. `first_entry` gives the configured order of
    the asset classes.
    """
    first_seen = (
        returns.filter(col("trade_date") <= max(dates))
        .groupBy("benchmark_id")
        .agg(F.min("trade_date").alias("first_date"))
    )
    members = universe.groupBy("asset_class", "benchmark_id").agg(
        F.min("entry_id").alias("first_entry"), count("benchmark_id").alias("entries")
    )
    return (
        explode_values(
            members.join(first_seen, "benchmark_id", "left"), "as_of", dates, "date"
        )
        .groupBy("as_of", "asset_class")
        .agg(
            F.min("first_entry").alias("first_entry"),
            F.sum("entries").alias("expected"),
            count_if(col("first_date") <= col("as_of")).alias("actual"),
        )
        .withColumn("coverage", _coverage())
    )


def build_coverage_alerts(
    coverage: DataFrame, alert_threshold: float = COVERAGE_ALERT_THRESHOLD
) -> DataFrame:
    """Build an alert for each `compute_universe_coverage` row strictly below the threshold."""
    return coverage.filter(col("coverage") < alert_threshold).select(
        "as_of",
        "asset_class",
        "coverage",
        fill(ALERT_TITLE, coverage=format_percent("coverage")).alias("title"),
        fill(ALERT_BODY, coverage=format_percent("coverage")).alias("body"),
    )


def compute_daily_coverage(
    universe: DataFrame,
    reported_dates: DataFrame,
    alert_threshold: float = COVERAGE_ALERT_THRESHOLD,
) -> DataFrame:
    """Compute coverage for every asset class on each date on which any member reported.

    `reported_dates` must be unique on `benchmark_id, trade_date`.
    """
    expected_counts = universe.groupBy("asset_class").agg(
        count("benchmark_id").alias("expected")
    )
    expected_by_class = expected_counts.agg(
        collect_list(struct("asset_class", "expected"))
    ).scalar()
    actual_by_class = map_from_entries(collect_list(struct("asset_class", "count")))
    return (
        lookup_join(reported_dates, universe_members(universe), "benchmark_id")
        .groupBy("trade_date", "asset_class")
        .count()
        .groupBy("trade_date")
        .agg(actual_by_class.alias("counts"))
        .withColumn("classes", expected_by_class)
        .select("trade_date", "counts", inline("classes"))
        .withColumn("actual", null_to_zero(try_element_at("counts", "asset_class")))
        .withColumn("coverage", _coverage())
        .withColumn("alert", col("coverage") < alert_threshold)
        .drop("counts")
    )


def check_recency(universe: DataFrame, returns: DataFrame, as_of: date) -> DataFrame:
    """Compute each member's lag in calendar days and flag stale members.

    A member is stale if its lag exceeds `max_lag_days` or it has no data as of `as_of`.
    """
    last_seen = (
        returns.filter(col("trade_date") <= as_of)
        .groupBy("benchmark_id")
        .agg(F.max("trade_date").alias("last_date"))
    )
    lag = col("lag_days")
    return (
        universe.filter(col("benchmark_id").isNotNull())
        .groupBy("asset_class", "benchmark_id")
        .agg(F.min("max_lag_days").cast("bigint").alias("max_lag_days"))
        .join(last_seen, "benchmark_id", "left")
        .select("asset_class", "benchmark_id", "max_lag_days", "last_date")
        .withColumn("lag_days", datediff(lit(as_of), "last_date").cast("bigint"))
        .withColumn("stale", coalesce(lag > col("max_lag_days"), lag.isNull()))
    )


def find_feed_gaps(universe: DataFrame, returns: DataFrame, as_of: date) -> DataFrame:
    """Find ranges of consecutive missing trading days within each member's history.

    A trading day is any date on which at least one member has a row. Gaps are detected by comparing
    consecutive observed dates, so the missing dates are never materialized.
    """
    observed_dates = (
        returns.filter(col("trade_date") <= as_of)
        .groupBy("benchmark_id")
        .agg(sort_array(collect_set("trade_date")).alias("days"))
        .join(universe, "benchmark_id", "left_semi")
        .select("benchmark_id", explode("days").alias("trade_date"))
    )
    days, day_index = col("days"), col("at")
    # The calendar has one row per date, so it is small enough to broadcast.
    calendar = (
        observed_dates.agg(sort_array(collect_set("trade_date")).alias("days"))
        .select(days, posexplode(days).alias("at", "trade_date"))
        .withColumns(
            {
                "day_before": get(days, day_index - 1),
                "day_after": get(days, day_index + 1),
            }
        )
        .drop("days")
    )
    benchmark_window = Window.partitionBy("benchmark_id").orderBy("trade_date")
    candidate_gaps = observed_dates.join(broadcast(calendar), "trade_date").select(
        "benchmark_id",
        F.lag("day_after").over(benchmark_window).alias("gap_start"),
        col("day_before").alias("gap_end"),
        (day_index - F.lag(day_index).over(benchmark_window) - 1)
        .cast("bigint")
        .alias("n_missing"),
    )
    return candidate_gaps.filter(col("n_missing") > 0)
