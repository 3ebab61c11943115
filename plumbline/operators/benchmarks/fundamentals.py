"""Valuation and quality ratios, per ticker and weighted per benchmark."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead

from plumbline.functions.dates import in_date_range
from plumbline.operators.benchmarks.membership import (
    LIST_KEY,
    deduplicate_members,
    filter_latest_lists,
    with_benchmark_names,
)
from plumbline.operators.relational import get_latest_per_key, lookup_join

WEIGHTED_RATIOS = {
    "pe_ratio": "weighted_pe",
    "pb_ratio": "weighted_pb",
    "dividend_yield": "weighted_dividend_yield",
    "revenue_growth": "weighted_revenue_growth",
}
RATIOS = tuple(WEIGHTED_RATIOS)


def get_latest_fundamentals(fundamentals: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each ticker's latest row, breaking ties by the greatest source name."""
    version_cols = ["period_end_date", "source"]
    versions = fundamentals.select("ticker", *version_cols, *columns)
    return get_latest_per_key(versions, ["ticker"], version_cols).drop(*version_cols)


def build_fundamental_spans(fundamentals: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ticker and period, valid during `[period_end_date, superseded_on)`."""
    period_key = ["ticker", "period_end_date"]
    periods = get_latest_per_key(
        fundamentals.select(*period_key, "source", *columns), period_key, ["source"]
    )
    ticker_window = Window.partitionBy("ticker").orderBy("period_end_date")
    return periods.select(
        *period_key,
        *columns,
        lead("period_end_date").over(ticker_window).alias("superseded_on")
    )


def as_of_join(
    df: DataFrame, spans: DataFrame, date_col: str, how: str = "left"
) -> DataFrame:
    """Join each row to its ticker's `build_fundamental_spans` row that was valid on `date_col`."""
    spans = spans.withColumnRenamed("ticker", "_ticker")
    is_effective = in_date_range(date_col, "period_end_date", "superseded_on")
    joined = lookup_join(
        df, spans, (col("ticker") == col("_ticker")) & is_effective, how
    )
    return joined.drop("_ticker", "superseded_on")


def compute_weighted_fundamentals(
    constituents: DataFrame,
    fundamentals: DataFrame,
    master: DataFrame,
    per_benchmark: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Compute each benchmark's weighted sum of ratios from its latest members and fundamentals.

    Weights are not renormalized: a member with a missing ratio contributes nothing.
    """
    members = filter_latest_lists(constituents, per_benchmark)
    members_with_ratios = lookup_join(
        members, get_latest_fundamentals(fundamentals, *RATIOS), "ticker"
    )
    with_names = with_benchmark_names(
        members_with_ratios.groupBy("benchmark_id").agg(*_weighted_ratio_aggs()), master
    )
    ratios = with_names.select(
        "benchmark_id", "benchmark_name", *WEIGHTED_RATIOS.values()
    )
    return ratios.orderBy("benchmark_id") if ordered else ratios


def compute_fundamental_trends(
    constituents: DataFrame, fundamentals: DataFrame
) -> DataFrame:
    """Compute weighted ratios for every member list, using the latest periods ended by its date."""
    members = deduplicate_members(constituents, "weight")
    return (
        as_of_join(
            members, build_fundamental_spans(fundamentals, *RATIOS), "as_of_date"
        )
        .groupBy(*LIST_KEY)
        .agg(count("period_end_date").alias("n_covered"), *_weighted_ratio_aggs())
    )


def _weighted_ratio_aggs() -> list[Column]:
    weight = col("weight")
    return [
        F.sum(weight * col(ratio)).alias(name)
        for ratio, name in WEIGHTED_RATIOS.items()
    ]
