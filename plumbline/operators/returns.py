"""Standardize and deduplicate raw return feeds into daily series.

Raw feeds retain all revisions and duplicate rows. After deduplication, a series has at most one
row per calendar day. This bounds its size, so downstream operators can safely use per-series
windows.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, lag, lit, max_by, struct, when

from plumbline.functions.numeric import convert_to_usd, is_extreme_return, nan_to_null
from plumbline.operators.relational import get_latest_per_key, lookup_join, union_all
from plumbline.sources.schemas import MissingColumnError

DAY_KEY = ["benchmark_id", "trade_date"]

# Accepted source column names for each standard column, in order of preference.
FEED_COLUMNS = {
    "as_of_date": ("as_of_date", "trade_date"),
    "benchmark_id": ("benchmark_id",),
    "return": ("daily_return", "return", "total_return_local"),
}


def standardize_returns(
    feed: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Map a feed to the standard `as_of_date, benchmark_id, return` schema.

    `columns` maps standard names to source column names, for names not in `FEED_COLUMNS`.
    """
    source_types = {name.lower(): data_type for name, data_type in feed.dtypes}

    def resolve_column(standard_name: str, data_type: str) -> Column:
        candidates = (
            [columns[standard_name]]
            if standard_name in (columns or {})
            else FEED_COLUMNS[standard_name]
        )
        for name in map(str.lower, candidates):
            if name in source_types:
                # Even a no-op cast can block predicate pushdown to a database source.
                return (
                    col(name)
                    if source_types[name] == data_type
                    else col(name).cast(data_type)
                )
        raise MissingColumnError("the return feed", [standard_name])

    return feed.select(
        resolve_column("as_of_date", "date").alias("as_of_date"),
        resolve_column("benchmark_id", "string").alias("benchmark_id"),
        nan_to_null(resolve_column("return", "double")).alias("return"),
    )


def standardize_class_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Standardize and union per-class feeds, adding an `asset_class` column."""
    return union_all(
        standardize_returns(feed).select(lit(asset_class).alias("asset_class"), "*")
        for asset_class, feed in feeds.items()
    )


def universe_members(universe: DataFrame) -> DataFrame:
    """Return the distinct non-null `asset_class, benchmark_id` pairs."""
    return universe.select("asset_class", "benchmark_id").dropna().distinct()


def scan_benchmark_returns(
    feed: DataFrame, universe: DataFrame, as_of: date
) -> DataFrame:
    """Return all feed rows through `as_of`, once per asset class that contains the benchmark."""
    history = standardize_returns(feed).filter(col("as_of_date") <= as_of)
    joined = lookup_join(history, universe_members(universe), "benchmark_id")
    return joined.select("asset_class", "as_of_date", "benchmark_id", "return")


def select_latest_versions(feed: DataFrame, value_col: str, version: str) -> DataFrame:
    """Deduplicate to the latest version per benchmark and day, even if its value is null.

    Returns `benchmark_id, trade_date, return`.
    """
    return feed.groupBy(*DAY_KEY).agg(
        max_by(value_col, struct(version)).alias("return")
    )


def current_returns(returns: DataFrame, as_of: date) -> DataFrame:
    """Return the latest local-currency `return` per `benchmark_id, trade_date` through `as_of`."""
    return _current(returns, "total_return_local", "vendor_batch_id", as_of)


def current_usd_returns(usd_returns: DataFrame, as_of: date) -> DataFrame:
    """Return the latest USD `return` per `benchmark_id, trade_date` through `as_of`."""
    return _current(usd_returns, "total_return_usd", "load_timestamp", as_of)


def _current(feed: DataFrame, value_col: str, version: str, as_of: date) -> DataFrame:
    latest = select_latest_versions(
        feed.filter(col("trade_date") <= as_of), value_col, version
    )
    # A null revision is a tombstone for that day, so filter nulls only after deduplication.
    return latest.filter(col("return").isNotNull())


def member_returns(returns: DataFrame, universe: DataFrame, as_of: date) -> DataFrame:
    """Return `current_returns` filtered to the benchmarks in the universe."""
    return current_returns(returns, as_of).join(universe, "benchmark_id", "left_semi")


def drop_extreme_returns(daily: DataFrame) -> DataFrame:
    return daily.filter(~is_extreme_return("return"))


def class_returns(returns: DataFrame, universe: DataFrame, as_of: date) -> DataFrame:
    """Compute the equal-weighted `return` per `asset_class, trade_date` over members with data."""
    joined = lookup_join(
        current_returns(returns, as_of), universe_members(universe), "benchmark_id"
    )
    return joined.groupBy("asset_class", "trade_date").agg(
        avg("return").alias("return")
    )


def usd_returns_from_local(returns: DataFrame) -> DataFrame:
    """Convert the local-currency feed to USD, with one row per benchmark and day.

    `total_return_usd` scales the return by the FX rate level, matching the benchmark reports.
    `converted_return_usd` is the true conversion, which compounds the return with the FX rate
    change.
    """
    fx_rate = col("fx_rate_to_usd")
    local_return = col("total_return_local")
    previous_rate = lag(fx_rate).over(
        Window.partitionBy("benchmark_id").orderBy("trade_date")
    )
    converted = when(
        (fx_rate > 0) & (previous_rate > 0),
        (1 + local_return) * fx_rate / previous_rate - 1,
    )
    return get_latest_per_key(returns, DAY_KEY, ["vendor_batch_id"]).select(
        *DAY_KEY,
        fx_rate,
        convert_to_usd(local_return).alias("total_return_usd"),
        converted.otherwise(local_return).alias("converted_return_usd"),
    )
