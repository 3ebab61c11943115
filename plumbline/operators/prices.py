"""Deduplicated price series and the returns and indicators derived from them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lag, max_by, struct, when

from plumbline.functions.numeric import convert_to_usd, is_positive
from plumbline.operators.relational import get_top_k_per_key

PRICE_KEY = ["ticker", "trade_date"]


def get_latest_price_revisions(
    prices: DataFrame, as_of: date | None, **exprs: Column
) -> DataFrame:
    """Evaluate `exprs` on the latest revision per ticker and date, through `as_of` if given."""
    if as_of is not None:
        prices = prices.filter(col("trade_date") <= as_of)
    value_struct = struct(*(expr.alias(name) for name, expr in exprs.items()))
    latest = max_by(value_struct, struct("vendor_batch_id")).alias("latest")
    return prices.groupBy(*PRICE_KEY).agg(latest).select(*PRICE_KEY, "latest.*")


def get_usd_closes(prices: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return `ticker, trade_date, usd_close` for dates with a positive USD close."""
    return get_latest_price_revisions(
        prices, as_of, usd_close=convert_to_usd("close_price")
    ).filter("usd_close > 0")


def get_usd_closes_from_merged(prices: DataFrame) -> DataFrame:
    """Return positive USD closes without a shuffle. Requires one input row per ticker and date."""
    closes = prices.select(*PRICE_KEY, convert_to_usd("close_price").alias("usd_close"))
    return closes.filter("usd_close > 0")


def compute_price_returns(prices: DataFrame, as_of: date) -> DataFrame:
    """Compute local and USD returns between consecutive valid adjusted closes."""
    valid_prices = get_latest_price_revisions(
        prices,
        as_of,
        local_price=col("adjusted_close"),
        usd_price=convert_to_usd("adjusted_close"),
    ).filter("usd_price > 0")
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    return valid_prices.select(
        *PRICE_KEY,
        "usd_price",
        lag("trade_date").over(ticker_window).alias("previous_date"),
        (col("local_price") / lag("local_price").over(ticker_window) - 1).alias(
            "local_return"
        ),
        (col("usd_price") / lag("usd_price").over(ticker_window) - 1).alias(
            "usd_return"
        ),
    )


def compute_ticker_returns(prices: DataFrame, as_of: date) -> DataFrame:
    """Compute USD returns as `ticker, trade_date, return`, dropping null returns."""
    returns = compute_price_returns(prices, as_of).select(
        *PRICE_KEY, col("usd_return").alias("return")
    )
    return returns.filter(col("return").isNotNull())


def compare_price_to_sma(prices: DataFrame, as_of: date, n_days: int = 20) -> DataFrame:
    """Compare each ticker's latest adjusted close to the mean of its last `n_days` valid closes."""
    valid_prices = get_latest_price_revisions(
        prices, as_of, close=col("adjusted_close")
    ).filter("close > 0")
    recent_prices = get_top_k_per_key(
        valid_prices, ["ticker"], [desc("trade_date")], n_days
    )
    # Use a constant price as its own mean, since averaging could introduce floating-point error.
    mean = when(F.min("close") == F.max("close"), F.min("close")).otherwise(
        avg("close")
    )
    moving_averages = recent_prices.groupBy("ticker").agg(
        F.max("trade_date").alias("latest_date"),
        max_by("close", "trade_date").alias("adjusted_close"),
        when(count("*") == n_days, mean).alias("sma"),
    )
    return moving_averages.withColumn(
        "price_vs_sma", col("adjusted_close") / col("sma") - 1
    )


def price_rejection_reason() -> Column:
    """Return the rejection reason for a price row, or null if the row is valid."""
    bad_close = when(~is_positive("close_price"), "bad_close_price")
    return bad_close.when(~is_positive("adjusted_close"), "bad_adjusted_close")
