"""Mark-to-market portfolio valuation, both daily and at the latest quotes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from plumbline.functions.dates import date_array
from plumbline.functions.numeric import total
from plumbline.operators.prices import get_usd_closes
from plumbline.operators.relational import salted_lookup_join, get_top_k_per_key
from plumbline.session import materialize


def compute_portfolio_daily_pnl(
    holdings: DataFrame, prices: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the market value and daily P&L of current holdings on each trading day of a period.

    Each position uses its symbol's latest USD close as of that day, falling back to its own price.
    Closes are collected into one array per symbol, so holdings are joined and aggregated once
    rather than once per day.
    """
    trade_date = col("trade_date")
    calendar = (
        prices.filter(trade_date.between(start, end)).select(trade_date).distinct()
    )
    report_days = sorted(row.trade_date for row in calendar.collect())

    def close_as_of(report_day: Column) -> Column:
        quotes_to_date = F.filter(
            "quotes", lambda quote: quote["trade_date"] <= report_day
        )
        return coalesce(array_max(quotes_to_date)["usd_close"], "opening")

    days = date_array(report_days)
    closes = materialize(
        get_usd_closes(prices, end)
        .groupBy(col("ticker").alias("symbol"))
        .agg(
            max_by("usd_close", when(trade_date < start, trade_date)).alias("opening"),
            collect_list(
                when(trade_date >= start, struct(trade_date, "usd_close"))
            ).alias("quotes"),
        )
        .select("symbol", transform(days, close_as_of).alias("closes"))
    )
    daily_values = [
        expr(f"coalesce(sum(quantity * coalesce(closes[{i}], price)), 0)")
        for i in range(len(report_days))
    ]
    return (
        salted_lookup_join(holdings, closes, "symbol", ["holding_id"], "left")
        .groupBy("portfolio_id")
        .agg(array(*daily_values).cast("array<double>").alias("values"))
        .select("*", posexplode("values").alias("at", "market_value"))
        .select(
            "portfolio_id",
            get(days, "at").alias("trade_date"),
            "market_value",
            (col("market_value") - get("values", col("at") - 1)).alias("pnl"),
        )
    )


def get_last_two_closes(closes: DataFrame) -> DataFrame:
    """Return each ticker's two latest `get_usd_closes` rows; the most recent has `rank` 1."""
    return get_top_k_per_key(closes, ["ticker"], [desc("trade_date")], 2)


def mark_to_market(holdings: DataFrame, recent_closes: DataFrame) -> DataFrame:
    """Reprice holdings from `get_last_two_closes`, adding `priced_on` and the daily price `move`.

    Holdings without a close keep their own price. `move` is null for symbols that didn't trade on
    the latest market date.
    """

    def close_at_rank(rank: int) -> Column:
        return F.max(when(col("rank") == rank, col("usd_close")))

    latest_market_date = recent_closes.agg(F.max("trade_date")).scalar()
    quotes = (
        recent_closes.groupBy(col("ticker").alias("symbol"))
        .agg(
            F.max("trade_date").alias("priced_on"),
            close_at_rank(1).alias("close"),
            (close_at_rank(1) - close_at_rank(2)).alias("move"),
        )
        .withColumn("move", when(col("priced_on") == latest_market_date, col("move")))
    )
    with_quotes = salted_lookup_join(holdings, quotes, "symbol", ["holding_id"], "left")
    return with_quotes.withColumn("price", coalesce("close", "price")).drop("close")


def build_portfolio_tiles(marked_holdings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `mark_to_market` rows into each portfolio's value, daily P&L and `extra_aggs`."""
    quantity = col("quantity")
    return marked_holdings.groupBy("portfolio_id").agg(
        total(quantity * col("price")).alias("market_value"),
        total(quantity * col("move")).alias("daily_pnl"),
        F.max("priced_on").alias("priced_on"),
        *extra_aggs,
    )
