"""Vendor feed audits: revision impact, cross-vendor reconciliation and price quality checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from plumbline.functions.dates import month_start
from plumbline.functions.numeric import (
    compound_returns,
    is_extreme_return,
    null_to_zero,
)
from plumbline.operators.prices import get_latest_price_revisions
from plumbline.operators.returns import (
    DAY_KEY,
    select_latest_versions,
    usd_returns_from_local,
)


def compute_vendor_revision_impact(returns: DataFrame) -> DataFrame:
    """Compare the originally published and current return of each month with a revised day."""
    batch_order = struct("vendor_batch_id")
    daily = returns.groupBy(*DAY_KEY).agg(
        min_by("total_return_local", batch_order).alias("first"),
        max_by("total_return_local", batch_order).alias("current"),
    )
    monthly = daily.groupBy(
        "benchmark_id", month_start("trade_date").alias("month")
    ).agg(
        count("*").alias("n_days"),
        count_if(~col("first").eqNullSafe(col("current"))).alias("n_revised"),
        compound_returns("first").alias("first_return"),
        compound_returns("current").alias("current_return"),
    )
    return monthly.filter(col("n_revised") > 0)


def reconcile_usd_feed(returns: DataFrame, usd_returns: DataFrame) -> DataFrame:
    """Per benchmark, count days found in only one feed and measure differences on matched days."""
    local_feed = usd_returns_from_local(returns).withColumn("in_local", lit(True))
    usd_feed = select_latest_versions(usd_returns, "total_return_usd", "load_timestamp")
    joined = local_feed.join(usd_feed.withColumn("in_usd", lit(True)), DAY_KEY, "full")
    abs_diff = F.abs(col("converted_return_usd") - col("return"))
    return joined.groupBy("benchmark_id").agg(
        count_if(col("in_local") & col("in_usd")).alias("n_both"),
        count_if(col("in_usd").isNull()).alias("n_local_only"),
        count_if(col("in_local").isNull()).alias("n_usd_only"),
        avg(abs_diff).alias("mean_gap"),
        F.max(abs_diff).alias("max_gap"),
    )


def audit_price_feed(prices: DataFrame) -> DataFrame:
    """Report invalid closes, extreme returns and the longest run of unchanged prices per ticker."""
    adjusted_close = col("adjusted_close")
    close = col("close")
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    preceding_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    daily = get_latest_price_revisions(
        prices, None, close=when(adjusted_close > 0, adjusted_close)
    ).select(
        "*",
        last(close, ignorenulls=True).over(preceding_window).alias("previous"),
        count(close).over(ticker_window).alias("usable_no"),
    )
    is_run_start = close.isNotNull() & ~close.eqNullSafe(col("previous"))
    run_start = F.max(when(is_run_start, col("usable_no"))).over(ticker_window)
    price_return = close / col("previous") - 1
    return (
        daily.withColumn("flat_run", col("usable_no") - run_start + 1)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_days"),
            count_if(close.isNull()).alias("n_unusable"),
            F.max(when(close.isNotNull(), col("trade_date"))).alias("last_usable_date"),
            count_if(is_extreme_return(price_return)).alias("n_extreme_moves"),
            F.max(F.abs(price_return)).alias("largest_move"),
            null_to_zero(F.max("flat_run")).alias("longest_flat_run"),
        )
    )
