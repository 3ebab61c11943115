"""Benchmark performance: USD returns, trailing returns and drawdowns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    product,
    sort_array,
    struct,
    try_divide,
    when,
)

from plumbline.functions.dates import month_start, months_before
from plumbline.functions.numeric import compound_returns, convert_to_usd
from plumbline.operators.benchmarks.membership import with_benchmark_names
from plumbline.operators.prices import compare_price_to_sma
from plumbline.operators.relational import sort_with_salt
from plumbline.operators.returns import current_usd_returns

TRAILING_MONTHS = (1, 3, 6, 12)


def compute_fx_normalized_returns(
    returns: DataFrame,
    master: DataFrame,
    as_of: date,
    months: int = 12,
    ordered: bool = True,
) -> DataFrame:
    """Return all stored rows in `[as_of - months, as_of]`, with the benchmark name and USD return.

    The USD return is the local return multiplied by the FX rate level. `usd_returns_from_local`
    also supports the true currency conversion.
    """
    recent_returns = returns.filter(
        col("trade_date").between(months_before(as_of, months), as_of)
    )
    normalized = with_benchmark_names(recent_returns, master, "trade_date").select(
        "trade_date",
        "benchmark_id",
        "benchmark_name",
        "total_return_local",
        "fx_rate_to_usd",
        convert_to_usd("total_return_local").alias("total_return_usd"),
    )
    return (
        sort_with_salt(normalized, "trade_date", "benchmark_id")
        if ordered
        else normalized
    )


def compute_monthly_returns(usd_returns: DataFrame) -> DataFrame:
    """Compound the input returns per benchmark and calendar month."""
    return usd_returns.groupBy(
        "benchmark_id", month_start("trade_date").alias("month")
    ).agg(
        count("total_return_usd").alias("n_days"),
        compound_returns("total_return_usd").alias("monthly_return"),
    )


def compute_monthly_drawdowns(
    usd_returns: DataFrame, compound_months: bool = False, ordered: bool = True
) -> DataFrame:
    """Compute each benchmark's cumulative return and drawdown from its running peak, by month.

    Input rows are not deduplicated. By default monthly returns are summed and the drawdown is a
    difference; with `compound_months` they are compounded and it is a fraction of the peak.
    """
    cumulative_window = Window.partitionBy("benchmark_id").orderBy("month")
    cum_return = col("cum_return")
    peak = F.max("cum_return").over(cumulative_window)
    if compound_months:
        cum_return_expr = product(1 + col("monthly_return")).over(cumulative_window) - 1
        drawdown = try_divide(1 + cum_return, 1 + peak) - 1
    else:
        cum_return_expr = F.sum("monthly_return").over(cumulative_window)
        drawdown = cum_return - peak
    drawdowns = (
        compute_monthly_returns(usd_returns)
        .select("month", "benchmark_id", cum_return_expr.alias("cum_return"))
        .withColumn("drawdown", drawdown)
    )
    return drawdowns.orderBy("month", "benchmark_id") if ordered else drawdowns


def drawdown_summary(drawdowns: DataFrame, with_series: bool = False) -> DataFrame:
    """Return each benchmark's maximum and current drawdown from `compute_monthly_drawdowns` output."""
    aggs = [
        F.min("drawdown").alias("max_drawdown"),
        min_by("month", struct("drawdown", "month")).alias("worst_month"),
        F.max("month").alias("latest_month"),
        max_by("drawdown", "month").alias("current_drawdown"),
    ]
    if with_series:
        series = sort_array(collect_list(struct("month", "drawdown")))
        aggs.append(series.alias("drawdown_series"))
    return (
        drawdowns.filter(col("drawdown").isNotNull()).groupBy("benchmark_id").agg(*aggs)
    )


def find_drawdown_episodes(
    usd_returns: DataFrame, as_of: date, min_depth: float = 0.05
) -> DataFrame:
    """Find drawdowns deeper than `min_depth` in compounded daily returns, from start to recovery."""
    benchmark_window = Window.partitionBy("benchmark_id").orderBy("trade_date")
    level, peak = col("level"), col("peak")
    drawdown_days = (
        current_usd_returns(usd_returns, as_of)
        .withColumn(
            "level",
            product(greatest(1 + col("return"), lit(0.0))).over(benchmark_window),
        )
        .withColumn("peak", greatest(F.max(level).over(benchmark_window), lit(1.0)))
        .select(
            "*",
            count_if(level >= peak).over(benchmark_window).alias("episode"),
            lead("trade_date").over(benchmark_window).alias("next_date"),
            (level / peak - 1).alias("depth"),
        )
        .filter(level < peak)
    )
    episodes = drawdown_days.groupBy("benchmark_id", "episode").agg(
        F.min("trade_date").alias("start_date"),
        min_by("trade_date", struct("depth", "trade_date")).alias("trough_date"),
        max_by("next_date", "trade_date").alias("recovery_date"),
        F.min("depth").alias("depth"),
        count("*").alias("n_days"),
    )
    return episodes.filter(col("depth") < -min_depth).drop("episode")


def compute_trailing_returns(
    usd_returns: DataFrame, as_of: date, months: Sequence[int] = TRAILING_MONTHS
) -> DataFrame:
    """Compute each benchmark's compounded USD return over the periods `(as_of - months, as_of]`."""

    def aggregate_period(n_months: int):
        return_in_period = when(
            col("trade_date") > months_before(as_of, n_months), col("return")
        )
        return struct(
            lit(n_months).cast("bigint").alias("months"),
            count(return_in_period).alias("n_obs"),
            compound_returns(return_in_period).alias("trailing_return"),
        )

    return (
        current_usd_returns(usd_returns, as_of)
        .groupBy("benchmark_id")
        .agg(array(*map(aggregate_period, months)).alias("periods"))
        .select("benchmark_id", inline("periods"))
    )


def build_benchmark_overview(
    master: DataFrame, usd_returns: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Build one dashboard row per benchmark in `master`: trailing returns, drawdowns and price trend."""
    trailing_returns = (
        compute_trailing_returns(usd_returns, as_of)
        .groupBy("benchmark_id")
        .pivot("months", list(TRAILING_MONTHS))
        .max("trailing_return")
        .withColumnsRenamed(
            {str(months): f"return_{months}m" for months in TRAILING_MONTHS}
        )
    )
    drawdowns = drawdown_summary(
        compute_monthly_drawdowns(usd_returns), with_series=True
    )
    trend = compare_price_to_sma(prices, as_of).withColumnRenamed(
        "ticker", "benchmark_id"
    )
    return (
        master.select("benchmark_id", "benchmark_name", "region")
        .join(trailing_returns, "benchmark_id", "left")
        .join(drawdowns.drop("worst_month", "latest_month"), "benchmark_id", "left")
        .join(trend.select("benchmark_id", "price_vs_sma"), "benchmark_id", "left")
    )
