"""Volatility, z-scores, betas and asset class correlations.

`daily` is a DataFrame of `benchmark_id, trade_date, return` with one row per benchmark and date,
such as `member_returns`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    covar_samp,
    desc,
    explode,
    floor,
    lag,
    max_by,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
    year,
)

from plumbline.functions.numeric import (
    TRADING_DAYS,
    annualized_volatility,
    null_to_zero,
    approx_percentiles,
)
from plumbline.operators.panels import build_window_series
from plumbline.operators.prices import compute_ticker_returns
from plumbline.operators.relational import lookup_join, repartition_for_compute
from plumbline.operators.returns import DAY_KEY, universe_members, drop_extreme_returns
from plumbline.session import reliable_checkpoint
from plumbline.settings import Lookback


def compute_volatility(
    daily: DataFrame, universe: DataFrame, as_of: date, lookback: Lookback = Lookback()
) -> DataFrame:
    """Compute each member's annualized volatility; null if the window has too few observations."""
    series = build_window_series(daily, "benchmark_id", as_of, lookback.days)
    return compute_series_volatility(series, universe, lookback)


def compute_series_volatility(
    series: DataFrame, universe: DataFrame, lookback: Lookback
) -> DataFrame:
    """Compute the same result as `compute_volatility` from `build_window_series` output."""
    stats = (
        series.select("benchmark_id", explode("returns").alias("recent"))
        .groupBy("benchmark_id")
        .agg(count("recent").alias("n_obs"), _volatility_if_covered("recent", lookback))
    )
    members = universe_members(universe).join(stats, "benchmark_id", "left")
    return members.select(
        "asset_class",
        "benchmark_id",
        null_to_zero("n_obs").alias("n_obs"),
        (null_to_zero("n_obs") / lookback.days).alias("coverage"),
        "volatility",
    )


def _volatility_if_covered(return_col: str, lookback: Lookback) -> Column:
    has_min_obs = count(return_col) >= lookback.min_obs
    return when(has_min_obs, annualized_volatility(return_col)).alias("volatility")


def build_cross_asset_heatmap(
    daily: DataFrame, universe: DataFrame, lookback: Lookback = Lookback()
) -> DataFrame:
    """Return each member's latest return and volatility, along with its asset class averages."""
    trade_date = col("trade_date")
    recent_dates = (
        daily.select(trade_date)
        .distinct()
        .orderBy(trade_date.desc())
        .limit(lookback.days)
    )
    stats = (
        daily.withColumn(
            "recent",
            when(
                trade_date >= recent_dates.agg(F.min(trade_date)).scalar(),
                col("return"),
            ),
        )
        .groupBy("benchmark_id")
        .agg(
            F.max(trade_date).alias("latest_date"),
            max_by("return", trade_date).alias("latest_return"),
            _volatility_if_covered("recent", lookback),
        )
    )
    member_stats = reliable_checkpoint(
        universe_members(universe)
        .join(stats, "benchmark_id")
        .select(
            "asset_class", "benchmark_id", "latest_date", "latest_return", "volatility"
        )
    )
    # Any member with a return on its class's latest date also has that as its own `latest_date`.
    by_date = member_stats.groupBy("asset_class", "latest_date").agg(
        avg("latest_return").alias("mean_return"),
        F.sum("volatility").alias("volatility_sum"),
        count("volatility").alias("n_measured"),
    )
    class_stats = by_date.groupBy("asset_class").agg(
        max_by("mean_return", "latest_date").alias("class_return"),
        try_divide(F.sum("volatility_sum"), F.sum("n_measured")).alias(
            "class_volatility"
        ),
    )
    return lookup_join(member_stats, class_stats, "asset_class")


def compute_return_quantiles(
    daily: DataFrame, universe: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Summarize the distribution of members' daily returns per asset class and year.

    Percentiles are approximated with a mergeable sketch and have a relative rank error of at most
    `1 / accuracy`. Count, minimum and maximum are exact.
    """
    return (
        lookup_join(daily, universe_members(universe), "benchmark_id")
        .groupBy("asset_class", year("trade_date").cast("bigint").alias("year"))
        .agg(
            count("*").alias("n_obs"),
            F.min("return").alias("min_return"),
            F.max("return").alias("max_return"),
            *approx_percentiles("return", [1, 5, 50, 95, 99], accuracy),
        )
    )


def compute_risk_factor_zscores(
    daily: DataFrame, n_obs: int = TRADING_DAYS
) -> DataFrame:
    """Compute each return's z-score relative to the previous `n_obs` returns in its series.

    Spark recomputes a sliding window frame for each row, which would cost O(`n_obs`) per row.
    Instead, each series is split into blocks of `n_obs`, so a window is the tail of one block plus
    the head of the next. Both are running aggregates, and their moments can be merged without loss
    (Chan, Golub and LeVeque, 1983).
    """
    series_window = Window.partitionBy("benchmark_id").orderBy("trade_date")
    block_window = Window.partitionBy("benchmark_id", "block")
    head_window = block_window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = block_window.orderBy(desc("trade_date")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    partial_moments = (
        daily.withColumn("block", floor((row_number().over(series_window) - 1) / n_obs))
        .withColumns(
            {"head": _window_moments(head_window), "tail": _window_moments(tail_window)}
        )
        .withColumn("tail", lag("tail", n_obs).over(series_window))
    )

    head, tail = col("head"), col("tail")
    delta = null_to_zero(head["mean"] - tail["mean"])
    sum_squares = (
        head["squares"]
        + tail["squares"]
        + delta * delta * head["n"] * tail["n"] / n_obs
    )
    deviation = col("return") - col("prior_mean")
    return partial_moments.select(
        *DAY_KEY,
        "return",
        (tail["mean"] + delta * head["n"] / n_obs).alias("prior_mean"),
        sqrt(sum_squares / (n_obs - 1)).alias("prior_stddev"),
    ).withColumn("zscore", try_divide(deviation, "prior_stddev"))


def _window_moments(window: WindowSpec) -> Column:
    """Return count, mean and sum of squared deviations. The mean is exact for constant values."""
    n = count("return").over(window)
    variance = var_pop("return").over(window)
    mean = when(variance == 0, F.min("return").over(window)).otherwise(
        avg("return").over(window)
    )
    return struct(
        n.alias("n"), mean.alias("mean"), null_to_zero(n * variance).alias("squares")
    )


def compute_rolling_class_correlations(
    class_daily: DataFrame, n_dates: int = TRADING_DAYS
) -> DataFrame:
    """Compute each class pair's annualized covariance and correlation over trailing shared dates.

    The input is `class_returns`, so the cost depends on the number of configured classes and
    dates, not on the number of benchmarks.
    """

    def alias_columns(name: str) -> DataFrame:
        return class_daily.withColumnsRenamed(
            {"asset_class": f"class_{name}", "return": name}
        )

    pairs = (
        alias_columns("a")
        .join(alias_columns("b"), "trade_date")
        .filter(col("class_a") < col("class_b"))
    )
    pair_window = Window.partitionBy("class_a", "class_b").orderBy("trade_date")
    rolling_window = pair_window.rowsBetween(1 - n_dates, Window.currentRow)
    covariance = covar_samp("a", "b").over(rolling_window)
    stddev_product = stddev_samp("a").over(rolling_window) * stddev_samp("b").over(
        rolling_window
    )
    return (
        repartition_for_compute(pairs, "class_a", "class_b")
        .select(
            "class_a",
            "class_b",
            "trade_date",
            (covariance * TRADING_DAYS).alias("covariance"),
            try_divide(covariance, stddev_product).alias("correlation"),
            row_number().over(pair_window).alias("n_shared"),
        )
        .filter(col("n_shared") >= n_dates)
        .drop("n_shared")
    )


def compute_price_beta_proxies(
    prices: DataFrame, as_of: date, lookback: Lookback = Lookback()
) -> DataFrame:
    """Regress each ticker's returns on the equal-weighted mean return of all tickers (OLS)."""
    returns = reliable_checkpoint(
        drop_extreme_returns(compute_ticker_returns(prices, as_of))
    )
    market = (
        returns.groupBy("trade_date")
        .agg(avg("return").alias("market"))
        .orderBy(desc("trade_date"))
        .limit(lookback.days)
    )
    can_fit = (count("*") >= lookback.min_obs) & (F.min("market") < F.max("market"))
    covariance = covar_pop("return", "market")
    beta = when(can_fit, try_divide(covariance, var_pop("market")))
    return (
        returns.join(broadcast(market), "trade_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("n_obs"),
            beta.alias("beta"),
            (avg("return") - beta * avg("market")).alias("alpha"),
            try_divide(beta * covariance, var_pop("return")).alias("r_squared"),
        )
    )
