"""Factor timing by time-series momentum (Moskowitz, Ooi and Pedersen, 2012)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    expm1,
    get,
    greatest,
    lead,
    lit,
    log1p,
    posexplode,
    row_number,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from plumbline.functions.numeric import (
    TRADING_DAYS,
    annualized_volatility,
    compound_returns,
    null_to_zero,
)
from plumbline.operators.relational import explode_values
from plumbline.settings import TimingSettings

_SUM_ROUNDING_TOLERANCE = 1e-9


def expand_by_as_of_date(class_daily: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Replicate `class_returns` output for each as-of date, keeping rows on or before that date."""
    return explode_values(class_daily, "as_of", dates, "date").filter(
        "trade_date <= as_of"
    )


def factor_timing_grid(
    class_daily: DataFrame,
    dates: Sequence[date],
    settings: TimingSettings = TimingSettings(),
) -> DataFrame:
    """Compute the trailing return and momentum signal per as-of date, asset class and horizon.

    The signal is the sign of the trailing return, or 0 if the class has fewer than `min_obs` daily
    returns.
    """
    newest_first = Window.partitionBy("as_of", "asset_class").orderBy(
        desc("trade_date")
    )
    ranked = expand_by_as_of_date(class_daily, dates).withColumn(
        "age", row_number().over(newest_first)
    )
    return_in_horizon = when(col("age") <= col("horizon"), col("return"))
    signal = when(col("n_obs") >= settings.min_obs, signum("trailing_return"))
    return (
        explode_values(ranked, "horizon", settings.horizons, "bigint")
        .groupBy("as_of", "asset_class", "horizon")
        .agg(
            F.count("*").alias("n_obs"),
            compound_returns(return_in_horizon).alias("trailing_return"),
        )
        .withColumn("signal", signal.otherwise(0.0))
    )


def benchmark_history_window() -> WindowSpec:
    return Window.partitionBy("benchmark_id").orderBy("trade_date")


def with_running_growth(daily: DataFrame) -> DataFrame:
    """Add a per-series row number, `obs_no`, and the running sums for `compound_return_between`."""
    cumulative_window = benchmark_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumns(
        {
            "obs_no": row_number().over(benchmark_history_window()),
            "log_level": F.sum(null_to_zero(log1p("return"))).over(cumulative_window),
            "total_losses": count_if(col("return") <= -1).over(cumulative_window),
        }
    )


def compound_return_between(start_offset: int, end_offset: int) -> Column:
    """Compound the returns in `(start_offset, end_offset]`, relative to the current row.

    Requires the columns added by `with_running_growth`. The result comes from a difference of
    running sums, so the cost is independent of the window length. It is null where `end_offset`
    is past the end of the series.
    """

    def delta(column: str) -> Column:
        end = lead(column, end_offset).over(benchmark_history_window())
        return end - lead(column, start_offset, 0).over(benchmark_history_window())

    return when(delta("total_losses") > 0, -1.0).otherwise(expm1(delta("log_level")))


def factor_timing_backtest(
    daily: DataFrame, settings: TimingSettings = TimingSettings()
) -> DataFrame:
    """Backtest going long or short on the sign of the trailing return, per benchmark and horizon."""
    payoff = col("payoff")
    daily_payoffs = timing_payoffs(daily, settings)
    return daily_payoffs.groupBy("benchmark_id", "horizon").agg(
        F.count("*").alias("n_days"),
        (count_if(payoff > 0) / F.count("*")).alias("hit_rate"),
        (avg(payoff) * TRADING_DAYS).alias("annual_return"),
        annualized_volatility(payoff).alias("annual_volatility"),
        count_if("switched").alias("n_switches"),
    )


def timing_payoffs(
    daily: DataFrame, settings: TimingSettings = TimingSettings()
) -> DataFrame:
    """Compute the strategy's `payoff` per benchmark, horizon and test day index `at`.

    `switched` flags a position change from the previous test day. Every observation after the
    first `min_obs` is a test day. Transaction costs are ignored.
    """
    observation = struct("obs_no", "trade_date", "return", "log_level", "total_losses")
    series = (
        with_running_growth(daily)
        .groupBy("benchmark_id")
        .agg(sort_array(collect_list(observation)).alias("days"))
        .filter(size("days") > settings.min_obs)
    )
    test_indices = sequence(lit(settings.min_obs), size("days") - 1)
    positions = (
        explode_values(series, "horizon", settings.horizons, "int")
        .withColumn("positions", transform(test_indices, _momentum_position))
        .select("*", posexplode("positions").alias("at", "position"))
    )
    test_day = col("days")[col("at") + settings.min_obs]
    return positions.select(
        "benchmark_id",
        col("horizon").cast("bigint"),
        "at",
        test_day["trade_date"].alias("trade_date"),
        (col("position") * test_day["return"]).alias("payoff"),
        (col("position") != get("positions", col("at") - 1)).alias("switched"),
    )


def _momentum_position(n_before: Column) -> Column:
    """Return the sign of the compound return over the last `horizon` of the first `n_before` days.

    Uses the difference of running sums in `days`, and falls back to multiplying the returns
    directly only when that difference is within floating-point rounding error of zero.
    """
    n_skipped = greatest(n_before - col("horizon"), lit(0))

    def delta(field: str) -> Column:
        end, start = (
            null_to_zero(get("days", count - 1)[field])
            for count in (n_before, n_skipped)
        )
        return end - start

    trailing_days = F.slice("days", n_skipped + 1, n_before - n_skipped)
    growth = aggregate(
        trailing_days, lit(1.0), lambda acc, day: acc * (1 + day["return"])
    )
    return (
        when(delta("total_losses") > 0, -1.0)
        .when(
            F.abs(delta("log_level")) > _SUM_ROUNDING_TOLERANCE,
            signum(delta("log_level")),
        )
        .otherwise(signum(growth - 1))
    )
