"""Regress each series on its nearest peers, and use them as proxies to impute missing returns.

Each series is shuffled as a single row of at most `n_days` returns, once for each benchmark that
it is a peer of. It is exploded into daily rows only after the last shuffle.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    isnull,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    min_by,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

from plumbline.operators.relational import salted_lookup_join, repartition_for_compute
from plumbline.operators.returns import DAY_KEY
from plumbline.session import reliable_checkpoint

FIT_DAYS = 365
MIN_SHARED_DAYS = 63
MIN_R_SQUARED = 0.25

_PAIR_KEY = ["benchmark_id", "rank", "neighbor_id"]
_FIT_COLUMNS = ["n_shared", "alpha", "beta", "r_squared", "std_error"]


def proxy_fits(
    daily: DataFrame, neighbors: DataFrame, as_of: date, n_days: int = FIT_DAYS
) -> DataFrame:
    """Fit the OLS regression `alpha + beta * peer` of each benchmark on each of its `neighbors`.

    The fit uses the `n_shared` dates that both series have in the last `n_days` calendar days.
    `std_error` is the residual standard error. The statistics are null if the peer is constant on
    those dates. `daily` must have one return per benchmark and date. `neighbors` is read twice.
    """
    estimates = _compute_daily_estimates(daily, neighbors, as_of, n_days)
    return estimates.groupBy(*_PAIR_KEY).agg(
        *(F.max(name).alias(name) for name in _FIT_COLUMNS)
    )


def estimate_proxy_returns(
    daily: DataFrame,
    neighbors: DataFrame,
    as_of: date,
    n_days: int = FIT_DAYS,
    min_shared: int = MIN_SHARED_DAYS,
    min_r_squared: float = MIN_R_SQUARED,
) -> DataFrame:
    """Impute an `estimate` for each missing date after a benchmark's first return in the window.

    Uses the nearest peer that has a return on that date and meets the fit thresholds; dates with no
    such peer are omitted. `is_late` flags dates after the benchmark's last return, for which data
    may still arrive late. Estimates are never derived from other estimates.
    """
    observed_date = when(col("own").isNotNull(), col("trade_date"))
    benchmark_window = Window.partitionBy("benchmark_id")
    date_bounds = {
        "first_day": F.min(observed_date).over(benchmark_window),
        "last_day": F.max(observed_date).over(benchmark_window),
    }
    is_good_fit = (col("n_shared") >= min_shared) & (col("r_squared") >= min_r_squared)
    is_late = (col("trade_date") > col("last_day")).alias("is_late")
    closest = min_by(struct("neighbor_id", "estimate", "std_error", is_late), "rank")
    return (
        _compute_daily_estimates(daily, neighbors, as_of, n_days)
        .withColumns(date_bounds)
        .filter(isnull("own") & (col("trade_date") > col("first_day")) & is_good_fit)
        .groupBy(*DAY_KEY)
        .agg(closest.alias("closest"))
        .select(*DAY_KEY, "closest.*")
    )


def _compute_daily_estimates(
    daily: DataFrame, neighbors: DataFrame, as_of: date, n_days: int
) -> DataFrame:
    """Outer-join each pair's `own` and `peer` returns by date; add fit statistics and `estimate`."""
    recent = daily.filter(
        col("trade_date").between(as_of - timedelta(n_days - 1), as_of)
    )
    returns_by_date = map_from_entries(collect_list(struct("trade_date", "return")))
    series = reliable_checkpoint(
        recent.groupBy("benchmark_id").agg(returns_by_date.alias("own"))
    )
    peers = series.toDF("neighbor_id", "peer")
    pairs = salted_lookup_join(
        neighbors.select(*_PAIR_KEY), peers, "neighbor_id", ["benchmark_id"]
    )
    aligned = map_values(
        map_zip_with("own", "peer", lambda day, a, b: struct(day, a, b))
    )
    pair_returns = (
        repartition_for_compute(pairs, "benchmark_id")
        .join(series, "benchmark_id")
        .select(*_PAIR_KEY, inline(aligned).alias("trade_date", "own", "peer"))
    )

    pair_window = Window.partitionBy(*_PAIR_KEY)
    n_shared, own_mean, peer_mean, syy, sxx, sxy = (
        agg_func("own", "peer").over(pair_window)
        for agg_func in (regr_count, regr_avgy, regr_avgx, regr_syy, regr_sxx, regr_sxy)
    )
    beta = try_divide(sxy, sxx)
    fit_columns = {
        "n_shared": n_shared,
        "beta": beta,
        "alpha": own_mean - beta * peer_mean,
    }
    residual_sum_squares = F.sum((col("own") - col("estimate")) ** 2).over(pair_window)
    degrees_of_freedom = greatest(col("n_shared") - 2, lit(0))
    return (
        pair_returns.withColumns(
            fit_columns | {"r_squared": try_divide(beta * sxy, syy)}
        )
        .withColumn("estimate", col("alpha") + col("beta") * col("peer"))
        .withColumn(
            "std_error", sqrt(try_divide(residual_sum_squares, degrees_of_freedom))
        )
    )
