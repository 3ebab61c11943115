"""Long-short factor returns from ranking all tickers by each ratio daily."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    floor,
    row_number,
    spark_partition_id,
    when,
)

from plumbline.operators.benchmarks.fundamentals import (
    RATIOS,
    as_of_join,
    build_fundamental_spans,
)
from plumbline.operators.prices import compute_ticker_returns
from plumbline.session import (
    reliable_checkpoint,
    run_concurrently,
    get_shuffle_parallelism,
    materialize,
)

_DAY_FACTOR_KEY = ["trade_date", "factor"]


def compute_factor_proxy_returns(
    prices: DataFrame, fundamentals: DataFrame, as_of: date, n_quantiles: int = 5
) -> DataFrame:
    """Compute the mean return of the top quantile minus the bottom quantile, per day and ratio.

    Ranks are exact, but no task sorts a whole day. Ratios are range-partitioned, then counts and
    return sums are aggregated per day and range. A range entirely within the top or bottom quantile
    contributes its sum; only the two ranges that straddle their boundaries are ranked row by row.
    """
    inputs = (
        compute_ticker_returns(prices, as_of),
        _bucket_ratios_by_range(fundamentals, prices, as_of),
    )
    # Materialize both: each is read twice, and the sampled range bounds must not be recomputed.
    ticker_returns, ratios = run_concurrently(
        prices.sparkSession, [partial(materialize, df) for df in inputs]
    )
    returns_with_ratios = as_of_join(
        ticker_returns.withColumn("eve", date_sub("trade_date", 1)),
        ratios,
        "eve",
        "inner",
    )

    day_window = Window.partitionBy(*_DAY_FACTOR_KEY)
    ranges = reliable_checkpoint(
        returns_with_ratios.groupBy(*_DAY_FACTOR_KEY, "range")
        .agg(count("*").alias("size"), F.sum("return").alias("return_sum"))
        .withColumn("last_rank", F.sum("size").over(day_window.orderBy("range")))
        .withColumn("first_rank", col("last_rank") - col("size") + 1)
        .withColumn("n_tickers", F.sum("size").over(day_window))
        .filter(col("n_tickers") >= n_quantiles)
        .drop("size")
    )

    first_rank = col("first_rank")
    last_rank = col("last_rank")
    low_end = floor(col("n_tickers") / n_quantiles)
    high_start = col("n_tickers") - low_end + 1
    straddles_boundary = ((first_rank <= low_end) & (low_end < last_rank)) | (
        (first_rank < high_start) & (high_start <= last_rank)
    )
    range_window = Window.partitionBy(*_DAY_FACTOR_KEY, "range").orderBy(
        "ratio", "ticker"
    )
    # Safe to broadcast: at most two ranges straddle a boundary per day and ratio.
    ranked = (
        returns_with_ratios.join(
            broadcast(ranges.filter(straddles_boundary)), [*_DAY_FACTOR_KEY, "range"]
        )
        .withColumn("first_rank", first_rank + row_number().over(range_window) - 1)
        .withColumns({"last_rank": first_rank, "return_sum": col("return")})
        .select(*ranges.columns)
    )

    return_sum = col("return_sum")
    return (
        ranges.filter(~straddles_boundary)
        .unionByName(ranked)
        .groupBy(*_DAY_FACTOR_KEY, "n_tickers")
        .agg(
            (F.sum(when(last_rank <= low_end, return_sum)) / low_end).alias(
                "low_return"
            ),
            (F.sum(when(first_rank >= high_start, return_sum)) / low_end).alias(
                "high_return"
            ),
        )
        .withColumn("spread", col("high_return") - col("low_return"))
    )


def _bucket_ratios_by_range(
    fundamentals: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Unpivot each period's ratios and add a `range` ID that increases with `(ratio, ticker)`.

    The ticker is part of the partition key, so a value shared by many tickers does not cause skew.
    """
    first_price_date = prices.agg(F.min("trade_date")).scalar()
    spans = build_fundamental_spans(
        fundamentals.filter(col("period_end_date") < as_of), *RATIOS
    )
    n_ranges = len(RATIOS) * get_shuffle_parallelism(prices.sparkSession)
    return (
        spans.filter(
            col("superseded_on").isNull() | (col("superseded_on") >= first_price_date)
        )
        .unpivot(
            ["ticker", "period_end_date", "superseded_on"],
            list(RATIOS),
            "factor",
            "ratio",
        )
        .filter(col("ratio").isNotNull())
        .repartitionByRange(n_ranges, "factor", "ratio", "ticker")
        .withColumn("range", spark_partition_id())
    )
