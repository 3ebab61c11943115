"""Total-return index levels from the local and USD return feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, product, struct, when

from plumbline.operators.returns import DAY_KEY

BASE_LEVEL = 100.0


def compute_index_levels(
    returns: DataFrame, usd_returns: DataFrame, base: float = BASE_LEVEL
) -> DataFrame:
    """Compound returns from `base` into `local_level` and `usd_level` for each day in either feed.

    Each day uses its latest revision. A level is null until the first return, is carried forward
    over a missing day or a null return, and stays at 0 after a return of -1 or less.

    The feeds are combined with a union and one aggregation instead of an outer join. This preserves
    their partitioning, so feeds that are bucketed identically by benchmark need no shuffle.
    """
    local_version = struct("vendor_batch_id", col("total_return_local").alias("return"))
    usd_version = struct("load_timestamp", col("total_return_usd").alias("return"))
    versions = returns.select(*DAY_KEY, local_version.alias("local")).unionByName(
        usd_returns.select(*DAY_KEY, usd_version.alias("usd")), allowMissingColumns=True
    )
    latest_returns = (F.max(feed)["return"].alias(feed) for feed in ("local", "usd"))
    levels = (
        _compounded_level(feed, base).alias(f"{feed}_level")
        for feed in ("local", "usd")
    )
    return versions.groupBy(*DAY_KEY).agg(*latest_returns).select(*DAY_KEY, *levels)


def _compounded_level(return_col: str, base: float) -> Column:
    benchmark_window = Window.partitionBy("benchmark_id").orderBy("trade_date")
    cumulative_window = benchmark_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_total_loss = F.min(return_col).over(cumulative_window) <= -1
    return when(has_total_loss, 0.0).otherwise(
        base * product(1 + col(return_col)).over(cumulative_window)
    )
