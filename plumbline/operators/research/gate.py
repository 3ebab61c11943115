"""Data quality checks that each asset class's returns must pass before they are published."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, isnull, lit, try_divide, when

from plumbline.functions.numeric import is_extreme_return
from plumbline.operators.returns import select_latest_versions
from plumbline.session import fits_broadcast
from plumbline.settings import QualityGateSettings

PUBLISHED = "published"

# Metrics used by the checks. Each counts a boolean flag column added by `build_class_loads`.
COUNT_COLUMNS = ("n_rows", "n_bad", "n_members", "n_stale")


def build_class_loads(
    returns: DataFrame, universe: DataFrame, as_of: date
) -> DataFrame:
    """Build each asset class's deduplicated returns in the standard schema, with quality flags.

    The latest revision of each row is kept. `n_members` and `n_stale` are set only on a member's
    last row, so every metric is a simple row count that can be collected during the write.
    """
    members = universe.groupBy("asset_class", "benchmark_id")
    members = members.agg(F.min("max_lag_days").alias("max_lag_days"))
    filtered_returns = returns.filter(col("trade_date") <= as_of)
    universe_ids = universe.select("benchmark_id")
    # Drop benchmarks outside the universe before both shuffles, unless that would add a shuffle.
    if fits_broadcast(universe_ids):
        filtered_returns = filtered_returns.join(
            universe_ids, "benchmark_id", "left_semi"
        )
    last_date = F.max("trade_date").over(Window.partitionBy("benchmark_id"))
    exceeds_max_lag = datediff(lit(as_of), "trade_date") > col("max_lag_days")
    return (
        select_latest_versions(
            filtered_returns, "total_return_local", "vendor_batch_id"
        )
        .withColumn("is_last", col("trade_date") == last_date)
        .join(members, "benchmark_id")
        .select(
            "asset_class",
            col("trade_date").alias("as_of_date"),
            "benchmark_id",
            "return",
            lit(True).alias("n_rows"),
            (isnull("return") | is_extreme_return("return")).alias("n_bad"),
            col("is_last").alias("n_members"),
            (col("is_last") & exceeds_max_lag).alias("n_stale"),
        )
    )


def validate_loads(
    metrics: DataFrame, settings: QualityGateSettings = QualityGateSettings()
) -> DataFrame:
    """Validate each asset class using its `COUNT_COLUMNS` and `expected` entry count.

    `verdict` is the first failed check, or `PUBLISHED` if all checks pass.
    """

    def exceeds_percent(count_col: str, total_col: str, max_percent: float) -> Column:
        return col(count_col) * 100 > col(total_col) * max_percent

    verdict = (
        when(col("n_rows") == 0, "empty")
        .when(col("coverage") < settings.min_coverage, "low_coverage")
        .when(
            exceeds_percent("n_stale", "n_members", settings.max_stale_percent), "stale"
        )
        .when(
            exceeds_percent("n_bad", "n_rows", settings.max_bad_percent), "bad_values"
        )
        .otherwise(PUBLISHED)
    )
    coverage = coalesce(try_divide("n_members", "expected"), lit(1.0))
    return metrics.withColumn("coverage", coverage).select(
        "asset_class",
        "n_rows",
        "n_bad",
        "coverage",
        "n_stale",
        verdict.alias("verdict"),
    )
