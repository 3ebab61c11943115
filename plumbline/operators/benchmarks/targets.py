"""Drift of each benchmark's member lists from the approved target weights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, when

from plumbline.functions.numeric import null_to_zero
from plumbline.operators.benchmarks.membership import LIST_KEY
from plumbline.operators.relational import (
    salted_lookup_join,
    union_all,
    with_group_totals,
)
from plumbline.session import reliable_checkpoint, materialize

TARGET_KEY = ["benchmark_id", "effective_date"]


def get_effective_targets(constituents: DataFrame, targets: DataFrame) -> DataFrame:
    """Match each list to the latest target `effective_date` on or before its `as_of_date`.

    Lists without a target are dropped. Both inputs are reduced to distinct dates first, so window
    partition size is bounded by the number of dates.
    """
    key_dfs = [constituents.select(*LIST_KEY), targets.select(*TARGET_KEY)]
    dates = union_all(key_dfs, fill_missing=True).distinct()
    event_date = coalesce("as_of_date", "effective_date")
    benchmark_window = Window.partitionBy("benchmark_id").orderBy(
        event_date, asc_nulls_last("effective_date")
    )
    return dates.withColumn(
        "effective_date", F.max("effective_date").over(benchmark_window)
    ).dropna()


def compute_target_weight_drift(
    constituents: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return actual and target weights, `drift` and `status` for each ticker in a list or its target.

    Each target fully replaces the previous one, and an absent or null weight counts as 0.
    `list_drift` is half the list's total absolute drift: the one-way turnover needed to meet the target.
    """
    effective_targets = materialize(get_effective_targets(constituents, targets))
    actual_weights = constituents.select(
        *LIST_KEY, "ticker", null_to_zero("weight").alias("weight")
    )
    target_weights = targets.withColumn("target_weight", null_to_zero("target_weight"))
    weight_dfs = [
        salted_lookup_join(actual_weights, effective_targets, LIST_KEY, ["ticker"]),
        salted_lookup_join(target_weights, effective_targets, TARGET_KEY, ["ticker"]),
    ]
    # The aggregation acts as a full outer join that also deduplicates.
    weight = F.max("weight")
    target_weight = F.max("target_weight")
    status = when(target_weight.isNull(), "untargeted").when(weight.isNull(), "unheld")
    ticker_drift = (
        union_all(weight_dfs, fill_missing=True)
        .groupBy(*LIST_KEY, "ticker", "effective_date")
        .agg(
            null_to_zero(weight).alias("weight"),
            null_to_zero(target_weight).alias("target_weight"),
            (null_to_zero(weight) - null_to_zero(target_weight)).alias("drift"),
            status.otherwise("matched").alias("status"),
        )
    )
    list_drift_agg = (F.sum, F.abs("drift") / 2)
    return with_group_totals(
        reliable_checkpoint(ticker_drift), LIST_KEY, "ticker", list_drift=list_drift_agg
    )
