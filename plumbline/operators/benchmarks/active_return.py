"""Attribution of a benchmark's active return over its parent to sector allocation and selection.

Uses the Brinson-Fachler (1985) decomposition, computed daily and summed over each month.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    get,
    lit,
    map_from_entries,
    map_zip_with,
    struct,
    when,
)

from plumbline.functions.numeric import null_to_zero
from plumbline.operators.benchmarks.attribution import (
    DAYS_OF_MONTH,
    build_member_monthly_returns,
)
from plumbline.operators.benchmarks.composition import UNKNOWN
from plumbline.operators.benchmarks.membership import (
    deduplicate_members,
    filter_latest_lists,
)
from plumbline.operators.relational import ROWS_PER_TASK, repartition_for_compute
from plumbline.session import materialize


def find_broadest_benchmark(constituents: DataFrame) -> str | None:
    """Return the id with the most positive weights on the latest list date (ties: smallest id)."""
    grouped = deduplicate_members(
        filter_latest_lists(constituents).filter("weight > 0")
    ).groupBy("benchmark_id")
    top_row = grouped.count().orderBy(desc("count"), "benchmark_id").first()
    return top_row and top_row["benchmark_id"]


def active_return_attribution(
    constituents: DataFrame,
    prices: DataFrame,
    as_of: date,
    parent_id: str | None = None,
) -> DataFrame:
    """Compute `allocation` and `selection` effects versus a parent, by benchmark, month and sector.

    The parent defaults to the result of `find_broadest_benchmark`. Each day includes only members
    with a positive weight and a return, and days are skipped unless both benchmarks have such
    members. For a sector the parent doesn't hold, the parent's overall return is used. Summed over
    all sectors, the two effects equal the sum of the daily active returns.
    """
    parent_id = lit(parent_id or find_broadest_benchmark(constituents)).cast("string")
    is_parent = col("benchmark_id") == parent_id
    profiles = _build_sector_profiles(constituents, prices, as_of)
    parent_cols = (
        col(name).alias(f"parent_{name}") for name in ("weights", "returns", "sectors")
    )
    # Safe to broadcast: one row per month and one entry per sector, for any number of benchmarks
    # or members.
    parent_profile = broadcast(profiles.filter(is_parent).select("month", *parent_cols))

    def is_common_day(day_idx: Column) -> Column:
        return (
            get("weights", day_idx).isNotNull()
            & get("parent_weights", day_idx).isNotNull()
        )

    effects = explode(map_zip_with("sectors", "parent_sectors", _sector_effects))
    return (
        profiles.filter(~is_parent)
        .join(parent_profile, "month")
        .withColumn("days", F.filter(lit(list(DAYS_OF_MONTH)), is_common_day))
        .select("benchmark_id", "month", effects.alias("sector", "effects"))
        .filter(col("effects").isNotNull())
        .select(
            "benchmark_id", parent_id.alias("parent_id"), "month", "sector", "effects.*"
        )
    )


def _sector_effects(_sector: Column, own: Column, theirs: Column) -> Column:
    """Sum a sector's allocation and selection effects over a month's common `days`.

    `own` is the benchmark's sector profile and `theirs` is the parent's. The result is null if
    neither holds the sector on any of those days.
    """

    def sector_weight(day_idx: Column) -> Column:
        return null_to_zero(own["weights"][day_idx]) / get("weights", day_idx)

    def parent_return(day_idx: Column) -> Column:
        return coalesce(theirs["returns"][day_idx], get("parent_returns", day_idx))

    def allocation(day_idx: Column) -> Column:
        parent_weight = null_to_zero(theirs["weights"][day_idx]) / get(
            "parent_weights", day_idx
        )
        return (sector_weight(day_idx) - parent_weight) * (
            parent_return(day_idx) - get("parent_returns", day_idx)
        )

    def selection(day_idx: Column) -> Column:
        return sector_weight(day_idx) * null_to_zero(
            own["returns"][day_idx] - parent_return(day_idx)
        )

    def sum_over_days(effect: Callable[[Column], Column]) -> Column:
        return aggregate("days", lit(0.0), lambda acc, day_idx: acc + effect(day_idx))

    def is_held_by_either(day_idx: Column) -> Column:
        return (
            theirs["weights"][day_idx].isNotNull() | own["weights"][day_idx].isNotNull()
        )

    total_selection = when(own.isNotNull(), sum_over_days(selection)).otherwise(0.0)
    effects = struct(
        sum_over_days(allocation).alias("allocation"),
        total_selection.alias("selection"),
    )
    return when(exists("days", is_held_by_either), effects)


def _build_sector_profiles(
    constituents: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Build daily `weights` and mean `returns` per benchmark and month, overall and by `sectors`.

    Each month's days are packed into one array to avoid shuffling a row per day. Members are
    aggregated only after the shuffle: the input is partitioned by ticker, so few rows in a task
    share a group, and map-side aggregation would only consume memory.

    That shuffle co-locates each benchmark-month, so the sector roll-up needs no second shuffle.
    Only benchmarks too large for one task are also partitioned by sector, and merged afterwards.
    """
    n_rows, large_ids = _benchmark_sizes(constituents)
    key = ["benchmark_id", "month"]
    weight = col("weight")
    members = build_member_monthly_returns(constituents, prices, as_of, "sector")
    holdings = members.filter(weight > 0).fillna({"sector": UNKNOWN}).drop("ticker")
    is_large = col("benchmark_id").isin(large_ids)
    partition_key = [*key, "part"] if large_ids else key
    partitioned = repartition_for_compute(
        holdings.withColumn("part", when(is_large, col("sector"))),
        *partition_key,
        n_rows=n_rows,
    )
    daily_weights = [
        when(get("returns", day_idx).isNotNull(), weight) for day_idx in DAYS_OF_MONTH
    ]
    profiles = materialize(
        _roll_up_sectors(
            _aggregate_daily_returns(
                partitioned, [*partition_key, "sector"], daily_weights
            ),
            partition_key,
        ).drop("part")
    )
    if not large_ids:
        return profiles
    large_sectors = profiles.filter(is_large).select(
        *key, explode("sectors").alias("sector", "sums")
    )
    large_profiles = _roll_up_sectors(
        large_sectors.select(*key, "sector", "sums.*"), key
    )
    return profiles.filter(~is_large).unionByName(large_profiles)


def _benchmark_sizes(constituents: DataFrame) -> tuple[int, list[str]]:
    """Return the row count and the ids of benchmarks over `ROWS_PER_TASK`, at most one per task."""
    large_ids_agg = collect_list(
        when(col("count") > ROWS_PER_TASK, col("benchmark_id"))
    )
    n_rows, large_ids = (
        constituents.groupBy("benchmark_id")
        .count()
        .agg(F.sum("count"), large_ids_agg)
        .first()
    )
    return n_rows or 0, large_ids


def _roll_up_sectors(sectors: DataFrame, key: list[str]) -> DataFrame:
    """Aggregate sector rows by `key`, keeping the per-sector values in a `sectors` map."""
    entries = collect_list(struct("sector", struct("weights", "returns")))
    weights = [get("weights", day_idx) for day_idx in DAYS_OF_MONTH]
    return _aggregate_daily_returns(
        sectors, key, weights, map_from_entries(entries).alias("sectors")
    )


def _aggregate_daily_returns(
    df: DataFrame, key: list[str], weights: list[Column], *extra_aggs: Column
) -> DataFrame:
    """Aggregate by `key` into daily arrays of total `weights` and weighted mean `returns`."""
    total_weights = [F.sum(weight) for weight in weights]
    weighted_sums = [
        F.sum(weight * get("returns", day_idx))
        for day_idx, weight in enumerate(weights)
    ]
    means = [
        weighted_sum / total
        for weighted_sum, total in zip(weighted_sums, total_weights)
    ]
    daily_aggs = array(*total_weights).alias("weights"), array(*means).alias("returns")
    return df.groupBy(*key).agg(*daily_aggs, *extra_aggs)
