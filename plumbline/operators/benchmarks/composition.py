"""Benchmark composition and its changes between rebalances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
    when,
)

from plumbline.functions.numeric import null_to_zero, total
from plumbline.operators.benchmarks.membership import (
    LIST_KEY,
    deduplicate_members,
    get_list_dates,
    filter_latest_lists,
    with_benchmark_names,
)
from plumbline.operators.relational import (
    lookup_join,
    salted_lookup_join,
    sort_with_salt,
    repartition_if_large,
    get_top_k_per_key,
)
from plumbline.session import reliable_checkpoint

DIMENSIONS = ("sector", "country")
UNKNOWN = "Unknown"


def explode_dimensions(dimensions: Sequence[str] = DIMENSIONS) -> Column:
    """Return a generator expression that emits a `dimension, bucket` row per dimension column."""
    entries = [
        struct(
            lit(name).alias("dimension"), coalesce(name, lit(UNKNOWN)).alias("bucket")
        )
        for name in dimensions
    ]
    return inline(array(*entries))


def get_latest_constituents(
    constituents: DataFrame,
    master: DataFrame,
    per_benchmark: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Return the stored member rows for the latest rebalance date.

    If `ordered`, sort by benchmark and descending weight.
    """
    members = with_benchmark_names(
        filter_latest_lists(constituents, per_benchmark), master, "ticker"
    ).select(
        "as_of_date", "benchmark_id", "benchmark_name", "ticker", "weight", *DIMENSIONS
    )
    sort_cols = "benchmark_id", desc_nulls_last("weight"), "ticker"
    return sort_with_salt(members, *sort_cols) if ordered else members


def get_top_constituents(
    constituents: DataFrame, master: DataFrame, k: int = 10, per_benchmark: bool = False
) -> DataFrame:
    """Return each benchmark's top `k` members by weight on the latest rebalance date."""
    members = deduplicate_members(
        filter_latest_lists(constituents, per_benchmark), "weight", *DIMENSIONS
    )
    top_members = get_top_k_per_key(
        members, ["benchmark_id"], [desc_nulls_last("weight"), asc("ticker")], k
    )
    return with_benchmark_names(top_members, master).select(
        "benchmark_id", "benchmark_name", "rank", "ticker", "weight", *DIMENSIONS
    )


def compute_composition_exposure(
    constituents: DataFrame, per_benchmark: bool = False
) -> DataFrame:
    """Aggregate member count and weight by sector, country and both, on the latest rebalance date."""
    members = deduplicate_members(
        filter_latest_lists(constituents, per_benchmark), "weight", *DIMENSIONS
    )
    levels = [["sector"], ["country"], ["sector", "country"]]
    grouped = (
        members.fillna(UNKNOWN, list(DIMENSIONS))
        .groupingSets(
            [["benchmark_id", *level] for level in levels], "benchmark_id", *DIMENSIONS
        )
        .agg(count("*").alias("n_members"), total("weight").alias("weight"))
    )
    grouped_dimensions = [when(col(name).isNotNull(), name) for name in DIMENSIONS]
    return grouped.select(
        "benchmark_id",
        concat_ws("_", *grouped_dimensions).alias("level"),
        *DIMENSIONS,
        "n_members",
        "weight"
    ).fillna("All", list(DIMENSIONS))


def compute_sector_country_tilts(constituents: DataFrame) -> DataFrame:
    """Compute each benchmark's sector and country shares minus those of the broadest benchmark."""
    holdings = filter_latest_lists(constituents).filter("weight > 0")
    dimension_window = Window.partitionBy("benchmark_id", "dimension")
    shares = (
        deduplicate_members(holdings, "weight", *DIMENSIONS)
        .select("benchmark_id", "weight", explode_dimensions())
        .groupBy("benchmark_id", "dimension", "bucket")
        .agg(count("*").alias("n_members"), F.sum("weight").alias("weight"))
        .withColumn("share", col("weight") / F.sum("weight").over(dimension_window))
    )
    # Each profile has one map entry per sector and per country, regardless of the member count.
    profiles = reliable_checkpoint(
        shares.groupBy("benchmark_id").agg(
            F.sum("n_members").alias("breadth"),
            map_from_entries(
                collect_list(struct(struct("dimension", "bucket"), "share"))
            ).alias("shares"),
        )
    )
    broadest = profiles.orderBy(desc("breadth"), "benchmark_id").limit(1)
    parent = broadest.select(struct("benchmark_id", "shares")).scalar()
    all_buckets = array_union(map_keys("shares"), map_keys("parent.shares"))
    return (
        profiles.withColumn("parent", parent)
        .filter(col("benchmark_id") != col("parent.benchmark_id"))
        .withColumn("held", explode(all_buckets))
        .select(
            "benchmark_id",
            col("parent.benchmark_id").alias("parent_id"),
            "held.*",
            null_to_zero(try_element_at("shares", "held")).alias("share"),
            null_to_zero(try_element_at("parent.shares", "held")).alias("parent_share"),
        )
        .withColumn("tilt", col("share") - col("parent_share"))
    )


def compute_constituent_drift(
    constituents: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Compare each benchmark's latest weights with `targets`, or by default with its previous list.

    If given, `targets` has the columns `benchmark_id, ticker, weight`, and `target_date` is null.
    """
    latest_lists = get_list_dates(constituents).filter(col("next_list_date").isNull())
    if targets is None:
        changes = _compare_with_previous_list(constituents, latest_lists)
    else:
        lists_with_targets = latest_lists.join(
            targets, "benchmark_id", "left_semi"
        ).select(*LIST_KEY)
        actual_weights = lookup_join(
            constituents, lists_with_targets, LIST_KEY
        ).withColumn("is_new", lit(True))
        target_weights = lookup_join(
            targets, lists_with_targets, "benchmark_id"
        ).withColumn("is_new", lit(False))
        combined = actual_weights.select(*target_weights.columns).unionByName(
            target_weights
        )
        with_null_date = combined.withColumn("previous_date", lit(None).cast("date"))
        changes = _align_weights(with_null_date, constituents.count() + targets.count())
    change_type = (
        when(~col("on_old"), "added").when(~col("on_new"), "dropped").otherwise("kept")
    )
    return changes.select(
        "benchmark_id",
        "ticker",
        "as_of_date",
        col("previous_date").alias("target_date"),
        col("new_weight").alias("weight"),
        col("old_weight").alias("target_weight"),
        (col("new_weight") - col("old_weight")).alias("drift"),
        change_type.alias("change"),
    )


def compute_rebalance_turnover(constituents: DataFrame) -> DataFrame:
    """Compute added and dropped member counts and one-way turnover for each rebalance after the first."""
    return (
        _compare_with_previous_list(constituents, get_list_dates(constituents))
        .groupBy(*LIST_KEY, "previous_date")
        .agg(
            count_if("on_new").alias("n_members"),
            count_if(~col("on_old")).alias("n_added"),
            count_if(~col("on_new")).alias("n_dropped"),
            (F.sum(F.abs(col("new_weight") - col("old_weight"))) / 2).alias("turnover"),
        )
    )


def _compare_with_previous_list(
    constituents: DataFrame, list_dates: DataFrame
) -> DataFrame:
    """Apply `_align_weights` to each list in `list_dates` and its previous list."""
    comparisons = (
        list_dates.filter(col("previous_date").isNotNull())
        .withColumn("list_date", explode(array("as_of_date", "previous_date")))
        .withColumn("is_new", col("list_date") == col("as_of_date"))
    )
    members = constituents.withColumnRenamed("as_of_date", "list_date")
    join_keys = ["benchmark_id", "list_date"]
    weights = salted_lookup_join(members, comparisons, join_keys, ["ticker"])
    return _align_weights(weights, 2 * constituents.count())


def _align_weights(weights: DataFrame, max_rows: int) -> DataFrame:
    """Return one row per comparison and ticker, with its old and new weights.

    The aggregation acts as a full outer join that also deduplicates. It holds at least half of its
    rows in memory, and they compress so well that partitions sized by bytes would contain millions
    of rows. The input is therefore repartitioned by row count first.
    """
    is_new, weight = col("is_new"), col("weight")
    group_keys = [*LIST_KEY, "previous_date", "ticker"]
    repartitioned = repartition_if_large(
        weights.select(*group_keys, is_new, weight), *group_keys, n_rows=max_rows
    )
    return repartitioned.groupBy(*group_keys).agg(
        bool_or(is_new).alias("on_new"),
        bool_or(~is_new).alias("on_old"),
        null_to_zero(F.max(when(is_new, weight))).alias("new_weight"),
        null_to_zero(F.max(when(~is_new, weight))).alias("old_weight"),
    )
