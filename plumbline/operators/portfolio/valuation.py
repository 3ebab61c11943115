"""Portfolio valuation and allocation. Each holdings row is treated as a separate position.

An omnibus portfolio can account for a large share of all rows, so this module avoids window
functions over a portfolio's positions. Totals use aggregations instead, which are partially
aggregated in each task before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from plumbline.functions.numeric import total
from plumbline.functions.text import normalize_symbol
from plumbline.operators.relational import (
    MAX_HOT_KEYS,
    disable_broadcast,
    repartition_for_compute,
    get_top_k_per_key,
)

TOP_POSITIONS = 5

_IDS_PER_SLICE = 4096
_MAX_SLICES = 1 << 16


def with_position_value(holdings: DataFrame) -> DataFrame:
    """Add `value` (quantity times price), which is null if either input is null."""
    return holdings.withColumn("value", col("quantity") * col("price"))


def _zero_if_negligible(amount: Column, zero_tolerance: float) -> Column:
    """Return `amount`, or exactly 0 if it is within `zero_tolerance` of 0 (rounding error)."""
    return when(F.abs(amount) > zero_tolerance, amount).otherwise(0.0)


def value_holdings(
    holdings: DataFrame, zero_tolerance: float = 0.0, totals: DataFrame | None = None
) -> DataFrame:
    """Add each position's `value`, its portfolio's `total_value`, and its `weight` in that total.

    A total within `zero_tolerance` of 0 is treated as 0. Precomputed `totals` (one row per
    portfolio with `n_positions` and `total_value`) are used as is and save a scan of holdings.
    """
    positions = with_position_value(holdings)
    joined = (
        _join_computed_totals(positions, zero_tolerance)
        if totals is None
        else _join_stored_totals(positions, totals)
    )
    weight = try_divide("value", "total_value").alias("weight")
    return joined.select(*holdings.columns, "value", "total_value", weight)


def _join_computed_totals(positions: DataFrame, zero_tolerance: float) -> DataFrame:
    """Compute each portfolio's `total_value` and join it back, salted by holding ID range.

    IDs are unique, so a large portfolio spans many salt values (`slice`), while a small one usually
    has only one.
    """
    join_keys = ["portfolio_id", "slice"]
    salted = positions.withColumn(
        "slice", floor(col("holding_id") / _IDS_PER_SLICE) % _MAX_SLICES
    )
    total_value = _zero_if_negligible(
        F.sum("value").over(Window.partitionBy("portfolio_id")), zero_tolerance
    )
    totals = (
        salted.groupBy(*join_keys)
        .agg(total("value").alias("value"))
        .select(*join_keys, total_value.alias("total_value"))
    )
    return salted.join(totals, join_keys, "left")


def _join_stored_totals(positions: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each portfolio's stored `total_value`, salting the key in proportion to `n_positions`.

    Only the `MAX_HOT_KEYS` largest portfolios are salted, which bounds the broadcast size.
    """
    key = "portfolio_id"
    n_positions = col("n_positions")
    holding_id = col("holding_id")
    largest = (
        totals.filter(n_positions > _IDS_PER_SLICE)
        .orderBy(n_positions.desc(), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = largest.select(
        key, least(ceil(n_positions / _IDS_PER_SLICE), lit(_MAX_SLICES)).alias("n")
    )
    # Rows with a null portfolio ID never match, so they can be spread across all slices.
    n_slices = coalesce("n", when(isnull(key), _MAX_SLICES), lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), key, "left")
            .withColumn("slice", salt)
            .drop("n")
        )

    salted_positions = with_salt(
        positions, when(holding_id.isNotNull(), pmod(xxhash64(holding_id), n_slices))
    )
    stored_totals = totals.select(key, "total_value").filter(isnotnull(key))
    replicated_totals = with_salt(
        stored_totals, explode(sequence(lit(0), n_slices - 1))
    )
    return salted_positions.join(
        disable_broadcast(replicated_totals), [key, "slice"], "left"
    )


def compute_asset_allocation(holdings: DataFrame) -> DataFrame:
    """Compute value and weight per asset class, excluding unclassified positions from both."""
    classified_value = F.sum("value").over(Window.partitionBy("portfolio_id"))
    return (
        with_position_value(holdings)
        .filter(col("asset_class").isNotNull())
        .groupBy("portfolio_id", "asset_class")
        .agg(total("value").alias("value"))
        .withColumn("weight", try_divide("value", classified_value))
    )


def compute_user_allocation(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute value and weight per asset class across all of a user's portfolios."""
    classified_value = F.sum("value").over(Window.partitionBy("user_id"))
    return (
        compute_asset_allocation(holdings)
        .join(portfolios, "portfolio_id")
        .groupBy("user_id", "asset_class")
        .agg(count("*").alias("n_portfolios"), F.sum("value").alias("value"))
        .withColumn("weight", try_divide("value", classified_value))
    )


def position_size_order() -> list[Column]:
    """Return the sort order within a portfolio: value descending, with deterministic tiebreakers."""
    return [desc_nulls_last("value"), asc_nulls_last("symbol"), asc("holding_id")]


def rank_largest_positions(holdings: DataFrame, k: int = TOP_POSITIONS) -> DataFrame:
    ranked = get_top_k_per_key(
        with_position_value(holdings), ["portfolio_id"], position_size_order(), k
    )
    return ranked.select(
        "portfolio_id", "rank", "holding_id", "symbol", "asset_class", "value"
    )


def get_top_positions(holdings: DataFrame, k: int = TOP_POSITIONS) -> DataFrame:
    """Return each portfolio's `k` largest positions with their weight in the full portfolio."""
    totals = (
        with_position_value(holdings)
        .groupBy("portfolio_id")
        .agg(total("value").alias("total_value"))
    )
    return (
        rank_largest_positions(holdings, k)
        .join(disable_broadcast(totals), "portfolio_id")
        .withColumn("weight", try_divide("value", "total_value"))
        .drop("total_value")
    )


def compute_portfolio_totals(
    holdings: DataFrame, zero_tolerance: float = 0.0
) -> DataFrame:
    """Aggregate `n_positions`, `total_value`, `herfindahl_index` and `classes` per portfolio.

    `classes` is an array of `(asset_class, value)` sorted by asset class, nulls first. It is all
    the policy analytics need, and its size is independent of the number of positions.
    """
    value = col("value")
    class_totals = (
        with_position_value(holdings)
        .groupBy("portfolio_id", "asset_class")
        .agg(
            count("*").alias("n_positions"),
            total(value).alias("value"),
            total(value * value).alias("squares"),
        )
    )
    by_portfolio = repartition_for_compute(class_totals, "portfolio_id").groupBy(
        "portfolio_id"
    )
    total_value = _zero_if_negligible(F.sum(value), zero_tolerance)
    classified_value = _zero_if_negligible(
        F.sum(when(col("asset_class").isNotNull(), value)), zero_tolerance
    )
    return by_portfolio.agg(
        F.sum("n_positions").alias("n_positions"),
        total_value.alias("total_value"),
        classified_value.alias("classified_value"),
        try_divide(F.sum("squares"), total_value * total_value).alias(
            "herfindahl_index"
        ),
        sort_array(collect_list(struct("asset_class", value))).alias("classes"),
    )


def herfindahl_index(holdings: DataFrame) -> DataFrame:
    """Compute the sum of squared position weights: 1/n for n equal positions, 1 for just one."""
    value = col("value")
    index = try_divide(F.sum(value * value), F.sum(value) * F.sum(value))
    return (
        with_position_value(holdings)
        .groupBy("portfolio_id")
        .agg(index.alias("herfindahl_index"))
    )


def compute_factor_exposures(holdings: DataFrame) -> DataFrame:
    """Compute weighted beta and duration, and their weight coverage, per portfolio and theme."""
    value = col("value")
    amounts = {"weight": value}
    for factor in ("beta", "duration"):
        amounts[f"{factor}_exposure"] = value * col(factor)
        amounts[f"{factor}_weight"] = when(col(factor).isNotNull(), value)
    is_portfolio_level = col("theme").isNull()
    total_value = F.max(when(is_portfolio_level, col("weight"))).over(
        Window.partitionBy("portfolio_id")
    )
    return (
        with_position_value(holdings)
        .fillna({"theme": "unassigned"})
        .groupingSets(
            [["portfolio_id"], ["portfolio_id", "theme"]], "portfolio_id", "theme"
        )
        .agg(*(total(amount).alias(name) for name, amount in amounts.items()))
        .withColumn("total_value", total_value)
        .filter(col("total_value") != 0)
        .select(
            "portfolio_id",
            when(is_portfolio_level, "portfolio").otherwise("theme").alias("level"),
            coalesce("theme", lit("all")).alias("theme"),
            *(try_divide(name, "total_value").alias(name) for name in amounts),
        )
    )


def compute_cost_basis(holdings: DataFrame) -> DataFrame:
    """Aggregate lots by normalized symbol into quantity, cost basis and unrealized P&L."""
    quantity = col("quantity")
    price = col("price")
    unit_cost = col("unit_cost")
    total_cost = F.sum(quantity * unit_cost)
    return (
        holdings.withColumn("symbol", normalize_symbol("symbol"))
        .dropna(subset=["symbol", "quantity"])
        .groupBy("portfolio_id", "symbol")
        .agg(
            count("*").alias("n_lots"),
            F.sum(quantity).alias("quantity"),
            F.sum(quantity * price).alias("market_value"),
            total_cost.alias("cost_basis"),
            try_divide(total_cost, F.sum(when(unit_cost.isNotNull(), quantity))).alias(
                "average_cost"
            ),
            F.sum(quantity * (price - unit_cost)).alias("unrealized_pnl"),
        )
    )
