"""Block orders per symbol across all portfolios: crossed internally, with the rest sent to market.

Each side's fills, whether crossed or from a broker, are allocated by the largest remainder method.
One symbol may account for a third of all orders, so remainders are ranked in range blocks rather
than in a single task. Integer arithmetic ensures that rounding never loses or creates shares.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from plumbline.functions.numeric import null_to_zero, total
from plumbline.functions.text import normalize_symbol
from plumbline.operators.ordered import assign_range_blocks, with_exclusive_prefix_sums
from plumbline.operators.relational import explode_values, salted_lookup_join
from plumbline.session import materialize

BUY, SELL = "Add", "Trim"

_SIDE_KEY = ["symbol", "direction"]
_ORDER_COLUMNS = ["holding_id", "portfolio_id", *_SIDE_KEY, "shares"]
# Wide enough for any bigint, and the product of two such values is still exact.
_WIDE_DECIMAL_TYPE = "decimal(19, 0)"


def block_orders(orders: DataFrame) -> DataFrame:
    """Aggregate `build_whole_share_orders` rows into crossed and market shares per normalized symbol.

    `direction` is that of the larger side, or null if the sides are equal. `price` is the
    share-weighted average of the orders' quotes. Zero-share orders are ignored. Blank symbols are
    grouped under null and never crossed.
    """
    bought, sold = (
        total(when(col("direction") == side, col("shares"))) for side in (BUY, SELL)
    )
    crossed = when(isnull("symbol"), 0).otherwise(least(bought, sold))
    return (
        _clean_orders(orders)
        .groupBy("symbol")
        .agg(
            count("*").alias("n_orders"),
            bought.alias("bought"),
            sold.alias("sold"),
            crossed.alias("crossed_shares"),
            when(bought > sold, BUY).when(bought < sold, SELL).alias("direction"),
            (bought + sold - 2 * crossed).alias("market_shares"),
            (F.sum(col("shares") * col("price")) / F.sum("shares")).alias("price"),
        )
    )


def crossed_orders(orders: DataFrame) -> DataFrame:
    """Split each order into `crossed_shares`, matched with other portfolios, and `market_shares`.

    A symbol's smaller side crosses in full, and `allocate_fills` distributes that quantity over the
    larger side. `orders` is read several times, so materialize it first if it is derived.
    """
    crosses = block_orders(orders).select(
        "symbol", col("crossed_shares").alias("filled")
    )
    allocations = allocate_fills(
        orders, explode_values(crosses, "direction", [BUY, SELL], "string")
    )
    share_exprs = "filled AS crossed_shares", "shares - filled AS market_shares"
    return allocations.selectExpr(*_ORDER_COLUMNS, *share_exprs)


def allocate_fills(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Allocate `symbol, direction, filled` rows to orders, returning whole shares as `filled`.

    Each order gets its pro rata share of its side's fills, rounded down. Leftover shares go to the
    largest remainders, with ties broken by lowest `holding_id`. Fills are summed per side, so a
    negative fill offsets another. Allocations are capped at the ordered quantity.
    """
    valid_orders = _clean_orders(orders).select(*_ORDER_COLUMNS)
    order_totals = valid_orders.groupBy(*_SIDE_KEY).agg(F.sum("shares").alias("wanted"))
    fills_by_side = fills.withColumn("symbol", normalize_symbol("symbol")).groupBy(
        *_SIDE_KEY
    )
    side_totals = order_totals.join(
        fills_by_side.agg(F.sum("filled").alias("got")), _SIDE_KEY, "left"
    )
    side_totals = side_totals.withColumn(
        "got", least(greatest("got", lit(0)), "wanted")
    )

    numerator = col("shares").cast(_WIDE_DECIMAL_TYPE) * col("got").cast(
        _WIDE_DECIMAL_TYPE
    )
    remainder = null_to_zero((numerator % col("wanted")).cast("bigint"))
    allocation_cols = {
        "filled": null_to_zero(_pro_rata_shares(numerator)),
        "rest": remainder,
        "lacking": col("wanted") - remainder,
    }
    allocations = materialize(
        salted_lookup_join(
            valid_orders, materialize(side_totals), _SIDE_KEY, ["holding_id"], "left"
        )
    )
    allocations = allocations.withColumns(allocation_cols)
    rank_order = ["lacking", "holding_id"]

    # A side's fractional remainders sum to exactly the shares left over after rounding down.
    candidates = assign_range_blocks(
        allocations.filter("rest > 0"), *_SIDE_KEY, *rank_order
    )
    remainder_totals = {"spare": col("rest").cast(_WIDE_DECIMAL_TYPE)}
    ranked = with_exclusive_prefix_sums(
        candidates, _SIDE_KEY, rank_order, remainder_totals, n_ahead=lit(1)
    )
    extra_share = (col("n_ahead") < _pro_rata_shares(col("spare"))).cast("bigint")
    adjusted = ranked.select(
        *_ORDER_COLUMNS, (col("filled") + extra_share).alias("filled")
    )
    return adjusted.union(
        allocations.filter("rest = 0").select(*_ORDER_COLUMNS, "filled")
    )


def _clean_orders(orders: DataFrame) -> DataFrame:
    return orders.filter("shares > 0").withColumn("symbol", normalize_symbol("symbol"))


def _pro_rata_shares(numerator: Column) -> Column:
    return call_function("div", numerator, col("wanted"))
