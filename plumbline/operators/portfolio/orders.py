"""Convert rebalancing suggestions to whole-share orders, subject to cash and position limits.

Each asset class's trade amount is first allocated pro rata by position value, rounded down to whole
shares. The remainder is then allocated greedily in ascending price order. This has a closed form
using prefix sums: positions are filled completely up to the first one the budget can't cover, and
the budget left after that one is below every later price. As a result, no position could trade
another share, and a portfolio never has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, inline, least, lit, when

from plumbline.functions.numeric import null_to_zero
from plumbline.operators.ordered import assign_range_blocks, with_exclusive_prefix_sums
from plumbline.operators.portfolio.actions import position_limit, rebalance_trades
from plumbline.operators.portfolio.policies import (
    asset_class_field,
    build_portfolio_book,
)
from plumbline.operators.portfolio.valuation import with_position_value
from plumbline.operators.relational import salted_lookup_join
from plumbline.session import reliable_checkpoint, materialize

CASH_CLASS = "cash"

_CLASS_KEY = ["portfolio_id", "asset_class"]
_PRICE_ASC_ORDER = ["price", "holding_id"]
# Dollar tolerance added to limits so that floating-point error can't decide an exact tie.
_ROUNDING_TOLERANCE = 1e-6


def build_whole_share_orders(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return the `shares` each position sells or buys to execute `build_rebalance_actions`.

    Emits one row per position with a symbol and a positive quantity and price, provided its asset
    class is not cash and has an action, and its portfolio value is positive. Duplicate symbols are
    not merged.

    - An asset class never trades more than its action's amount.
    - A position never sells more than it holds or buys beyond `max_single_position`.
    - A portfolio's purchases are capped at its sale proceeds plus any positive cash balance. If
      funds are insufficient, every class's amount is scaled down by the same ratio before the
      remainder is allocated.
    """
    positions = assign_range_blocks(
        _get_tradable_positions(holdings, portfolios), "portfolio_id", *_PRICE_ASC_ORDER
    )
    is_sale = col("direction") == "Trim"
    sales = reliable_checkpoint(_allocate_shares(positions.filter(is_sale), lit(1.0)))

    shares = col("base") + col("extra")
    proceeds = sales.groupBy("portfolio_id").agg(
        F.sum(shares * col("price")).alias("proceeds")
    )
    buy_positions = salted_lookup_join(
        positions.filter(~is_sale),
        materialize(proceeds),
        "portfolio_id",
        ["holding_id"],
        "left",
    ).withColumn("funds", col("cash") + null_to_zero("proceeds") + _ROUNDING_TOLERANCE)
    funding_ratio = least(col("funds") / col("all_purchases"), lit(1.0))
    requested_purchases = reliable_checkpoint(
        _allocate_shares(buy_positions, funding_ratio)
    )
    purchases = _cap_extra_shares_to_budget(
        requested_purchases, ["portfolio_id"], "funds"
    )

    position_cols = [
        "holding_id",
        "portfolio_id",
        "symbol",
        "asset_class",
        "direction",
        "price",
    ]
    output_cols = [
        *position_cols,
        shares.alias("shares"),
        (shares * col("price")).alias("order_value"),
    ]
    return sales.select(*output_cols).union(purchases.select(*output_cols))


def _get_tradable_positions(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Return tradable positions with their asset class's action and share limit (`room`)."""
    can_trade = col("symbol").isNotNull() & (col("quantity") > 0) & (col("price") > 0)
    positions = with_position_value(holdings).filter(
        can_trade & (col("asset_class") != CASH_CLASS)
    )
    positions = positions.select(
        "holding_id", *_CLASS_KEY, "symbol", "quantity", "price", "value"
    )

    total_purchases = F.sum(when(col("direction") == "Add", col("amount")))
    cash = greatest(asset_class_field("classes", lit(CASH_CLASS), "value"), lit(0.0))
    actions = (
        build_portfolio_book(holdings, portfolios)
        .filter(col("total_value") > 0)
        .select(
            "portfolio_id",
            cash.alias("cash"),
            (position_limit() * col("total_value") + _ROUNDING_TOLERANCE).alias(
                "largest"
            ),
            inline(rebalance_trades()),
        )
        .select(*_CLASS_KEY, "direction", "cash", "largest", "amount")
        .withColumn("amount", col("amount") + _ROUNDING_TOLERANCE)
        .join(
            positions.groupBy(*_CLASS_KEY).agg(F.sum("value").alias("class_value")),
            _CLASS_KEY,
        )
        .withColumn(
            "all_purchases", total_purchases.over(Window.partitionBy("portfolio_id"))
        )
    )
    max_buy_shares = greatest((col("largest") - col("value")) / col("price"), lit(0.0))
    max_shares = when(col("direction") == "Trim", col("quantity")).otherwise(
        max_buy_shares
    )
    joined = salted_lookup_join(
        positions, materialize(actions), _CLASS_KEY, ["holding_id"]
    )
    return joined.withColumn("room", floor(max_shares)).drop("quantity", "largest")


def _allocate_shares(positions: DataFrame, funding_ratio: Column) -> DataFrame:
    """Add `base` shares, pro rata by value, and `extra` shares from the class's remaining amount."""
    pro_rata_shares = (
        funding_ratio
        * col("amount")
        * (col("value") / col("class_value"))
        / col("price")
    )
    with_base = positions.withColumn("base", least("room", floor(pro_rata_shares)))
    with_extra = with_base.withColumn("extra", col("room") - col("base"))
    return _cap_extra_shares_to_budget(with_extra, _CLASS_KEY, "amount")


def _cap_extra_shares_to_budget(
    df: DataFrame, key_cols: Sequence[str], budget_col: str
) -> DataFrame:
    """Cap `extra` shares at the budget remaining for each key after all its `base` shares."""
    price = col("price")
    base_cost = col("base") * price
    extra_cost = col("extra") * price
    with_sums = with_exclusive_prefix_sums(
        df, key_cols, _PRICE_ASC_ORDER, {"spent": base_cost}, taken=extra_cost
    )
    remaining_budget = greatest(col(budget_col) - col("spent") - col("taken"), lit(0.0))
    capped_extra = least("extra", floor(remaining_budget / price))
    return with_sums.withColumn("extra", capped_extra).drop("spent", "taken")
