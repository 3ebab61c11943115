"""Cost basis by the average-cost method, which is common for funds, and comparison with FIFO.

All units of a position share one cost. Increasing the position updates the weighted average, and
reducing it leaves the cost unchanged. Closing it or flipping between long and short resets the cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    least,
    lit,
    signum,
    when,
)

from plumbline.functions.numeric import null_to_zero
from plumbline.operators.ordered import assign_range_blocks, with_exclusive_prefix_sums
from plumbline.operators.portfolio.imports import QUANTITY_TOLERANCE
from plumbline.operators.portfolio.lots import POSITION_KEY, TRADE_ORDER
from plumbline.operators.recurrences import with_linear_recurrences
from plumbline.operators.relational import union_all


def build_average_cost_ledger(trades: DataFrame) -> DataFrame:
    """Return each `infer_trades` row with the post-trade quantity `held` and its `average_cost`.

    `closed` is the quantity the trade closes, negative for a short position, and `realized_gain`
    is 0 if nothing is closed. An unknown price makes the cost and gains null until the position
    resets. The cost of a closed position is also null.
    """
    order_cols = [*POSITION_KEY, *TRADE_ORDER]
    quantity = col("quantity")
    price = col("price")
    cumulative = with_exclusive_prefix_sums(
        assign_range_blocks(trades, *order_cols),
        POSITION_KEY,
        TRADE_ORDER,
        before=quantity,
    )
    before, held, closed, old_share = map(
        col, ("before", "held", "closed", "old_share")
    )
    overlap = signum(before) * least(F.abs(before), F.abs(quantity))
    trade_effects = {
        "old_share": when(before * held > 0, least(before / held, lit(1.0))).otherwise(
            0.0
        ),
        "closed": when(before * quantity < 0, overlap).otherwise(0.0),
    }
    balances = cumulative.withColumns(
        {
            "before": _zero_if_negligible(before),
            "held": _zero_if_negligible(before + quantity),
        }
    )
    with_costs = with_linear_recurrences(
        balances.withColumns(trade_effects),
        order_cols,
        cost=(old_share, (1 - old_share) * null_to_zero("price")),
        n_unknown=(
            (old_share > 0).cast("int"),
            ((old_share < 1) & price.isNull()).cast("int"),
        ),
    )
    old_cost = when(col("n_unknown") == 0, col("cost"))
    new_cost = (
        when(held == 0, None)
        .when(old_share == 0, price)
        .when(old_share == 1, old_cost)
        .otherwise(old_share * old_cost + (1 - old_share) * price)
    )
    gain = when(closed == 0, 0.0).otherwise(closed * (price - old_cost))
    return with_costs.select(
        *POSITION_KEY,
        "holding_id",
        "import_id",
        quantity,
        price,
        held,
        new_cost.alias("average_cost"),
        closed,
        gain.alias("realized_gain"),
    )


def gains_by_method(lot_gains: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return FIFO and average-cost gains for each portfolio whose imports include closing trades.

    `lot_gains` is `realized_gains` applied to the ledger's trades. To keep the totals
    comparable, both exclude the `n_unpriced` of the `n_closing` trades whose gain is unknown under
    either method.
    """
    gains_by_method = {
        "fifo": lot_gains,
        "average": ledger.filter("import_id IS NOT NULL AND closed != 0"),
    }
    gains = union_all(
        df.select(
            *POSITION_KEY, "import_id", "realized_gain", lit(method).alias("method")
        )
        for method, df in gains_by_method.items()
    )
    gain = col("realized_gain")
    is_priced = col("is_priced")
    per_trade = gains.groupBy(*POSITION_KEY, "import_id").agg(
        bool_and(gain.isNotNull()).alias("is_priced"),
        *(
            F.sum(when(col("method") == method, gain)).alias(method)
            for method in gains_by_method
        ),
    )
    return per_trade.groupBy("portfolio_id").agg(
        count("*").alias("n_closing"),
        count_if(~is_priced).alias("n_unpriced"),
        *(
            F.sum(when(is_priced, col(method))).alias(f"{method}_gain")
            for method in gains_by_method
        ),
    )


def _zero_if_negligible(quantity: Column) -> Column:
    return when(F.abs(quantity) > QUANTITY_TOLERANCE, quantity).otherwise(0.0)
