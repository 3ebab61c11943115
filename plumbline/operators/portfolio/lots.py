"""FIFO cost basis for trades inferred from successive imports.

No queue is needed: FIFO pairs the n-th unit bought with the n-th unit sold, for both long and short
positions. Each trade is therefore an interval of its side's cumulative quantity, and matches are
the overlaps between buy and sell intervals. Of two overlapping trades, the earlier opens the lot
and the later closes it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    max_by,
    min_by,
    signum,
    struct,
    when,
)

from plumbline.functions.text import normalize_symbol
from plumbline.operators.ordered import (
    BLOCK_COLUMN,
    assign_range_blocks,
    with_exclusive_prefix_sums,
)
from plumbline.operators.portfolio.imports import IMPORT_ORDER, QUANTITY_TOLERANCE
from plumbline.operators.relational import salted_lookup_join, union_all
from plumbline.session import reliable_checkpoint, materialize

POSITION_KEY = ["portfolio_id", "symbol"]

# Stored lots are step 0, ordered by id. A portfolio's imports are steps 1, 2 and so on.
TRADE_ORDER = ["step", "holding_id"]


def infer_trades(holdings: DataFrame, imported_positions: DataFrame) -> DataFrame:
    """Infer trades by normalized symbol for each portfolio with an import; sales are negative.

    Stored lots come first, at their `unit_cost`. Each import then yields a trade for the change in
    quantity since the previous step, at the import's first price for the symbol. A symbol that is
    no longer listed is sold at its last known price. `imported_positions` is the output of
    `get_accepted_positions` and is read twice.
    """
    imports = imported_positions.select("portfolio_id", *IMPORT_ORDER).distinct()
    ordered = assign_range_blocks(imports, "portfolio_id", *IMPORT_ORDER)
    numbered = with_exclusive_prefix_sums(
        ordered, ["portfolio_id"], IMPORT_ORDER, step=lit(1)
    )
    steps = materialize(
        numbered.select("portfolio_id", "import_id", (col("step") + 1).alias("step"))
    )

    valid_holdings = holdings.withColumn("symbol", normalize_symbol("symbol"))
    valid_holdings = valid_holdings.dropna(subset=["symbol", "quantity"]).withColumn(
        "step", lit(0)
    )
    imported_portfolios = steps.filter("step = 1").select("portfolio_id")
    lots = salted_lookup_join(
        valid_holdings, imported_portfolios, "portfolio_id", ["holding_id"]
    )
    records = salted_lookup_join(
        imported_positions, steps.drop("portfolio_id"), "import_id", ["record_no"]
    )

    def aggregate_positions(df: DataFrame, price: Column) -> DataFrame:
        positions = df.groupBy(*POSITION_KEY, "step")
        return positions.agg(F.sum("quantity").alias("quantity"), price.alias("price"))

    stored_price = max_by("price", "holding_id")
    import_price = min_by("price", "record_no")
    # Add each quantity at its own step and subtract it at the next, so the sums are deltas.
    sign = when(col("later") == 1, -1).otherwise(1)
    deltas = (
        union_all(
            [
                aggregate_positions(lots, stored_price),
                aggregate_positions(records, import_price),
            ]
        )
        .withColumn("later", explode(lit([0, 1])))
        .withColumn("step", col("step") + col("later"))
        .filter("step > 0")
        .withColumn("quantity", sign * col("quantity"))
        .transform(aggregate_positions, min_by("price", "later"))
    )
    import_trades = salted_lookup_join(
        deltas, steps, ["portfolio_id", "step"], ["symbol"]
    )
    opening_trades = lots.selectExpr(
        *POSITION_KEY, *TRADE_ORDER, "quantity", "unit_cost AS price"
    )
    return union_all([opening_trades, import_trades], fill_missing=True).filter(
        F.abs("quantity") > QUANTITY_TOLERANCE
    )


def realized_gains(trades: DataFrame) -> DataFrame:
    """Return one row per import, symbol and fully or partly closed lot; `seq` numbers the lots.

    `quantity` is the amount closed, negative for a short lot. The gain is null if the lot's cost or
    the trade's price is unknown. Stored lots that offset each other produce no rows.

    Each closing trade is joined first to the opposite-side blocks it overlaps, and then only to
    the lots in those blocks. This spreads the sale of a very large position over as many tasks as
    it has blocks.
    """
    spans = _with_cumulative_quantity_spans(trades)
    side_key = [*POSITION_KEY, "is_buy"]
    bounds = [F.min("start").alias("start"), F.max("end").alias("end")]
    blocks = spans.groupBy(*side_key, BLOCK_COLUMN).agg(*bounds)
    closing_trades = spans.filter("step > 0").select(
        *POSITION_KEY,
        (~col("is_buy")).alias("is_buy"),
        "import_id",
        struct("step", "price", "size", "start", "end").alias("trade"),
    )
    overlap = least(col("end") - col("trade.start"), col("trade.end") - col("start"))
    trade_blocks = (
        closing_trades.join(blocks, side_key)
        .filter(overlap > QUANTITY_TOLERANCE)
        .drop("start", "end")
    )
    matches = (
        spans.drop("import_id")
        .join(trade_blocks, [*side_key, BLOCK_COLUMN])
        .filter((overlap > QUANTITY_TOLERANCE) & (col("step") < col("trade.step")))
        .withColumn(
            "quantity", signum("quantity") * least(overlap, "size", "trade.size")
        )
    )
    numbered = with_exclusive_prefix_sums(
        reliable_checkpoint(matches), ["import_id", "symbol"], TRADE_ORDER, seq=lit(1)
    )
    return numbered.select(
        *POSITION_KEY,
        "import_id",
        (col("seq") + 1).alias("seq"),
        "quantity",
        col("price").alias("unit_cost"),
        col("trade.price").alias("trade_price"),
        (col("quantity") * (col("trade.price") - col("price"))).alias("realized_gain"),
    )


def open_lots(trades: DataFrame) -> DataFrame:
    """Return the lots still open after all trades, with their source `holding_id` or `import_id`.

    The open quantity is the part of a lot's interval beyond the opposite side's total quantity.
    """
    spans = _with_cumulative_quantity_spans(trades)
    side_key = [*POSITION_KEY, "is_buy"]
    opposite_spans = spans.withColumn("is_buy", ~col("is_buy"))
    closed_totals = opposite_spans.groupBy(*side_key).agg(F.max("end").alias("closed"))
    remaining = least("size", col("end") - col("closed"))
    return (
        salted_lookup_join(spans, closed_totals, side_key, TRADE_ORDER, "left")
        .filter(remaining > QUANTITY_TOLERANCE)
        .select(
            *POSITION_KEY,
            "holding_id",
            "import_id",
            (signum("quantity") * remaining).alias("quantity"),
            col("price").alias("unit_cost"),
        )
    )


def _with_cumulative_quantity_spans(trades: DataFrame) -> DataFrame:
    """Add each trade's `start` and `end` in its position's cumulative buy or sell quantity."""
    with_side = trades.withColumns(
        {"is_buy": col("quantity") > 0, "size": F.abs("quantity")}
    )
    ordered = assign_range_blocks(with_side, *POSITION_KEY, *TRADE_ORDER)
    side_key = [*POSITION_KEY, "is_buy"]
    with_start = with_exclusive_prefix_sums(
        ordered, side_key, TRADE_ORDER, start=col("size")
    )
    return reliable_checkpoint(with_start.withColumn("end", col("start") + col("size")))
