"""Test interval-overlap lot matching against a reference FIFO queue implementation."""

import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col

from plumbline.operators.portfolio.lots import infer_trades, realized_gains
from plumbline.queries import loads, loads_sql, portfolios_sql
from tests.builders import utc_timestamp, write_tables
from tests.comparison import assert_rows_equal, data_dir, collect_rows, run_sql
from tests.plans import (
    LARGE_SCALE_SETTINGS,
    measure_max_task_shuffle_rows,
    override_spark_conf,
)


def reference_fifo_lots(input_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return realized gains and open lots by applying trades sequentially to FIFO queues."""
    queues = defaultdict(lambda: defaultdict(deque))
    latest_prices = {}
    gains = []

    def apply_trade(
        portfolio_id: int,
        symbol: str,
        quantity: float,
        price,
        holding_id=None,
        import_id=None,
    ):
        queue, seq = queues[portfolio_id][symbol], 0
        while abs(quantity) > 1e-6 and queue and queue[0][2] * quantity < 0:
            lot, seq = queue[0], seq + 1
            closed_qty = min(lot[2], -quantity, key=abs)
            if import_id is not None:
                gain = (
                    None if None in (price, lot[3]) else closed_qty * (price - lot[3])
                )
                gains.append(
                    (
                        portfolio_id,
                        symbol,
                        import_id,
                        seq,
                        closed_qty,
                        lot[3],
                        price,
                        gain,
                    )
                )
            lot[2], quantity = lot[2] - closed_qty, quantity + closed_qty
            if abs(lot[2]) <= 1e-6:
                queue.popleft()
        if abs(quantity) > 1e-6:
            queue.append([holding_id, import_id, quantity, price])

    records_by_import = defaultdict(list)
    order_by = "ORDER BY received_at, import_id, record_no"
    records = run_sql(
        input_dir, f"WITH {loads_sql.IMPORTED_POSITIONS} FROM imported {order_by}"
    )
    for record in records.to_pylist():
        records_by_import[record["portfolio_id"], record["import_id"]].append(record)
    portfolio_ids = {portfolio_id for portfolio_id, _ in records_by_import}
    for lot in (
        run_sql(input_dir, portfolios_sql.LOAD_HOLDINGS)
        .sort_by("holding_id")
        .to_pylist()
    ):
        key = lot["portfolio_id"], (lot["symbol"] or "").strip(" ").upper()
        if key[0] in portfolio_ids and key[1] and lot["quantity"] is not None:
            apply_trade(*key, lot["quantity"], lot["unit_cost"], lot["holding_id"])
            latest_prices[key] = lot["price"]
    for (portfolio_id, import_id), snapshot in records_by_import.items():
        latest_prices |= {
            (portfolio_id, record["symbol"]): record["price"]
            for record in reversed(snapshot)
        }
        for symbol in {
            *queues[portfolio_id],
            *(record["symbol"] for record in snapshot),
        }:
            target_qty = sum(
                record["quantity"] for record in snapshot if record["symbol"] == symbol
            )
            delta_qty = target_qty - sum(lot[2] for lot in queues[portfolio_id][symbol])
            apply_trade(
                portfolio_id,
                symbol,
                delta_qty,
                latest_prices[portfolio_id, symbol],
                import_id=import_id,
            )
    positions = (
        (portfolio_id, *item)
        for portfolio_id, by_symbol in queues.items()
        for item in by_symbol.items()
    )
    return gains, [
        (portfolio_id, symbol, *lot)
        for portfolio_id, symbol, queue in positions
        for lot in queue
    ]


def generate_long_short_tables() -> dict[str, list[dict]]:
    """Generate a few positions with fractional quantities that repeatedly flip between long and short."""
    rng = random.Random(8)
    symbols = ["A", " a", "B", "C"]

    def random_quantity() -> float:
        return rng.randint(-30, 40) / 10

    def random_payload() -> str:
        sampled_symbols = rng.choices(symbols, k=rng.randrange(5))
        lines = (
            f"{symbol},{3 * random_quantity()},{rng.randint(1, 99)}"
            for symbol in sampled_symbols
        )
        return "\n".join(["symbol,quantity,price", *lines])

    holdings = [
        {
            "holding_id": holding_id,
            "portfolio_id": rng.randrange(6),
            "symbol": rng.choice(symbols),
        }
        | {"quantity": random_quantity(), "price": rng.choice([7, None])}
        | {"unit_cost": rng.choice([1, 2, 3, None])}
        for holding_id in rng.sample(range(-500, 500), 300)
    ]
    imports = [
        {
            "import_id": import_id,
            "portfolio_id": rng.randrange(1, 8),
            "payload": random_payload(),
        }
        | {
            "payload_format": "csv",
            "received_at": utc_timestamp(f"2026-01-0{rng.randint(1, 5)}"),
        }
        for import_id in range(120)
    ]
    return {"holdings": holdings, "broker_imports": imports}


@pytest.mark.parametrize("tables", ["sample", "busy"])
def test_realized_gains_and_open_lots_match_fifo_reference(spark, tmp_path, tables):
    input_dir = (
        write_tables(tmp_path, **generate_long_short_tables())
        if tables == "busy"
        else data_dir("sf0.01")
    )
    expected_gains, expected_lots = reference_fifo_lots(input_dir)
    assert (
        min(row[4] for row in expected_gains) < 0
        and max(row[3] for row in expected_gains) > 1
    )
    assert_rows_equal(
        collect_rows(loads.realized_gains(spark, input_dir)),
        expected_gains,
        tolerance=1e-7,
    )
    assert_rows_equal(
        collect_rows(loads.open_lots(spark, input_dir)), expected_lots, tolerance=1e-7
    )


def test_selling_position_with_many_lots_avoids_shuffle_skew(spark, tmp_path):
    lot_exprs = (
        "id holding_id",
        "1L portfolio_id",
        "'A' symbol",
        "2d quantity",
        "5d price",
    )
    holdings_df = spark.range(200_000).selectExpr(*lot_exprs, "double(id) unit_cost")
    import_exprs = (
        "7L import_id",
        "1L record_no",
        "1L portfolio_id",
        "timestamp_seconds(0) received_at",
    )
    imported_df = spark.range(1).selectExpr(
        *import_exprs, "'A' symbol", "3d quantity", "0d price"
    )

    def compute_and_check_gains() -> None:
        gains_df = realized_gains(infer_trades(holdings_df, imported_df))
        is_fifo_order = bool_and(col("seq") == col("unit_cost") + 1)
        assert gains_df.agg(F.max("seq"), F.sum("quantity"), is_fifo_order).first() == (
            199_999,
            399_997,
            1,
        )

    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        assert (
            measure_max_task_shuffle_rows(spark, compute_and_check_gains, tmp_path)
            < 40_000
        )
