"""Tests for order crossing and fill allocation, against exact fractions and reference SQL."""

import random
from fractions import Fraction

import pytest

from plumbline.operators.portfolio.crossing import (
    allocate_fills,
    block_orders,
    crossed_orders,
)
from plumbline.queries import portfolios, portfolios_sql
from plumbline.session import materialize
from tests.builders import write_tables
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    collect_rows,
)
from tests.odd_tables import generate_edge_case_tables
from tests.plans import (
    LARGE_SCALE_SETTINGS,
    measure_max_task_shuffle_rows,
    override_spark_conf,
)

ORDERS_SCHEMA = (
    "holding_id long, portfolio_id long, symbol string, direction string, shares long"
)
FILLS_SCHEMA = "symbol string, direction string, filled long"


def allocate_by_largest_remainder(
    shares: dict[int, int], filled: int
) -> dict[int, int]:
    quotas = {
        order_id: Fraction(n * filled, sum(shares.values()))
        for order_id, n in shares.items()
    }
    allocated = {order_id: int(quota) for order_id, quota in quotas.items()}
    while sum(allocated.values()) < filled:
        allocated[
            min(
                quotas,
                key=lambda order_id: (allocated[order_id] - quotas[order_id], order_id),
            )
        ] += 1
    return allocated


def test_allocates_fills_by_largest_remainder_even_beyond_double_precision(spark):
    rng = random.Random(4)
    orders = []
    fills = []
    expected = {}
    for side in range(40):
        symbol, direction = f"S{side // 2}", ["Add", "Trim"][side % 2]
        max_shares, n_orders = rng.choice([1, 3, 100, 10**17]), rng.randint(1, 50)
        shares = {100 * side + i: rng.randint(1, max_shares) for i in range(n_orders)}
        filled = rng.randint(0, sum(shares.values()))
        orders += [
            (order_id, 1, symbol, direction, n) for order_id, n in shares.items()
        ]
        fills += [
            (symbol, direction, filled + 5),
            (f" {symbol.lower()}", direction, -5),
        ]
        expected |= allocate_by_largest_remainder(shares, filled)
    inputs = spark.createDataFrame(orders, ORDERS_SCHEMA), spark.createDataFrame(
        fills, FILLS_SCHEMA
    )
    assert_rows_equal(
        collect_rows(allocate_fills(*inputs), "holding_id", "filled"),
        list(expected.items()),
    )


def test_handles_missing_excess_and_unmatched_fills(spark):
    symbols = ["OVER", "NONE", "NULL", "BUST", None]
    orders = [(i, 1, symbol, "Add", 7) for i, symbol in enumerate(symbols)]
    orders = spark.createDataFrame([*orders, (9, 1, "OVER", "Add", 0)], ORDERS_SCHEMA)
    fills = [
        ("OVER", "Add", 9),
        ("NONE", "Trim", 3),
        ("NULL", "Add", None),
        ("BUST", "Add", -1),
    ]
    actual = allocate_fills(
        orders, spark.createDataFrame([*fills, (None, "Add", 3)], FILLS_SCHEMA)
    )
    assert_rows_equal(
        collect_rows(actual, "holding_id", "filled"), list(enumerate([7, 0, 0, 0, 0]))
    )


@pytest.mark.parametrize("is_odd", [False, True])
def test_block_and_crossed_orders_match_reference_sql(spark, tmp_path, is_odd):
    input_dir = (
        write_tables(tmp_path, **generate_edge_case_tables())
        if is_odd
        else data_dir("sf0.001")
    )
    orders = materialize(portfolios.whole_share_orders(spark, input_dir))
    for operator, statement in [
        (block_orders, portfolios_sql.BLOCK_ORDERS_FROM_ORDERS),
        (crossed_orders, portfolios_sql.CROSSED_ORDERS_FROM_ORDERS),
    ]:
        assert_matches_sql(operator(orders), input_dir, statement, share_orders=orders)


def test_hot_symbol_avoids_skew_and_crossed_shares_balance(spark, tmp_path):
    orders, totals = spark.range(90_000), []
    orders = orders.selectExpr(
        "id AS holding_id",
        "id AS portfolio_id",
        "IF(id % 3 = 0, 'WORLD', string(id % 5000)) AS symbol",
        "IF(id % 7 = 0, 'Trim', 'Add') AS direction",
        "1 + id % 11 AS shares",
        "1D AS price",
    )

    def run_crossing() -> None:
        totals.extend(
            collect_rows(
                crossed_orders(orders).groupBy("direction").sum("crossed_shares")
            )
        )

    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        assert measure_max_task_shuffle_rows(spark, run_crossing, tmp_path) < 15_000
    assert totals[0][1] == totals[1][1] > 0
