"""Tests that whole-share orders are feasible (within all limits) and maximal (no extra share fits)."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from plumbline.operators.portfolio.orders import build_whole_share_orders
from plumbline.queries import portfolios, portfolios_sql
from plumbline.queries.shared_sql import POLICY_CTES, POSITIONS
from tests.builders import write_tables
from tests.comparison import assert_rows_equal, data_dir, collect_rows, run_sql
from tests.odd_tables import generate_edge_case_tables
from tests.plans import (
    LARGE_SCALE_SETTINGS,
    measure_max_task_shuffle_rows,
    override_spark_conf,
)

TRADABLE_HOLDINGS_SQL = f"""
    WITH {POSITIONS}, {POLICY_CTES}
    SELECT holding_id, portfolio_id, symbol, asset_class, direction, price, quantity, amount,
           coalesce(position_limit, 1) * total_value AS largest,
           greatest((SELECT value FROM allocation a
                     WHERE a.portfolio_id = p.portfolio_id AND a.asset_class = 'cash'), 0) AS cash
    FROM positions p JOIN ({portfolios_sql.REBALANCE_ACTIONS}) USING (portfolio_id, asset_class)
    JOIN totals USING (portfolio_id) JOIN rules USING (portfolio_id)
    WHERE total_value > 0 AND asset_class <> 'cash'
      AND symbol IS NOT NULL AND quantity > 0 AND price > 0
"""


def is_feasible(rows: list[dict], shares: list[int], tolerance: float) -> bool:
    traded_by_class = defaultdict(float)
    net_purchases = 0.0
    for row, count in zip(rows, shares):
        is_sale = row["direction"] == "Trim"
        value = count * row["price"]
        traded_by_class[row["asset_class"]] += value
        net_purchases += -value if is_sale else value
        exceeds_limit = (row["quantity"] + count) * row["price"] > row[
            "largest"
        ] + tolerance
        if (
            count < 0
            or count
            and (count > row["quantity"] if is_sale else exceeds_limit)
        ):
            return False
    within_amounts = all(
        traded_by_class[row["asset_class"]] <= row["amount"] + tolerance for row in rows
    )
    return within_amounts and net_purchases <= rows[0]["cash"] + tolerance


def is_maximal(rows: list[dict], shares: list[int]) -> bool:
    incremented = (
        [n + (i == j) for i, n in enumerate(shares)] for j in range(len(shares))
    )
    return is_feasible(rows, shares, 1e-4) and not any(
        is_feasible(rows, order, 0) for order in incremented
    )


def orders_by_portfolio(spark, input_dir: str) -> list[tuple[list[dict], list[int]]]:
    actual = portfolios.whole_share_orders(spark, input_dir).toArrow()
    tradable = run_sql(input_dir, TRADABLE_HOLDINGS_SQL)
    assert_rows_equal(
        collect_rows(actual.select(range(6))), collect_rows(tradable.select(range(6)))
    )
    assert all(
        n * price == value
        for price, n, value in collect_rows(actual.select(range(5, 8)))
    )
    shares = dict(collect_rows(actual, "holding_id", "shares"))
    groups = defaultdict(list)
    for row in tradable.to_pylist():
        groups[row["portfolio_id"]].append(row)
    return [
        (rows, [shares[row["holding_id"]] for row in rows]) for rows in groups.values()
    ]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_orders_are_feasible_and_maximal(spark, tmp_path, tables):
    input_dir = (
        write_tables(tmp_path, **generate_edge_case_tables())
        if tables == "odd"
        else data_dir("sf0.01")
    )
    orders = orders_by_portfolio(spark, input_dir)
    assert len(orders) > 40 and all(is_maximal(*order) for order in orders)


def test_small_portfolio_orders_match_exhaustive_search(spark, tmp_path):
    rng = random.Random(2)
    asset_classes = ["a", "b", "c", "cash"]
    holdings = [
        {"holding_id": holding_id, "portfolio_id": holding_id // 4, "symbol": "S"}
        | {
            "asset_class": rng.choice(asset_classes),
            "quantity": rng.choice([1, 2.5, 3, -1]),
        }
        | {"price": rng.choice([3, 4, 5, 7])}
        for holding_id in range(1_200)
    ]

    def make_portfolio(portfolio_id: int) -> dict:
        targets = [
            {"asset_class": name, "target_weight": rng.randrange(5) / 8}
            for name in "abc"
        ]
        rules = {"max_single_position": rng.choice([None, 0.375])}
        return {
            "portfolio_id": portfolio_id,
            "policy_targets": targets,
            "action_templates": rules,
        }

    input_dir = write_tables(
        tmp_path, holdings=holdings, portfolios=list(map(make_portfolio, range(300)))
    )
    n_unique_solutions = 0
    for rows, shares in orders_by_portfolio(spark, input_dir):
        candidates = product(
            *(range(int(row["amount"] / row["price"]) + 2) for row in rows)
        )
        feasible = [order for order in candidates if is_feasible(rows, order, 1e-9)]
        pareto_optimal = [
            order
            for order in feasible
            if sum(all(map(int.__le__, order, other)) for other in feasible) == 1
        ]
        assert tuple(shares) in pareto_optimal
        n_unique_solutions += len(pareto_optimal) == 1 and any(shares)
    assert n_unique_solutions > 50


def test_allocates_pro_rata_with_remainder_to_cheapest_holding(table):
    positions = [("stock", 30, 10), ("stock", 25, 4), ("bond", 6, 100)]
    holdings_df = table(
        "holdings",
        "holding_id portfolio_id symbol asset_class quantity price",
        *((i, 1, "S", *row) for i, row in enumerate(positions)),
    )
    weights = {"stock": 0.65, "bond": 0.35}
    targets = [
        {"asset_class": name, "target_weight": weights[name]} for name in weights
    ]
    portfolios_df = table("portfolios", "portfolio_id policy_targets", (1, targets))
    orders_df = build_whole_share_orders(holdings_df, portfolios_df)
    # Selling two bonds raises 200 of the 250 needed: 150 buys the larger position, 48 the other.
    assert sorted(collect_rows(orders_df, "holding_id", "shares")) == [
        (0, 15),
        (1, 12),
        (2, 2),
    ]


def test_omnibus_portfolio_with_uniform_price_avoids_skew(spark, table, tmp_path):
    columns = (
        "id holding_id",
        "1L portfolio_id",
        "'S' symbol",
        "3d quantity",
        "8d price",
    )
    holdings_df = spark.range(200_000).selectExpr(
        *columns, "IF(id % 4 = 0, 'a', 'b') asset_class"
    )
    targets = [{"asset_class": name, "target_weight": 0.5} for name in "ab"]
    portfolios_df = table("portfolios", "portfolio_id policy_targets", (1, targets))

    def run_job() -> None:
        totals_df = (
            build_whole_share_orders(holdings_df, portfolios_df)
            .groupBy("direction")
            .agg(F.sum("shares"))
        )
        assert dict(totals_df.collect()) == {"Add": 150_000, "Trim": 150_000}

    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        assert measure_max_task_shuffle_rows(spark, run_job, tmp_path) < 40_000
