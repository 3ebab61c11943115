"""Tests for the average-cost method and the linear recurrences it is built on."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from plumbline.operators.portfolio.average_cost import build_average_cost_ledger
from plumbline.operators.recurrences import with_linear_recurrences
from plumbline.plans.publications import publish_tax_lots
from plumbline.queries import loads_sql
from plumbline.sources.warehouse import Warehouse
from tests.builders import AS_OF, write_tables
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.plans import (
    LARGE_SCALE_SETTINGS,
    measure_max_task_shuffle_rows,
    override_spark_conf,
)
from tests.test_lots import generate_long_short_tables

SINGLE_POSITION_EXPRS = (
    "1L portfolio_id",
    "'A' symbol",
    "step",
    "step import_id",
    "bigint(NULL) holding_id",
)


def test_linear_recurrence_matches_sequential_loop_across_blocks_and_batches(spark):
    rng = np.random.default_rng(4)
    factors = rng.choice([0, 0.99, 1, -1], 3_000, p=[0.001, 0.3, 0.6, 0.099])
    offsets = rng.random(3_000)
    expected, value = [], 0.0
    for i in range(len(factors)):
        expected.append((i, value, float(i)))
        value = factors[i] * value + offsets[i]

    table = pa.table({"at": np.arange(len(factors)), "keep": factors, "add": offsets})
    df = spark.createDataFrame(table.take(rng.permutation(len(factors))))
    recurrences = {"value": (col("keep"), col("add")), "n": (lit(1), lit(1))}
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        actual = with_linear_recurrences(df, ["at"], **recurrences)
    assert_rows_equal(collect_rows(actual, "at", "value", "n"), expected)


def test_ledger_handles_buys_short_sales_and_null_prices(spark):
    # Inputs: quantity, price. Expected: quantity held, average cost, quantity closed, realized gain.
    history = [
        (10.0, 1.0, 10, 1, 0, 0),
        (10.0, 3.0, 20, 2, 0, 0),
        (-5.0, 6.0, 15, 2, 5, 20),
        (-5.0, None, 10, 2, 5, None),
        (-14.0, 5.0, -4, 5, 10, 30),
        (1.0, 3.0, -3, 5, -1, 2),
        (-1.0, None, -4, None, 0, 0),
        (-1.0, 9.0, -5, None, 0, 0),
        (5.0, 4.0, 0, None, -5, None),
        (2.0, 7.0, 2, 7, 0, 0),
    ]
    trade_rows = [(step, *row[:2]) for step, row in enumerate(history, 1)]
    trades = spark.createDataFrame(
        trade_rows, "step long, quantity double, price double"
    )
    ledger = build_average_cost_ledger(
        trades.selectExpr(*SINGLE_POSITION_EXPRS, "quantity", "price")
    )
    actual = collect_rows(ledger.drop("portfolio_id", "symbol", "holding_id"))
    assert_rows_equal(actual, [(step, *row) for step, row in enumerate(history, 1)])


def test_published_tables_match_reference_sql(spark, tmp_path):
    input_dir = write_tables(tmp_path, **generate_long_short_tables())
    published = publish_tax_lots(
        Warehouse(spark, input_dir), AS_OF, str(tmp_path / "out")
    )
    assert_matches_sql(
        published["average_costs"].drop("as_of"),
        input_dir,
        loads_sql.AVERAGE_COST_LEDGER,
    )
    assert_matches_sql(
        published["gains_by_method"].drop("as_of"), input_dir, loads_sql.GAINS_BY_METHOD
    )


def test_large_position_avoids_skew_and_gains_reconcile_with_cash(spark, tmp_path):
    # Repeatedly selling all but one unit drives the first price's weight far below 1e-308 (underflow).
    quantity = "double(CASE WHEN step = 0 THEN 100 WHEN step % 2 = 1 THEN -99 ELSE 99 END) quantity"
    steps = spark.range(200_000).toDF("step")
    trades = steps.selectExpr(
        *SINGLE_POSITION_EXPRS, quantity, "double(10 + step % 2 + step % 7) price"
    )

    def run_and_verify() -> None:
        final_basis_expr = "max_by(held * average_cost, import_id)"
        agg_exprs = "sum(realized_gain)", final_basis_expr, "sum(quantity * price)"
        gains, remaining_basis, net_spent = (
            build_average_cost_ledger(trades).selectExpr(*agg_exprs).first()
        )
        assert gains == pytest.approx(remaining_basis - net_spent, rel=1e-10)

    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        assert measure_max_task_shuffle_rows(spark, run_and_verify, tmp_path) < 40_000
