"""Tests for target weight drift and active return attribution against hand-computed values."""

import pytest

from plumbline.operators.benchmarks import active_return
from plumbline.operators.benchmarks.active_return import active_return_attribution
from plumbline.operators.benchmarks.targets import compute_target_weight_drift
from tests.builders import AS_OF, NAN, day
from tests.comparison import assert_rows_equal, collect_rows
from tests.plans import (
    LARGE_SCALE_SETTINGS,
    measure_max_task_shuffle_rows,
    override_spark_conf,
    measure_shuffle_writes,
)

JANUARY, FEBRUARY, MARCH = (day(f"2025-0{month}-01") for month in (1, 2, 3))


def test_drift_uses_only_target_effective_on_snapshot_date(table):
    constituents = [("B", MARCH, "x", 0.75)] * 2 + [
        ("B", MARCH, "y", 0.25),
        ("B", JANUARY, "x", 1.0),
    ]
    targets = [
        ("B", FEBRUARY, "y", 1.0),
        ("B", MARCH, "x", 0.5),
        ("B", MARCH, "z", NAN),
    ]
    result_df = compute_target_weight_drift(
        table(
            "benchmark_constituents",
            "benchmark_id as_of_date ticker weight",
            *constituents,
        ),
        table(
            "benchmark_target_weights",
            "benchmark_id effective_date ticker target_weight",
            *targets,
            ("B", AS_OF, "x", 9.0),
        ),
    )
    expected = [("x", 0.25, "matched"), ("y", 0.25, "untargeted"), ("z", 0.0, "unheld")]
    assert_rows_equal(collect_rows(result_df, "ticker", "drift", "status"), expected)
    assert set(collect_rows(result_df, "effective_date", "list_drift")) == {
        (MARCH, 0.25)
    }


def test_allocation_and_selection_sum_to_active_return(table):
    returns = {"chip": 0.10, "code": 0.02, "corn": -0.04, "coal": 0.05}
    closes = [(ticker, JANUARY, 1.0) for ticker in returns]
    closes += [
        (ticker, FEBRUARY, 1 + ticker_return)
        for ticker, ticker_return in returns.items()
    ]
    holdings = [
        ("ALL", "chip", 1, "Tech"),
        ("ALL", "code", 1, "Tech"),
        ("ALL", "corn", 2, "Food"),
    ]
    holdings += [("FUND", "chip", 3, "Tech"), ("FUND", "coal", 1, None)]
    constituents = ((JANUARY, *row) for row in holdings)
    result_df = active_return_attribution(
        table(
            "benchmark_constituents",
            "as_of_date benchmark_id ticker weight sector",
            *constituents,
        ),
        table("prices_snapshots", "ticker trade_date adjusted_close", *closes),
        AS_OF,
    )
    # The parent benchmark returns 1% and the fund returns 8.75%.
    expected = [
        ("Tech", 0.25 * 0.05, 0.75 * 0.04),
        ("Food", 0.5 * 0.05, 0),
        ("Unknown", 0, 0.01),
    ]
    assert_rows_equal(
        collect_rows(result_df, "sector", "allocation", "selection"), expected
    )


def test_snapshot_contributes_only_on_its_effective_days_within_month(table):
    dates = [day(f"2025-03-{day_of_month:02d}") for day_of_month in (1, 10, 20, 31)]
    price_series = {"flat": (1.0, 1.0, 1.0, 1.0), "up": (1.0, 2.0, 6.0, 24.0)}
    closes = [
        (ticker, *dated_price)
        for ticker, prices in price_series.items()
        for dated_price in zip(dates, prices)
    ]
    constituents = [
        (MARCH, "ALL", "flat", 1, "Cash"),
        (MARCH, "FUND", "up", 1, "Never"),
    ]
    constituents += [
        (dates[1], "FUND", "up", 1, "Early"),
        (dates[3], "FUND", "up", 1, "Late"),
    ]
    result_df = active_return_attribution(
        table(
            "benchmark_constituents",
            "as_of_date benchmark_id ticker weight sector",
            *constituents,
        ),
        table("prices_snapshots", "ticker trade_date adjusted_close", *closes),
        AS_OF,
        "ALL",
    )
    assert_rows_equal(
        collect_rows(result_df, "sector", "selection"),
        [("Cash", 0), ("Early", 1 + 2), ("Late", 3)],
    )


def test_attribution_shuffles_monthly_rather_than_daily_rows(spark, tmp_path):
    n_constituents, n_days = 2_000, 90
    constituents_df = spark.range(n_constituents).selectExpr(
        "string(id DIV 20) benchmark_id",
        "string(id % 20) ticker",
        "string(id % 20) sector",
        "1d weight",
        "DATE '2025-01-01' as_of_date",
        "date(NULL) next_rebalance_date",
    )
    prices_df = spark.range(20 * n_days).selectExpr(
        "string(id % 20) ticker",
        "DATE '2025-01-01' + int(id DIV 20) trade_date",
        "2 + sin(id) adjusted_close",
        "1d fx_rate_to_usd",
        "'B' vendor_batch_id",
    )

    def run_job() -> None:
        assert (
            len(
                collect_rows(
                    active_return_attribution(constituents_df, prices_df, AS_OF)
                )
            )
            == 99 * 3 * 20
        )

    n_rows, _ = measure_shuffle_writes(spark, run_job, tmp_path)
    assert n_rows < n_constituents * n_days / 4


def test_monthly_sector_aggregates_are_not_reshuffled(spark, tmp_path):
    n_constituents = 4_000
    constituents_df = spark.range(n_constituents).selectExpr(
        "string(id DIV 20) benchmark_id",
        "string(id % 20) ticker",
        "string(id % 20) sector",
        "1d weight",
        "DATE '2025-12-01' as_of_date",
        "date(NULL) next_rebalance_date",
    )
    prices_df = spark.range(40).selectExpr(
        "string(id % 20) ticker",
        "DATE '2025-12-01' + int(id DIV 20) trade_date",
        "2 + sin(id) adjusted_close",
        "1d fx_rate_to_usd",
        "'B' vendor_batch_id",
    )

    def run_job() -> None:
        assert (
            len(
                collect_rows(
                    active_return_attribution(constituents_df, prices_df, AS_OF, "0")
                )
            )
            == 199 * 20
        )

    # Constituents are shuffled once to deduplicate and once by benchmark and month;
    # the small prices table is broadcast.
    n_rows, _ = measure_shuffle_writes(spark, run_job, tmp_path)
    assert n_rows < 2.5 * n_constituents


@pytest.mark.parametrize("rows_per_task", [2, 5, 100])
def test_attribution_is_unaffected_by_task_size_duplicates_and_nulls(
    table, monkeypatch, rows_per_task
):
    monkeypatch.setattr(active_return, "ROWS_PER_TASK", rows_per_task)
    returns = {"chip": 0.10, "code": 0.02, "corn": -0.04, "coal": 0.05}
    closes = [(ticker, JANUARY, 1.0) for ticker in returns]
    closes += [
        (ticker, FEBRUARY, 1 + ticker_return)
        for ticker, ticker_return in returns.items()
    ]
    holdings = [
        ("ALL", "chip", 1, "Tech"),
        ("ALL", "code", 1, "Tech"),
        ("ALL", "corn", 2, "Food"),
    ] * 2
    holdings += [
        ("FUND", "chip", 3, "Tech"),
        ("FUND", "coal", 1, None),
        ("FUND", "corn", None, "Food"),
    ]
    holdings += [("FUND", None, 1, "Tech"), (None, "chip", 1, "Tech")]
    constituents = ((JANUARY, *row) for row in holdings)
    result_df = active_return_attribution(
        table(
            "benchmark_constituents",
            "as_of_date benchmark_id ticker weight sector",
            *constituents,
        ),
        table("prices_snapshots", "ticker trade_date adjusted_close", *closes),
        AS_OF,
        "ALL",
    )
    expected = [
        ("Tech", 0.25 * 0.05, 0.75 * 0.04),
        ("Food", 0.5 * 0.05, 0),
        ("Unknown", 0, 0.01),
    ]
    assert_rows_equal(
        collect_rows(result_df, "sector", "allocation", "selection"), expected
    )


def test_drift_for_large_benchmark_is_distributed_across_tasks(spark, tmp_path):
    base_df = spark.range(200_000).selectExpr("'ALL' benchmark_id", "string(id) ticker")
    constituents_df = base_df.selectExpr(
        "*", "DATE '2025-02-01' as_of_date", "2d weight"
    )
    targets_df = base_df.selectExpr(
        "*", "DATE '2025-01-01' effective_date", "1d target_weight"
    )

    def run_job() -> None:
        counts_df = (
            compute_target_weight_drift(constituents_df, targets_df)
            .groupBy("list_drift")
            .count()
        )
        assert collect_rows(counts_df) == [(100_000, 200_000)]

    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        assert measure_max_task_shuffle_rows(spark, run_job, tmp_path) < 40_000
