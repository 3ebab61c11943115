"""Tests for the benchmark operators' default conventions and opt-in alternatives."""

from plumbline.operators.benchmarks import (
    attribution,
    composition,
    performance,
    quality,
)
from plumbline.operators.benchmarks.fundamentals import compute_weighted_fundamentals
from plumbline.queries import benchmarks
from plumbline.queries.quality import benchmark_freshness
from tests.builders import AS_OF, day
from tests.comparison import assert_rows_equal, data_dir, collect_rows

USD_RETURN_COLUMNS = "benchmark_id trade_date total_return_usd"
MEMBER_COLUMNS = "benchmark_id as_of_date next_rebalance_date ticker weight"
MARCH = day("2025-03-03")
JUNE = day("2025-06-02")
SEPTEMBER = day("2025-09-01")


def test_twelve_month_window_includes_both_bounds(table):
    rows = [
        ("2024-12-30", 2),
        ("2024-12-31", 1.25),
        ("2025-12-31", None),
        ("2026-01-01", 2),
    ]
    returns = table(
        "benchmark_returns",
        "benchmark_id trade_date total_return_local fx_rate_to_usd",
        *(("A", day(iso_date), 0.01, rate) for iso_date, rate in rows),
    )
    master = table("benchmark_master", "benchmark_id", ("A",))
    actual = performance.compute_fx_normalized_returns(returns, master, AS_OF)
    assert collect_rows(actual, "total_return_usd") == [(0.0125,), (0.01,)]


def test_drawdowns_sum_monthly_returns_unless_compounding_is_enabled(table):
    rows = [("A", MARCH, -0.1), ("A", JUNE, 0.2), ("A", SEPTEMBER, -0.25)]
    returns = table("benchmark_returns_fx", USD_RETURN_COLUMNS, *rows)
    summed = performance.compute_monthly_drawdowns(returns)
    compounded = performance.compute_monthly_drawdowns(returns, compound_months=True)
    assert_rows_equal(
        collect_rows(summed, "cum_return", "drawdown"),
        [(-0.1, 0), (0.1, 0), (-0.15, -0.25)],
    )
    assert_rows_equal(
        collect_rows(compounded, "cum_return", "drawdown"),
        [(-0.1, 0), (0.08, 0), (-0.19, -0.25)],
    )


def test_two_losses_over_100_percent_do_not_cancel_out(table):
    returns = table(
        "benchmark_returns_fx",
        USD_RETURN_COLUMNS,
        ("A", MARCH, -2.0),
        ("A", MARCH, -3.0),
    )
    assert collect_rows(
        performance.compute_monthly_returns(returns), "monthly_return"
    ) == [(-1.0,)]


def test_latest_constituent_snapshot_is_global_unless_per_benchmark(table):
    rows = [
        ("A", MARCH, None, "X", 0.5),
        ("B", JUNE, None, "X", 0.5),
        ("B", JUNE, None, "Y", 0.5),
    ]
    inputs = (
        table("benchmark_constituents", MEMBER_COLUMNS, *rows),
        table(
            "constituent_fundamentals",
            "ticker period_end_date pe_ratio",
            ("X", MARCH, 20),
        ),
        table("benchmark_master", "benchmark_id", ("A",), ("B",)),
    )
    for per_benchmark, expected in [
        (False, [("B", 10.0)]),
        (True, [("A", 10.0), ("B", 10.0)]),
    ]:
        actual = compute_weighted_fundamentals(*inputs, per_benchmark)
        assert collect_rows(actual, "benchmark_id", "weighted_pe") == expected


def test_rebalance_date_matches_both_snapshots_unless_half_open(table):
    rows = [("A", JUNE, SEPTEMBER, "X", 0.25), ("A", SEPTEMBER, None, "X", 0.75)]
    inputs = (
        table("benchmark_returns_fx", USD_RETURN_COLUMNS, ("A", SEPTEMBER, 0.01)),
        table("benchmark_constituents", MEMBER_COLUMNS, *rows),
        table("constituent_fundamentals"),
        table("benchmark_master", "benchmark_id", ("A",)),
    )
    for half_open, expected in [(False, [(0.25,), (0.75,)]), (True, [(0.75,)])]:
        actual = attribution.build_attribution_fact(*inputs, AS_OF, half_open=half_open)
        assert_rows_equal(collect_rows(actual, "weight"), expected)


def test_constituent_drift_against_explicit_targets(table):
    rows = [
        ("A", JUNE, None, "X", 0.5),
        ("A", JUNE, None, "Y", 0.5),
        ("B", JUNE, None, "X", 1),
    ]
    targets = table(
        "benchmark_constituents",
        "benchmark_id ticker weight",
        ("A", "Y", 0.75),
        ("A", "Z", 0.25),
    ).select("benchmark_id", "ticker", "weight")
    actual = composition.compute_constituent_drift(
        table("benchmark_constituents", MEMBER_COLUMNS, *rows), targets
    )
    expected = [("X", 0.5, "added"), ("Y", -0.25, "kept"), ("Z", -0.25, "dropped")]
    assert_rows_equal(collect_rows(actual, "ticker", "drift", "change"), expected)


def test_null_keys_are_counted_separately(table):
    rows = [(None, "a"), (None, "b"), ("A", "a"), ("A", "a"), ("B", "a"), ("B", None)]
    master = table("benchmark_master", "benchmark_id benchmark_name", *rows)
    actual = quality.count_key_violations({"benchmark_master": master})
    assert collect_rows(actual) == [("benchmark_master", 6, 2, 2, 2, 1)]


def test_reports_are_sorted_by_expected_keys(spark):
    sort_key_by_report = {
        benchmark_freshness: lambda row: -row.latest_date.toordinal(),
        benchmarks.fx_normalized_returns: lambda row: (
            row.trade_date,
            row.benchmark_id,
        ),
        benchmarks.monthly_drawdowns: lambda row: (row.month, row.benchmark_id),
        benchmarks.weighted_fundamentals: lambda row: row.benchmark_id,
        benchmarks.latest_constituents: lambda row: (
            row.benchmark_id,
            row.weight is None,
            -(row.weight or 0),
        ),
    }
    for report, sort_key in sort_key_by_report.items():
        keys = [sort_key(row) for row in report(spark, data_dir("sf0.01")).collect()]
        assert keys == sorted(keys)
