"""Small test cases with expected results calculated by hand, independently of the library's SQL."""

import math

from plumbline.operators.benchmarks.attribution import compute_return_contribution
from plumbline.operators.benchmarks.factor_returns import compute_factor_proxy_returns
from plumbline.operators.benchmarks.performance import find_drawdown_episodes
from plumbline.operators.benchmarks.quality import profile_columns
from plumbline.operators.portfolio.valuation import compute_cost_basis
from plumbline.operators.research.coverage import find_feed_gaps
from plumbline.operators.research.risk import (
    compute_price_beta_proxies,
    compute_risk_factor_zscores,
)
from plumbline.operators.research.timing import factor_timing_backtest
from plumbline.operators.returns import current_returns
from plumbline.settings import Lookback, TimingSettings
from tests.builders import AS_OF, NAN, day, dates_ending_on
from tests.comparison import assert_rows_equal, collect_rows

DAYS = dates_ending_on(AS_OF, 10)


def build_dated_rows(**series: list) -> list[tuple]:
    return [
        (name, *pair) for name, values in series.items() for pair in zip(DAYS, values)
    ]


def prices(table, **series: list):
    return table(
        "prices_snapshots",
        "ticker trade_date adjusted_close",
        *build_dated_rows(**series),
    )


def build_daily_returns(table, **series: list):
    columns = "benchmark_id trade_date total_return_local"
    return current_returns(
        table("benchmark_returns", columns, *build_dated_rows(**series)), AS_OF
    )


def test_drawdown_episodes(table):
    # The cumulative index levels are 0.5, 0.25, 0.25, 1, 31/32, 31/16, 0 and 0.
    rows = build_dated_rows(A=[-0.5, -0.5, 0, 3, -1 / 32, 1, -1.5, 4])
    returns_df = table(
        "benchmark_returns_fx", "benchmark_id trade_date total_return_usd", *rows
    )
    expected = [
        ("A", DAYS[0], DAYS[1], DAYS[3], -0.75, 3),
        ("A", DAYS[6], DAYS[6], None, -1.0, 2),
    ]
    assert_rows_equal(collect_rows(find_drawdown_episodes(returns_df, AS_OF)), expected)


def test_feed_gaps(table):
    # Day 2 is not a trading day because only a benchmark outside the universe has data for it.
    days_by_benchmark = {"A": [0, 4, 4, 6], "B": [1, 3, 4, 5, 7], "unlisted": [2]}
    rows = [
        (name, DAYS[i])
        for name, day_indices in days_by_benchmark.items()
        for i in day_indices
    ]
    universe_df = table(
        "benchmark_universe", "asset_class benchmark_id", ("x", "A"), ("y", "B")
    )
    result_df = find_feed_gaps(
        universe_df, table("benchmark_returns", "benchmark_id trade_date", *rows), AS_OF
    )
    expected_gaps = [("A", 1, 3, 2), ("A", 5, 5, 1), ("B", 6, 6, 1)]
    assert_rows_equal(
        collect_rows(result_df),
        [(name, DAYS[start], DAYS[end], n) for name, start, end, n in expected_gaps],
    )


def test_return_contribution(table):
    # X returns 100%, -50% and 25%; Y 0%, 50% and 0%. The second constituent snapshot takes effect on day 3.
    snapshots = [
        (DAYS[0], "X", 0.5, "Tech"),
        (DAYS[0], "Y", 0.25, None),
        (DAYS[3], "X", 2, "Tech"),
    ]
    rows = [("B", "NA", *row) for row in snapshots * 2]
    columns = "benchmark_id country as_of_date ticker weight sector"
    constituents_df = table("benchmark_constituents", columns, *rows)
    result_df = compute_return_contribution(
        constituents_df, prices(table, X=[4, 8, 4, 5], Y=[2, 2, 3, 3]), AS_OF
    )
    expected = [("sector", "Tech", 3, 0.75), ("sector", "Unknown", 2, 0.125)]
    expected.append(("country", "NA", 5, 0.875))
    assert_rows_equal(
        collect_rows(result_df), [("B", day("2025-12-01"), *row) for row in expected]
    )


def test_factor_proxy_returns(table):
    closes = {
        name: [100, 100 + gain] for name, gain in zip("ABCDEF", [1, 2, 3, 4, 5, 9])
    }
    # A and B tie for the lowest ratio. Fundamentals for a period ending on the trade date are not yet available.
    ratios = [
        (name, DAYS[0], ratio) for name, ratio in zip("ABCDEF", [-3, -3, 8, 50, 9, 10])
    ]
    ratios.append(("F", DAYS[1], 99))
    fundamentals_df = table(
        "constituent_fundamentals", "ticker period_end_date pe_ratio", *ratios
    )
    result_df = compute_factor_proxy_returns(
        prices(table, **closes), fundamentals_df, AS_OF
    )
    assert_rows_equal(
        collect_rows(result_df), [(DAYS[1], "pe_ratio", 6, 0.01, 0.04, 0.03)]
    )


def test_risk_factor_zscores(table):
    result_df = compute_risk_factor_zscores(
        build_daily_returns(table, A=[1, 2, 3, None, 5], B=[7, 7, 7, 8]), n_obs=3
    )
    scored_rows = collect_rows(result_df.filter("prior_mean IS NOT NULL"))
    assert_rows_equal(
        scored_rows,
        [("A", DAYS[4], 5.0, 2.0, 1.0, 3.0), ("B", DAYS[3], 8.0, 7.0, 0.0, None)],
    )
    assert result_df.count() == 8


def test_price_beta_proxies(table):
    # A returns 20% and -10% while B is flat, so the market's returns are half of A's.
    prices_df = prices(table, A=[100, 120, 108], B=[5, 5, 5], wild=[1, 10, 1])
    result_df = compute_price_beta_proxies(prices_df, AS_OF, Lookback(2, 1))
    assert_rows_equal(
        collect_rows(result_df), [("A", 2, 2.0, 0.0, 1.0), ("B", 2, 0.0, 0.0, None)]
    )


def test_cost_basis(table):
    lots = [(" a", 10, 3, 2), ("A", 5, NAN, 4), ("a ", -3, 3, None), ("A", None, 9, 9)]
    lots += [("B", 2, None, 1), ("b", -2, None, 3), (" ", 1, 1, 1)]
    columns = "portfolio_id symbol quantity price unit_cost"
    result_df = compute_cost_basis(
        table("holdings", columns, *((1, *lot) for lot in lots))
    )
    expected = [
        ("A", 3, 12.0, 21.0, 40.0, 40 / 15, 10.0),
        ("B", 2, 0.0, None, -4.0, None, None),
    ]
    assert_rows_equal(collect_rows(result_df), [(1, *row) for row in expected])


def test_column_profiles(table):
    holdings_df = table(
        "holdings", "symbol price", ("A", 1), ("A", NAN), ("a", None), (None, 1)
    )
    tables = {
        "some": holdings_df.select("symbol", "price"),
        "none": holdings_df.select("beta").limit(0),
    }
    assert_rows_equal(
        collect_rows(profile_columns(tables)),
        [
            ("some", "symbol", "string", 4, 1, 2),
            ("some", "price", "double", 4, 2, 1),
            ("none", "beta", "double", 0, 0, 0),
        ],
    )


def test_timing_backtest_takes_no_position_when_returns_compound_to_zero(table):
    # The first day only offsets the cumulative sums; after it, the positions are 0, 0, -1 and 1.
    series = {f"S{n}": [n / 37, 0, 1, -0.5, 0, 0.25, 0.5, 0.125] for n in range(1, 17)}
    result_df = factor_timing_backtest(
        build_daily_returns(table, **series), TimingSettings(horizons=[3], min_obs=4)
    )
    mean = (-0.5 + 0.125) / 4
    sum_of_squares = 0.5**2 + 0.125**2
    volatility = math.sqrt((sum_of_squares - 4 * mean**2) / 3 * 252)
    assert_rows_equal(
        collect_rows(result_df),
        [(name, 3, 4, 0.25, mean * 252, volatility, 2) for name in series],
    )
