"""Golden-example, edge-case and property-based tests for portfolio analytics."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.operators.portfolio import actions, exposure, planning, scenarios
from plumbline.operators.portfolio.snapshots import build_portfolio_snapshots
from plumbline.operators.portfolio.statements import render_portfolio_statements
from plumbline.operators.portfolio.value_at_risk import compute_portfolio_value_at_risk
from plumbline.queries import portfolios, portfolios_sql
from plumbline.queries.shared_sql import POSITIONS
from plumbline.sources.documents import build_household_tables
from plumbline.sources.warehouse import Warehouse
from tests.builders import AS_OF, NAN, write_tables
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    collect_rows,
    run_sql,
)
from tests.odd_tables import generate_edge_case_tables
from tests.plans import override_spark_conf

HOLDING_COLUMNS = "holding_id portfolio_id symbol quantity price asset_class"


def map_to_asset_classes(*values: float) -> dict[str, float]:
    return dict(zip(["equities", "bonds", "real_assets", "cash"], values))


# The golden portfolio from FIXTURES.md §2.
HOUSEHOLD = {
    "user_profile": {
        "risk_tolerance": "moderate",
        "investment_horizon_years": 10,
        "objective": "Grow.",
    },
    "portfolio": {
        "holdings": [
            {"symbol": "AAPL", "quantity": 50, "price": 190, "asset_class": "equities"},
            {"symbol": "VTI", "quantity": 40, "price": 210, "asset_class": "equities"},
            {"symbol": "AGG", "quantity": 80, "price": 100, "asset_class": "bonds"},
            {
                "symbol": "GLD",
                "quantity": 10,
                "price": 180,
                "asset_class": "real_assets",
            },
            {"symbol": "CASH", "quantity": 1, "price": 5000, "asset_class": "cash"},
        ]
    },
    "policy_targets": map_to_asset_classes(0.65, 0.25, 0.05, 0.05),
    "expected_returns": map_to_asset_classes(0.06, 0.025, 0.03, 0.015),
    "stress_tests": {
        "equity_shock": {
            "description": "Stocks fall",
            "shocks": map_to_asset_classes(-0.15, 0.02, 0.05, 0),
        },
        "rate_spike": {
            "description": "Rates rise",
            "shocks": map_to_asset_classes(-0.03, -0.08, 0.02, 0),
        },
        "inflation_surprise": {"shocks": map_to_asset_classes(-0.04, -0.06, 0.08, 0)},
    },
    "action_templates": {
        "rebalance_threshold": 0.02,
        "max_single_position": 0.25,
        "monthly_contribution": 750,
        "notes": ["Keep fees low.", "Hold bonds in sheltered accounts."],
    },
}

EXPECTED_STATEMENT = """\
# Portfolio Statement – 2025-12-31

## Investor Profile
- Risk tolerance: moderate | Horizon: 10 years
- Objective: Grow.

## Portfolio Snapshot
- Total value: $32,700
- Allocation by asset class:
  - bonds: 24.5%
  - cash: 15.3%
  - equities: 54.7%
  - real_assets: 5.5%

### Top Positions
- AAPL: 29.1% of portfolio ($9,500)
- VTI: 25.7% of portfolio ($8,400)
- AGG: 24.5% of portfolio ($8,000)
- CASH: 15.3% of portfolio ($5,000)
- GLD: 5.5% of portfolio ($1,800)

## Scenario Diagnostics
- Herfindahl concentration index: 0.237

### Stress Tests
- equity_shock: Stocks fall | P&L: $-2,435 (-7.4%)
- rate_spike: Rates rise | P&L: $-1,141 (-3.5%)
- inflation_surprise:  | P&L: $-1,052 (-3.2%)

### 12-Month Projection
- Month 1: $33,567
- Month 2: $34,437
- Month 3: $35,310
- Month 4: $36,186
- Month 5: $37,066
- Month 6: $37,948
- Month 7: $38,834
- Month 8: $39,723
- Month 9: $40,615
- Month 10: $41,510
- Month 11: $42,408
- Month 12: $43,310

## Action Plan
- Add approximately $3,355 in equities to move toward 65% target.
- Trim approximately $3,365 in cash to move toward 5% target.
- Reduce AAPL which is 29.1% of the portfolio (above 25% limit).
- Reduce VTI which is 25.7% of the portfolio (above 25% limit).
- Keep fees low.
- Hold bonds in sheltered accounts.
"""


def render_statement(holdings_df, portfolios_df) -> str:
    return (
        render_portfolio_statements(
            build_portfolio_snapshots(holdings_df, portfolios_df, AS_OF)
        )
        .first()
        .statement
    )


def test_renders_statement_from_household_document(spark):
    tables = build_household_tables(spark, [HOUSEHOLD])
    assert (
        render_statement(tables["holdings"], tables["portfolios"]) == EXPECTED_STATEMENT
    )


def test_statement_handles_missing_values_and_missing_document(table):
    text = render_statement(
        table("holdings", HOLDING_COLUMNS, (1, 1, None, 1, NAN, None)),
        table("portfolios"),
    )
    assert "Investor Profile" not in text
    assert "- n/a: n/a of portfolio (n/a)\n" in text
    assert "- Herfindahl concentration index: n/a\n" in text
    assert text.endswith("- Month 12: $0\n\n## Action Plan\n")


def test_explicit_zero_shock_overrides_default(table):
    holdings_df = table(
        "holdings",
        HOLDING_COLUMNS,
        (1, 1, "A", 1, 100, "cash"),
        (2, 1, "B", 1, 100, "bonds"),
    )
    shocks = [
        {"asset_class": "default", "shock": -0.1},
        {"asset_class": "cash", "shock": 0.0},
    ]
    scenario = {"scenario": "s", "shocks": shocks}
    portfolios_df = table("portfolios", "portfolio_id stress_tests", (1, [scenario]))
    assert_rows_equal(
        collect_rows(scenarios.stress_tests(holdings_df, portfolios_df)),
        [(1, "s", "", -10, -0.05)],
    )


def test_concentration_actions_default_to_top_five_positions(table):
    holdings_df = table(
        "holdings", HOLDING_COLUMNS, *((i, 1, f"S{i}", 1, 10, "x") for i in range(6))
    )
    portfolios_df = table(
        "portfolios", "portfolio_id action_templates", (1, {"max_single_position": 0.1})
    )
    all_actions = sorted(
        collect_rows(
            actions.build_concentration_actions(holdings_df, portfolios_df, k=None)
        )
    )
    assert [row[1:3] for row in all_actions] == [(i + 1, f"S{i}") for i in range(6)]
    assert_rows_equal(
        collect_rows(actions.build_concentration_actions(holdings_df, portfolios_df)),
        all_actions[:5],
    )


def test_zero_month_projection_is_empty(table):
    holdings_df = table("holdings", HOLDING_COLUMNS, (1, 1, "A", 1, 100, "cash"))
    assert planning.project_growth(holdings_df, table("portfolios"), months=0).isEmpty()


_PLANS = st.tuples(
    st.integers(-5_000, 50_000).filter(bool),
    st.sampled_from([0.0, 1e-12, 1e-6, 0.013, 0.071, -0.053, 0.83, -2.9]),
    st.integers(-300, 900),
    st.integers(1, 200_000),
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(_PLANS, min_size=60, max_size=60))
def test_goal_tracking_matches_iterative_monthly_compounding(table, plans):
    holding_rows = []
    portfolio_rows = []
    expected = []
    for portfolio_id, (
        initial_value,
        annual_return,
        contribution,
        integer_goal,
    ) in enumerate(plans):
        goal = integer_goal + 0.5
        values = [float(initial_value)]
        for _ in range(120):
            values.append(values[-1] * (1 + annual_return / 12) + contribution)
        goal_month = next(
            (month for month, value in enumerate(values) if value >= goal), None
        )
        expected.append((portfolio_id, values[-1], goal_month))
        holding_rows.append((portfolio_id, portfolio_id, "A", 1, initial_value, "x"))
        returns = [{"asset_class": "x", "annual_return": annual_return}]
        profile = {"investment_horizon_years": 10}
        rules = {"monthly_contribution": contribution}
        portfolio_rows.append((portfolio_id, goal, profile, returns, rules))
    columns = "portfolio_id goal_amount user_profile expected_returns action_templates"
    result_df = planning.track_goals(
        table("holdings", HOLDING_COLUMNS, *holding_rows),
        table("portfolios", columns, *portfolio_rows),
    )
    assert_rows_equal(
        collect_rows(result_df, "portfolio_id", "final_value", "goal_month"),
        expected,
        1e-6,
    )


def test_look_through_max_depth_is_ten(table):
    nested_funds = [(AS_OF, f"F{level}", f"F{level + 1}", 0.5) for level in range(11)]
    result_df = exposure.compute_look_through_exposure(
        table(
            "holdings",
            HOLDING_COLUMNS,
            (1, 1, "F0", 1, 8, None),
            (2, 2, "F1", 1, 8, None),
        ),
        table(
            "benchmark_constituents",
            "as_of_date benchmark_id ticker weight",
            *nested_funds,
        ),
        table(
            "constituent_fundamentals",
            "ticker period_end_date sector",
            ("F11", AS_OF, " tech"),
        ),
    )
    assert_rows_equal(collect_rows(result_df), [(1, "UNRESOLVED", 8), (2, "TECH", 8)])


def test_value_at_risk_does_not_depend_on_tiling(spark, tmp_path):
    input_dir = write_tables(tmp_path, **generate_edge_case_tables())
    inputs = Warehouse(spark, input_dir).tables("holdings", "prices_snapshots")
    result_df = compute_portfolio_value_at_risk(
        *inputs, AS_OF, symbols_per_block=2, positions_per_tile=6
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_matches_sql(result_df, input_dir, portfolios_sql.PORTFOLIO_VALUE_AT_RISK)


def test_symbol_reach_approximates_exact_distinct_counts(spark):
    input_dir = data_dir("sf0.1")
    query = f"""
        WITH {POSITIONS}
        SELECT upper(trim(symbol, ' ')) AS cleaned, count(*) AS n, coalesce(sum(value), 0) AS worth,
               count(DISTINCT portfolio_id) AS held_in, count(DISTINCT user_id) AS held_by
        FROM positions LEFT JOIN portfolios USING (portfolio_id) WHERE cleaned <> '' GROUP BY 1
    """
    expected = sorted(collect_rows(run_sql(input_dir, query)))
    actual = sorted(collect_rows(portfolios.symbol_reach(spark, input_dir)))
    assert_rows_equal([row[:3] for row in actual], [row[:3] for row in expected])
    assert np.allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=0.03, atol=1
    )


def test_stress_percentiles_are_within_rank_error_bound(spark):
    input_dir = data_dir("sf0.01")
    query = f"""
        SELECT scenario, coalesce(user_profile.risk_tolerance, 'unknown') AS tolerance,
               count(*) AS n, sum(pnl) AS total, list(pnl_pct ORDER BY pnl_pct) AS ratios
        FROM ({portfolios_sql.STRESS_TESTS}) JOIN portfolios USING (portfolio_id) GROUP BY 1, 2
    """
    expected = sorted(collect_rows(run_sql(input_dir, query)))
    actual = sorted(collect_rows(portfolios.stress_loss_percentiles(spark, input_dir)))
    assert_rows_equal([row[:4] for row in actual], [row[:4] for row in expected], 1e-6)
    for row, (*_, ratios) in zip(actual, expected):
        for quantile, value in zip((0.05, 0.5, 0.95), row[4:]):
            ranks = np.flatnonzero(np.isclose(ratios, value, rtol=0, atol=1e-12)) + 1
            assert (
                np.abs(ranks - quantile * len(ratios)).min() <= 0.005 * len(ratios) + 1
            )
