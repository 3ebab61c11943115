"""Render Markdown statements from snapshots using only column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_number,
    lit,
    size,
    transform,
    when,
)

from plumbline.functions.text import (
    fill,
    format_money,
    format_percent,
    template_placeholders,
)

# Statement line templates, in output order.
TITLE = "# Portfolio Statement – {as_of}"
PROFILE_HEADING = "## Investor Profile"
PROFILE_LINE = "- Risk tolerance: {tolerance} | Horizon: {years} years"
OBJECTIVE_LINE = "- Objective: {objective}"
SNAPSHOT_HEADING = (
    "## Portfolio Snapshot\n- Total value: {total}\n- Allocation by asset class:"
)
WEIGHT_LINE = "  - {asset_class}: {weight}"
POSITIONS_HEADING = "### Top Positions"
POSITION_LINE = "- {symbol}: {weight} of portfolio ({value})"
DIAGNOSTICS_SECTION = (
    "## Scenario Diagnostics\n- Herfindahl concentration index: {index}"
)
STRESS_HEADING = "### Stress Tests"
STRESS_LINE = "- {scenario}: {description} | P&L: {pnl} ({pnl_pct})"
PROJECTION_HEADING = "### {months}-Month Projection"
PROJECTION_LINE = "- Month {month}: {projected_value}"
ACTIONS_HEADING = "## Action Plan"
ACTION_LINE = "- {message}"


def render_portfolio_statements(snapshots: DataFrame) -> DataFrame:
    """Render one Markdown statement per snapshot. Missing values are shown as 'n/a'."""
    sections = [
        fill(TITLE),
        _profile_section(),
        _list_section(
            fill(SNAPSHOT_HEADING, total=format_money("total_value")),
            "weights",
            WEIGHT_LINE,
            weight=format_percent,
        ),
        _list_section(
            POSITIONS_HEADING,
            "top_positions",
            POSITION_LINE,
            weight=format_percent,
            value=format_money,
        ),
        fill(DIAGNOSTICS_SECTION, index=format_number("herfindahl_index", 3)),
        _list_section(
            STRESS_HEADING,
            "stress_tests",
            STRESS_LINE,
            pnl=format_money,
            pnl_pct=format_percent,
        ),
        _list_section(
            fill(PROJECTION_HEADING, months=size("projection")),
            "projection",
            PROJECTION_LINE,
            projected_value=format_money,
        ),
        _list_section(ACTIONS_HEADING, "actions", ACTION_LINE),
    ]
    statement = concat(concat_ws("\n\n", *sections), lit("\n"))
    return snapshots.select("portfolio_id", "as_of", statement.alias("statement"))


def _profile_section() -> Column:
    objective = col("user_profile.objective")
    lines = [
        lit(PROFILE_HEADING),
        fill(
            PROFILE_LINE,
            tolerance="user_profile.risk_tolerance",
            years="user_profile.investment_horizon_years",
        ),
        when(objective != "", fill(OBJECTIVE_LINE, objective=objective)),
    ]
    return when(col("user_profile").isNotNull(), concat_ws("\n", *lines))


def _list_section(
    heading: Column | str,
    entries_col: str,
    template: str,
    **formatters: Callable[[Column], Column]
) -> Column:
    """Render a heading and one line per entry, filling placeholders from the entry's fields."""

    def render_line(entry: Column) -> Column:
        fields = {name: entry[name] for name in template_placeholders(template)}
        formatted = {
            name: formatter(entry[name]) for name, formatter in formatters.items()
        }
        return fill(template, **(fields | formatted))

    return concat_ws("\n", lit(heading), transform(entries_col, render_line))
