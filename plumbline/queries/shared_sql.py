"""Shared CTEs and helpers for the DuckDB queries, written for clarity rather than performance."""

from plumbline.queries import DEFAULT_AS_OF

AS_OF = f"DATE '{DEFAULT_AS_OF}'"


def number(column: str) -> str:
    """Return a SQL expression that converts NaN to null.

    Uses `CASE` because a `nullif` would be optimized away based on Parquet statistics.
    """
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def compound_return_sql(return_column: str, over_clause: str = "") -> str:
    growth = f"product(1 + {return_column}) {over_clause}"
    return f"CASE WHEN min({return_column}) {over_clause} <= -1 THEN -1e0 ELSE {growth} - 1 END"


def _clean_doubles_sql(table: str, *double_columns: str) -> str:
    replacements = ", ".join(f"{number(name)} AS {name}" for name in double_columns)
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


_RATIO_COLUMNS = ("pe_ratio", "pb_ratio", "dividend_yield", "revenue_growth")
_PRICE_NUMERIC_COLUMNS = ("close_price", "adjusted_close", "volume", "fx_rate_to_usd")

LOCAL_FEED = f"""
    local_rows AS ({_clean_doubles_sql("benchmark_returns", "total_return_local", "fx_rate_to_usd")}),
    local_days AS (
        SELECT * FROM local_rows
        QUALIFY row_number() OVER (
            PARTITION BY benchmark_id, trade_date ORDER BY vendor_batch_id DESC NULLS LAST) = 1),
    local_returns AS (
        SELECT benchmark_id, trade_date, total_return_local AS r FROM local_days
        WHERE trade_date <= {AS_OF} AND total_return_local IS NOT NULL),
    converted_days AS (
        SELECT *, lag(fx_rate_to_usd) OVER (PARTITION BY benchmark_id ORDER BY trade_date) AS prior,
               CASE WHEN fx_rate_to_usd > 0 AND prior > 0
                    THEN (1 + total_return_local) * fx_rate_to_usd / prior - 1
                    ELSE total_return_local END AS converted_return_usd
        FROM local_days)
"""

USD_FEED = f"""
    usd_rows AS ({_clean_doubles_sql("benchmark_returns_fx", "total_return_usd", "fx_rate_to_usd")}),
    usd_days AS (
        SELECT * FROM usd_rows
        QUALIFY row_number() OVER (
            PARTITION BY benchmark_id, trade_date ORDER BY load_timestamp DESC NULLS LAST) = 1),
    usd_returns AS (
        SELECT benchmark_id, trade_date, total_return_usd AS r FROM usd_days
        WHERE trade_date <= {AS_OF} AND total_return_usd IS NOT NULL)
"""

UNIVERSE = f"""
    {LOCAL_FEED},
    members AS (
        SELECT DISTINCT asset_class, benchmark_id FROM benchmark_universe
        WHERE benchmark_id IS NOT NULL),
    member_returns AS (
        SELECT * FROM local_returns WHERE benchmark_id IN (SELECT benchmark_id FROM members)),
    class_returns AS (
        SELECT asset_class, trade_date, avg(r) AS r
        FROM member_returns JOIN members USING (benchmark_id) GROUP BY ALL)
"""

CONSTITUENTS = f"""
    member_rows AS ({_clean_doubles_sql("benchmark_constituents", "weight")}),
    list_members AS (SELECT DISTINCT * FROM member_rows),
    newest_rows AS (
        SELECT * FROM member_rows WHERE as_of_date = (SELECT max(as_of_date) FROM member_rows)),
    lists AS (
        SELECT *, lag(as_of_date) OVER history AS previous_date,
               lead(as_of_date) OVER history AS next_list_date
        FROM (SELECT DISTINCT benchmark_id, as_of_date FROM member_rows)
        WINDOW history AS (PARTITION BY benchmark_id ORDER BY as_of_date))
"""

FUNDAMENTALS = f"""
    periods AS (
        SELECT * FROM ({_clean_doubles_sql("constituent_fundamentals", *_RATIO_COLUMNS)})
        QUALIFY row_number() OVER (
            PARTITION BY ticker, period_end_date ORDER BY source DESC NULLS LAST) = 1),
    newest_periods AS (
        SELECT * FROM periods
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY period_end_date DESC) = 1)
"""

PRICES = f"""
    price_rows AS ({_clean_doubles_sql("prices_snapshots", *_PRICE_NUMERIC_COLUMNS)}),
    price_days AS (
        SELECT *, adjusted_close * coalesce(fx_rate_to_usd, 1) AS usd_price,
               close_price * coalesce(fx_rate_to_usd, 1) AS usd_close
        FROM price_rows
        QUALIFY row_number() OVER (
            PARTITION BY ticker, trade_date ORDER BY vendor_batch_id DESC NULLS LAST) = 1),
    price_moves AS (
        SELECT ticker, trade_date, usd_price, lag(trade_date) OVER history AS previous_date,
               adjusted_close / lag(adjusted_close) OVER history - 1 AS local_return,
               usd_price / lag(usd_price) OVER history - 1 AS usd_return
        FROM price_days WHERE usd_price > 0 AND trade_date <= {AS_OF}
        WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)),
    ticker_returns AS (
        SELECT ticker, trade_date, usd_return AS r FROM price_moves WHERE usd_return IS NOT NULL)
"""

POSITIONS = f"""
    positions AS (
        SELECT *, quantity * price AS value
        FROM ({_clean_doubles_sql("holdings", "quantity", "price", "beta", "duration", "unit_cost")})),
    totals AS (
        SELECT portfolio_id, count(*) AS n_positions, coalesce(sum(value), 0) AS total_value
        FROM positions GROUP BY ALL),
    weighted AS (
        SELECT *, value / nullif(total_value, 0) AS weight,
               row_number() OVER (
                   PARTITION BY portfolio_id
                   ORDER BY value DESC NULLS LAST, symbol NULLS LAST, holding_id) AS rank
        FROM positions JOIN totals USING (portfolio_id)),
    allocation AS (
        SELECT *, value / nullif(sum(value) OVER (PARTITION BY portfolio_id), 0) AS weight
        FROM (SELECT portfolio_id, asset_class, coalesce(sum(value), 0) AS value
              FROM positions WHERE asset_class IS NOT NULL GROUP BY ALL))
"""


def explode_list_sql(
    source: str, column: str, passthrough_columns: str = "portfolio_id"
) -> str:
    """Return a subquery that explodes a list column into `entry` and its 1-based index `ord`."""
    index_expr = f"generate_subscripts({column}, 1)"
    return f"(SELECT {passthrough_columns}, unnest({column}) AS entry, {index_expr} AS ord FROM {source})"


POLICY_CTES = f"""
    targets AS (
        SELECT portfolio_id, ord, entry.asset_class,
               {number("entry.target_weight")} AS target_weight
        FROM {explode_list_sql("portfolios", "policy_targets")}),
    expectations AS (
        SELECT portfolio_id, ord, entry.asset_class,
               {number("entry.annual_return")} AS annual_return
        FROM {explode_list_sql("portfolios", "expected_returns")}),
    scenarios AS (
        SELECT portfolio_id, ord AS scenario_ord, entry.scenario, entry.description, entry.shocks
        FROM {explode_list_sql("portfolios", "stress_tests")}),
    shocks AS (
        SELECT portfolio_id, scenario_ord, scenario, ord, entry.asset_class,
               {number("entry.shock")} AS shock
        FROM {explode_list_sql("scenarios", "shocks", "portfolio_id, scenario_ord, scenario")}),
    rules AS (
        SELECT portfolio_id, user_id,
               {number("action_templates.rebalance_threshold")} AS threshold,
               {number("action_templates.max_single_position")} AS position_limit,
               {number("action_templates.monthly_contribution")} AS contribution
        FROM portfolios)
"""


def scenario_pnl_sql(source: str, amount_column: str) -> str:
    """Return a subquery of `pnl` per portfolio and scenario. `source` must have `asset_class`."""
    return f"""(
        SELECT s.portfolio_id, s.scenario_ord, s.scenario, s.description,
               coalesce(sum(h.{amount_column} * coalesce(own.shock, other.shock, 0)), 0) AS pnl
        FROM scenarios s JOIN {source} h ON h.portfolio_id = s.portfolio_id
        LEFT JOIN shocks own ON own.portfolio_id = s.portfolio_id AND own.scenario = s.scenario
             AND own.asset_class = h.asset_class
        LEFT JOIN (SELECT * FROM shocks WHERE asset_class = 'default') other
             ON other.portfolio_id = s.portfolio_id AND other.scenario = s.scenario
        GROUP BY ALL)"""
