"""DuckDB SQL equivalents of the portfolio reports."""

from plumbline.queries.shared_sql import (
    AS_OF,
    CONSTITUENTS,
    FUNDAMENTALS,
    POLICY_CTES,
    POSITIONS,
    PRICES,
    explode_list_sql,
    number,
    scenario_pnl_sql,
)

LOAD_HOLDINGS = f"WITH {POSITIONS} SELECT * EXCLUDE (value) FROM positions"

EXPLODE_POLICIES = f"""
    WITH {POLICY_CTES}
    SELECT portfolio_id, 'shock' AS kind, scenario_ord, coalesce(ord, 0) AS ord, scenario,
           asset_class, shock AS value
    FROM scenarios LEFT JOIN shocks USING (portfolio_id, scenario_ord, scenario)
    UNION ALL SELECT portfolio_id, 'target', 0, ord, NULL, asset_class, target_weight FROM targets
    UNION ALL SELECT portfolio_id, 'expected_return', 0, ord, NULL, asset_class, annual_return
    FROM expectations
"""

VALUE_HOLDINGS = f"""
    WITH {POSITIONS}
    SELECT holding_id, portfolio_id, symbol, asset_class, value, total_value, weight FROM weighted
"""

ASSET_ALLOCATION = f"WITH {POSITIONS} SELECT * FROM allocation"

USER_ALLOCATION = f"""
    WITH {POSITIONS}
    SELECT *, value / nullif(sum(value) OVER (PARTITION BY user_id), 0) AS weight
    FROM (SELECT user_id, asset_class, count(DISTINCT portfolio_id) AS n_portfolios,
                 coalesce(sum(value), 0) AS value
          FROM positions JOIN portfolios USING (portfolio_id)
          WHERE asset_class IS NOT NULL GROUP BY 1, 2)
"""

TOP_POSITIONS = f"""
    WITH {POSITIONS}
    SELECT portfolio_id, rank, holding_id, symbol, asset_class, value, weight
    FROM weighted WHERE rank <= 5
"""

HERFINDAHL_INDEX = f"""
    WITH {POSITIONS}
    SELECT portfolio_id, sum(weight * weight) AS herfindahl_index FROM weighted GROUP BY 1
"""

FACTOR_EXPOSURES = f"""
    WITH {POSITIONS}
    SELECT portfolio_id, level,
           if(level = 'theme', coalesce(w.theme, 'unassigned'), 'all') AS theme,
           coalesce(sum(w.weight), 0) AS weight, coalesce(sum(w.weight * beta), 0) AS beta_exposure,
           coalesce(sum(w.weight) FILTER (beta IS NOT NULL), 0) AS beta_weight,
           coalesce(sum(w.weight * duration), 0) AS duration_exposure,
           coalesce(sum(w.weight) FILTER (duration IS NOT NULL), 0) AS duration_weight
    FROM weighted w, (VALUES ('portfolio'), ('theme')) levels(level)
    WHERE total_value <> 0 GROUP BY 1, 2, 3
"""

COST_BASIS = f"""
    WITH {POSITIONS}
    SELECT portfolio_id, upper(trim(p.symbol, ' ')) AS symbol, count(*) AS n_lots,
           sum(p.quantity) AS quantity, sum(value) AS market_value,
           sum(p.quantity * unit_cost) AS cost_basis,
           cost_basis / nullif(sum(p.quantity) FILTER (unit_cost IS NOT NULL), 0) AS average_cost,
           sum(p.quantity * (price - unit_cost)) AS unrealized_pnl
    FROM positions p WHERE trim(p.symbol, ' ') <> '' AND p.quantity IS NOT NULL GROUP BY 1, 2
"""

_STRESS_RESULTS = f"""
    WITH {POSITIONS}, {POLICY_CTES}
    SELECT portfolio_id, scenario, coalesce(description, '') AS description, pnl,
           coalesce(pnl / nullif(total_value, 0), 0) AS pnl_pct, scenario_ord
    FROM {scenario_pnl_sql("positions", "value")} JOIN totals USING (portfolio_id)
"""

STRESS_TESTS = f"SELECT * EXCLUDE (scenario_ord) FROM ({_STRESS_RESULTS})"

STRESS_ALERTS = f"""
    WITH {POSITIONS}
    SELECT portfolio_id, user_id, scenario, pnl, pnl_pct,
           printf('In the %s scenario this portfolio would lose over 15%%.', scenario) AS message
    FROM ({_STRESS_RESULTS}) JOIN totals USING (portfolio_id) JOIN portfolios USING (portfolio_id)
    WHERE total_value > 0 AND pnl_pct < -0.15e0 - 1e-12
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY pnl, scenario_ord) = 1
"""

WHAT_IF_REBALANCED = f"""
    WITH {POSITIONS}, {POLICY_CTES},
    set_targets AS (SELECT * FROM targets WHERE target_weight IS NOT NULL)
    SELECT portfolio_id, scenario, held.pnl AS pnl_held, total_value * aimed.pnl AS pnl_at_target
    FROM {scenario_pnl_sql("positions", "value")} held
    JOIN {scenario_pnl_sql("set_targets", "target_weight")} aimed USING (portfolio_id, scenario)
    JOIN totals USING (portfolio_id)
"""


def _growth_projection_sql(months: str) -> str:
    return f"""
        {POSITIONS}, {POLICY_CTES},
        terms AS (
            SELECT portfolio_id, total_value, coalesce(contribution, 0) AS c, {months} AS months,
                   {number("goal_amount")} AS goal,
                   coalesce(sum(value * annual_return) / nullif(12 * total_value, 0), 0) AS r
            FROM weighted LEFT JOIN expectations USING (portfolio_id, asset_class)
            LEFT JOIN rules USING (portfolio_id) LEFT JOIN portfolios USING (portfolio_id)
            GROUP BY 1, 2, 3, 4, 5),
        growth AS (
            SELECT *, 0::BIGINT AS month, total_value AS v, total_value AS unfunded, 0e0 AS annuity
            FROM terms
            UNION ALL
            SELECT * REPLACE (month + 1 AS month, v * (1 + r) + c AS v,
                              unfunded * (1 + r) AS unfunded, annuity * (1 + r) + 1 AS annuity)
            FROM growth WHERE month < months AND (month < 12 OR abs(r) < 1))
    """


PROJECT_GROWTH = f"""
    WITH RECURSIVE {_growth_projection_sql("12")}
    SELECT portfolio_id, month, v AS projected_value FROM growth WHERE month > 0
"""

GOAL_TRACKING = f"""
    WITH RECURSIVE {_growth_projection_sql("12 * user_profile.investment_horizon_years::BIGINT")}
    SELECT portfolio_id, months AS horizon_months,
           max(v) FILTER (abs(r) < 1 AND month = months) AS final_value,
           min(month) FILTER (abs(r) < 1 AND v >= goal) AS goal_month,
           max(greatest((goal - unfunded) / annuity, 0))
               FILTER (abs(r) < 1 AND month = months) AS required_contribution
    FROM (SELECT * REPLACE (nullif(annuity, 0) AS annuity) FROM growth)
    WHERE goal > 0 AND months > 0 GROUP BY 1, 2
"""

_TRADES = f"""
    WITH {POSITIONS}, {POLICY_CTES}
    SELECT portfolio_id, asset_class, coalesce(weight, 0) AS current_weight, target_weight,
           current_weight - target_weight AS drift, if(drift > 0, 'Trim', 'Add') AS direction,
           abs(drift) * total_value AS amount,
           printf('%s approximately $%s%,d in %s to move toward %.0f%% target.', direction,
                  if(signbit(amount), '-', ''), printf('%.0f', abs(amount))::BIGINT, asset_class,
                  target_weight * 100) AS message,
           ord
    FROM targets JOIN totals USING (portfolio_id) JOIN rules USING (portfolio_id)
    LEFT JOIN allocation USING (portfolio_id, asset_class)
    WHERE abs(drift) >= coalesce(threshold, 0)
"""

REBALANCE_ACTIONS = f"SELECT * EXCLUDE (ord) FROM ({_TRADES})"

CONCENTRATION_ACTIONS = f"""
    WITH {POSITIONS}, {POLICY_CTES}
    SELECT portfolio_id, rank, symbol, weight, coalesce(position_limit, 1) AS max_weight,
           printf('Reduce %s which is %.1f%% of the portfolio (above %.0f%% limit).',
                  coalesce(symbol, 'n/a'), weight * 100, max_weight * 100) AS message
    FROM weighted LEFT JOIN rules USING (portfolio_id) WHERE rank <= 5 AND weight > max_weight
"""

ACTION_PLAN = f"""
    SELECT portfolio_id, row_number() OVER (PARTITION BY portfolio_id ORDER BY section, ord) AS seq,
           action_type, message
    FROM (SELECT portfolio_id, 1 AS section, ord, 'rebalance' AS action_type, message
          FROM ({_TRADES})
          UNION ALL
          SELECT portfolio_id, 2, rank, 'concentration', message FROM ({CONCENTRATION_ACTIONS})
          UNION ALL
          SELECT portfolio_id, 3, ord, 'note', entry
          FROM {explode_list_sql("portfolios", "action_templates.notes")}
          WHERE entry IS NOT NULL AND portfolio_id IN (SELECT portfolio_id FROM holdings))
"""

PORTFOLIO_REVIEW_RUN = f"""
    WITH {POSITIONS},
    worst AS (SELECT portfolio_id, min(pnl) AS worst_pnl FROM ({STRESS_TESTS}) GROUP BY 1),
    projected AS (SELECT * FROM ({PROJECT_GROWTH}) WHERE month = 12),
    planned AS (SELECT portfolio_id, count(*) AS n FROM ({ACTION_PLAN}) GROUP BY 1)
    SELECT {AS_OF} AS as_of, portfolio_id, user_id, n_positions, total_value, herfindahl_index,
           worst_pnl, projected_value, coalesce(n, 0) AS n_actions
    FROM totals JOIN ({HERFINDAHL_INDEX}) USING (portfolio_id) JOIN projected USING (portfolio_id)
    LEFT JOIN portfolios USING (portfolio_id) LEFT JOIN worst USING (portfolio_id)
    LEFT JOIN planned USING (portfolio_id)
"""

PORTFOLIO_SNAPSHOTS = f"""
    WITH {POSITIONS}
    SELECT portfolio_id, 'top_positions' AS section, rank AS seq, symbol AS label, value AS amount
    FROM ({TOP_POSITIONS})
    UNION ALL SELECT portfolio_id, 'total_value', 1, NULL, total_value FROM totals
    UNION ALL SELECT portfolio_id, 'herfindahl_index', 1, NULL, herfindahl_index
    FROM ({HERFINDAHL_INDEX})
    UNION ALL SELECT portfolio_id, 'weights',
                     row_number() OVER (PARTITION BY portfolio_id ORDER BY asset_class),
                     asset_class, weight
    FROM allocation
    UNION ALL SELECT portfolio_id, 'stress_tests', scenario_ord, scenario, pnl
    FROM ({_STRESS_RESULTS})
    UNION ALL SELECT portfolio_id, 'projection', month, NULL, projected_value
    FROM ({PROJECT_GROWTH})
    UNION ALL SELECT portfolio_id, 'actions', seq, message, NULL FROM ({ACTION_PLAN})
"""

PORTFOLIO_DAILY_PNL = f"""
    WITH {POSITIONS}, {PRICES},
    position_days AS (
        SELECT * FROM positions,
             (SELECT DISTINCT trade_date FROM prices_snapshots
              WHERE trade_date BETWEEN date_trunc('month', {AS_OF}) AND {AS_OF})),
    valued AS (
        SELECT portfolio_id, p.trade_date,
               coalesce(sum(quantity * coalesce(usd_close, price)), 0) AS market_value
        FROM position_days p ASOF LEFT JOIN (SELECT * FROM price_days WHERE usd_close > 0) c
             ON symbol = ticker AND p.trade_date >= c.trade_date
        GROUP BY 1, 2)
    SELECT *, market_value - lag(market_value) OVER (
                  PARTITION BY portfolio_id ORDER BY trade_date) AS pnl
    FROM valued
"""

PORTFOLIO_VALUE_AT_RISK = f"""
    WITH {POSITIONS}, {PRICES},
    dates AS (SELECT DISTINCT trade_date FROM ticker_returns ORDER BY 1 DESC LIMIT 252),
    daily AS (
        SELECT portfolio_id, p.trade_date, coalesce(sum(value * r), 0) AS pnl
        FROM (SELECT * FROM positions, dates) p
        LEFT JOIN ticker_returns t ON ticker = symbol AND t.trade_date = p.trade_date
        GROUP BY 1, 2),
    measured AS (
        SELECT portfolio_id, list(pnl ORDER BY pnl)[:ceil(count(*) / 20)::INT] AS tail,
               stddev_samp(pnl) * sqrt(252) AS pnl_volatility
        FROM daily GROUP BY 1 HAVING count(*) >= 2)
    SELECT portfolio_id, -tail[-1] AS var_95, -list_avg(tail) AS expected_shortfall, pnl_volatility
    FROM totals LEFT JOIN measured USING (portfolio_id)
"""

FUND_LOOK_THROUGH = f"""
    WITH RECURSIVE {POSITIONS}, {CONSTITUENTS}, {FUNDAMENTALS},
    stakes AS (
        SELECT benchmark_id AS fund, ticker AS member,
               weight / sum(weight) OVER (PARTITION BY benchmark_id) AS share
        FROM lists JOIN list_members USING (benchmark_id, as_of_date)
        WHERE next_list_date IS NULL AND weight > 0),
    flow AS (
        SELECT DISTINCT symbol AS origin, symbol AS place, 1e0 AS part, 0 AS depth FROM positions
        UNION ALL
        SELECT origin, coalesce(member, place), sum(part * coalesce(share, 1)), depth + 1
        FROM flow LEFT JOIN stakes ON fund = place WHERE depth < 10 GROUP BY 1, 2, 4),
    mixes AS (
        SELECT origin, CASE WHEN place IN (SELECT fund FROM stakes) THEN 'UNRESOLVED'
                            ELSE coalesce(upper(trim(sector, ' ')), 'UNKNOWN') END AS ends_in,
               sum(part) AS part
        FROM flow LEFT JOIN newest_periods ON ticker = place WHERE depth = 10 GROUP BY 1, 2)
    SELECT portfolio_id, ends_in AS sector, sum(value * part) AS exposure
    FROM positions JOIN mixes ON origin IS NOT DISTINCT FROM symbol
    WHERE value IS NOT NULL GROUP BY 1, 2
"""

# A rebalance has many valid sets of orders, so these queries read orders from `share_orders`.
_PLACED_ORDERS = """
    placed AS (
        SELECT * REPLACE (nullif(upper(trim(symbol, ' ')), '') AS symbol)
        FROM share_orders WHERE shares > 0),
    blocks AS (
        SELECT symbol, count(*) AS n_orders,
               sum(if(direction = 'Add', shares, 0))::BIGINT AS bought,
               sum(if(direction = 'Trim', shares, 0))::BIGINT AS sold,
               if(symbol IS NULL, 0, least(bought, sold)) AS crossed_shares,
               sum(shares * price) / sum(shares) AS mean_price
        FROM placed GROUP BY symbol)
"""

BLOCK_ORDERS_FROM_ORDERS = f"""
    WITH {_PLACED_ORDERS}
    SELECT * EXCLUDE (mean_price),
           CASE WHEN bought > sold THEN 'Add' WHEN bought < sold THEN 'Trim' END AS direction,
           bought + sold - 2 * crossed_shares AS market_shares, mean_price AS price
    FROM blocks
"""

CROSSED_ORDERS_FROM_ORDERS = f"""
    WITH {_PLACED_ORDERS},
    parts AS (
        SELECT placed.*, crossed_shares AS got, if(direction = 'Add', bought, sold) AS wanted,
               shares::HUGEINT * got // wanted AS base, shares::HUGEINT * got % wanted AS rest
        FROM placed JOIN blocks ON placed.symbol IS NOT DISTINCT FROM blocks.symbol)
    SELECT holding_id, portfolio_id, symbol, direction, shares,
           (base + (row_number() OVER (side ORDER BY rest DESC, holding_id)
                    <= got - sum(base) OVER side)::INT)::BIGINT AS crossed_shares,
           shares - crossed_shares AS market_shares
    FROM parts WINDOW side AS (PARTITION BY symbol, direction)
"""
