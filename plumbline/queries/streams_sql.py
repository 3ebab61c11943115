"""DuckDB SQL for the final state of each streaming job after all input has been processed."""

from plumbline.queries.loads_sql import ACTION_STATES, IMPORTED_POSITIONS
from plumbline.queries.shared_sql import (
    POLICY_CTES,
    POSITIONS,
    PRICES,
    USD_FEED,
    compound_return_sql,
    scenario_pnl_sql,
)


def _utc_date(timestamp_column: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_column}))::DATE"


STREAM_USD_RETURNS_UPSERT = f"""
    WITH {USD_FEED}
    SELECT benchmark_id, trade_date, total_return_usd, fx_rate_to_usd, load_timestamp FROM usd_days
"""

STREAM_FEED_FRESHNESS = f"""
    WITH feeds AS (
        SELECT benchmark_id, max(trade_date) AS latest_date, count(*) AS rows_loaded,
               max(load_timestamp) AS last_load,
               max({_utc_date("load_timestamp")} - trade_date) AS max_delay_days
        FROM benchmark_returns_fx GROUP BY 1),
    lags AS (SELECT *, max(latest_date) OVER () - latest_date AS lag_days FROM feeds)
    SELECT *, lag_days > (SELECT min(max_lag_days) FROM benchmark_universe u
                          WHERE u.benchmark_id = lags.benchmark_id) AS stale
    FROM lags
"""

STREAM_SILENCE_ALERTS = f"""
    WITH heard AS (
        SELECT DISTINCT benchmark_id, {_utc_date("load_timestamp")} AS day
        FROM benchmark_returns_fx WHERE load_timestamp IS NOT NULL),
    clock AS (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM heard),
    watched AS (
        SELECT benchmark_id, min(max_lag_days) AS allowed, min(day) AS first_heard
        FROM benchmark_universe LEFT JOIN heard USING (benchmark_id)
        WHERE benchmark_id IS NOT NULL GROUP BY 1),
    silent AS (
        SELECT *, day - (row_number() OVER (PARTITION BY benchmark_id ORDER BY day))::INT AS stretch
        FROM (FROM watched, clock) ANTI JOIN heard USING (benchmark_id, day)
        WHERE first_heard IS NULL OR day > first_heard)
    SELECT benchmark_id, min(day) AS silent_from, min(day) + allowed AS alert_date,
           nullif(max(day), (SELECT max(day) FROM clock)) + 1 AS resumed_on, count(*) AS n_days
    FROM silent GROUP BY benchmark_id, allowed, stretch HAVING count(*) > allowed
"""

STREAM_CLASS_OUTAGES = f"""
    WITH alerts AS ({STREAM_SILENCE_ALERTS}),
    members AS (
        SELECT *, count(*) OVER (PARTITION BY asset_class) AS n_watched
        FROM (SELECT DISTINCT asset_class, benchmark_id FROM benchmark_universe)
        SEMI JOIN (FROM benchmark_universe WHERE max_lag_days IS NOT NULL) USING (benchmark_id)),
    silent_days AS (
        SELECT benchmark_id, alert_date, silent_from + unnest(range(n_days))::INT AS day
        FROM alerts),
    bad_days AS (
        SELECT asset_class, n_watched, day, count(*) AS n_silent,
               day - (row_number() OVER (PARTITION BY asset_class ORDER BY day))::INT AS stretch
        FROM silent_days JOIN members USING (benchmark_id) WHERE day >= alert_date
        GROUP BY 1, 2, 3 HAVING 5 * count(*) > n_watched),
    last_day AS (SELECT max({_utc_date("load_timestamp")}) FROM benchmark_returns_fx)
    SELECT asset_class, min(day) AS started_on, nullif(max(day), (FROM last_day)) + 1 AS ended_on,
           count(*) AS n_days, n_watched, max(n_silent) AS peak_silent,
           sum(n_silent)::BIGINT AS member_days
    FROM bad_days GROUP BY asset_class, n_watched, stretch
"""

STREAM_UNIVERSE_COVERAGE = """
    WITH reported AS (
        SELECT trade_date, asset_class, count(DISTINCT benchmark_id) AS n
        FROM benchmark_returns JOIN benchmark_universe USING (benchmark_id) GROUP BY 1, 2),
    classes AS (
        SELECT asset_class, count(benchmark_id) AS expected FROM benchmark_universe GROUP BY 1)
    SELECT trade_date, asset_class, expected, coalesce(n, 0) AS actual,
           coalesce(actual / nullif(expected, 0), 1) AS coverage, coverage < 0.8e0 AS alert
    FROM (SELECT * FROM (SELECT DISTINCT trade_date FROM reported), classes)
    LEFT JOIN reported USING (trade_date, asset_class)
"""

STREAM_EXTREME_RETURN_ALERTS = f"""
    WITH {USD_FEED},
    raised AS (
        SELECT benchmark_id, trade_date, total_return_usd AS alert_return,
               load_timestamp AS alerted_at
        FROM usd_rows WHERE abs(total_return_usd) > 0.3e0
        QUALIFY row_number() OVER (
            PARTITION BY benchmark_id, trade_date ORDER BY load_timestamp NULLS FIRST) = 1)
    SELECT raised.*, total_return_usd AS current_return,
           (abs(total_return_usd) > 0.3e0) IS NOT TRUE AS resolved
    FROM raised JOIN usd_days USING (benchmark_id, trade_date)
"""

STREAM_MONTHLY_RETURNS = f"""
    WITH {USD_FEED}
    SELECT benchmark_id, date_trunc('month', trade_date)::DATE AS month,
           count(total_return_usd) AS n_days, {compound_return_sql("total_return_usd")} AS monthly_return
    FROM usd_days GROUP BY 1, 2
"""

_MARKED_POSITIONS_CTES = f"""
    {POSITIONS}, {PRICES},
    quotes AS (
        SELECT ticker AS symbol, trade_date, usd_close, max(trade_date) OVER () AS market_day,
               lag(usd_close) OVER history AS previous_close
        FROM price_days WHERE usd_close > 0
        WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
        QUALIFY lead(trade_date) OVER history IS NULL),
    marked AS (
        SELECT *, quantity * coalesce(usd_close, price) AS worth
        FROM positions LEFT JOIN quotes USING (symbol))
"""

STREAM_PORTFOLIO_TILES = f"""
    WITH {_MARKED_POSITIONS_CTES}
    SELECT portfolio_id, coalesce(sum(worth), 0) AS market_value,
           coalesce(sum(quantity * (usd_close - previous_close))
                        FILTER (trade_date = market_day), 0) AS daily_pnl,
           max(trade_date) AS priced_on
    FROM marked GROUP BY 1
"""

STREAM_REBALANCE_NUDGES = f"""
    WITH {_MARKED_POSITIONS_CTES}, {POLICY_CTES},
    classes AS (
        SELECT portfolio_id, asset_class,
               sum(worth) / nullif(sum(sum(worth)) OVER (PARTITION BY portfolio_id), 0) AS weight
        FROM marked WHERE asset_class IS NOT NULL GROUP BY 1, 2)
    SELECT portfolio_id, asset_class, coalesce(weight, 0) AS current_weight, target_weight,
           current_weight - target_weight AS drift
    FROM targets JOIN totals USING (portfolio_id) JOIN rules USING (portfolio_id)
    LEFT JOIN classes USING (portfolio_id, asset_class)
    WHERE abs(drift) >= coalesce(threshold, 0)
"""

STREAM_BROKER_IMPORT_REVIEWS = f"""
    WITH {IMPORTED_POSITIONS}, {POLICY_CTES},
    worst AS (
        SELECT portfolio_id, min(pnl) AS worst_pnl
        FROM {scenario_pnl_sql("newest_imported", "value")} GROUP BY 1)
    SELECT portfolio_id, import_id, count(*) AS n_positions, sum(value) AS total_value,
           CASE WHEN abs(total_value) >= 1e-6
                THEN sum(value * value) / total_value / total_value END AS herfindahl_index,
           any_value(worst_pnl) AS worst_pnl
    FROM newest_imported LEFT JOIN worst USING (portfolio_id) GROUP BY 1, 2
"""

STREAM_ACTION_QUEUE = ACTION_STATES

STREAM_ACTION_RESPONSES = f"""
    WITH suggestions AS (
        SELECT * FROM action_events WHERE status = 'suggested'
        QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY created_at, event_id) = 1),
    outcomes AS (
        SELECT s.created_at, s.action_type, r.status,
               (epoch_us(r.created_at) - epoch_us(s.created_at)) / 3600e6 AS hours
        FROM suggestions s LEFT JOIN action_events r
             ON r.action_id = s.action_id AND r.status IN ('accepted', 'deferred')
             AND epoch_us(r.created_at) - epoch_us(s.created_at) BETWEEN 0 AND 168 * 3600e6
        QUALIFY row_number() OVER (PARTITION BY s.action_id ORDER BY r.created_at, r.event_id) = 1)
    SELECT {_utc_date("created_at")} AS suggested_on,
           coalesce(action_type, 'unknown') AS action_type, count(*) AS n_suggested,
           count(*) FILTER (status = 'accepted') AS n_accepted,
           count(*) FILTER (status = 'deferred') AS n_deferred, avg(hours) AS mean_response_hours
    FROM outcomes GROUP BY 1, 2
"""
