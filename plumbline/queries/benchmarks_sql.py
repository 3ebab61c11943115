"""DuckDB SQL reference implementations of the benchmark reports."""

from plumbline.queries.quality_sql import BENCHMARK_FRESHNESS, DATA_QUALITY_CHECKS
from plumbline.queries.shared_sql import (
    AS_OF,
    CONSTITUENTS,
    FUNDAMENTALS,
    LOCAL_FEED,
    PRICES,
    USD_FEED,
    compound_return_sql,
    number,
)

FX_NORMALIZED_RETURNS = f"""
    WITH {LOCAL_FEED}
    SELECT trade_date, benchmark_id, benchmark_name, total_return_local, fx_rate_to_usd,
           total_return_local * coalesce(fx_rate_to_usd, 1) AS total_return_usd
    FROM local_rows JOIN benchmark_master USING (benchmark_id)
    WHERE trade_date BETWEEN {AS_OF} - INTERVAL 12 MONTH AND {AS_OF}
    ORDER BY trade_date, benchmark_id
"""

MONTHLY_DRAWDOWNS = f"""
    WITH {USD_FEED},
    months AS (
        SELECT date_trunc('month', trade_date)::DATE AS month, benchmark_id,
               {compound_return_sql("total_return_usd")} AS r
        FROM usd_rows GROUP BY 1, 2),
    paths AS (
        SELECT month, benchmark_id,
               list_sum(list(r) OVER (PARTITION BY benchmark_id ORDER BY month)) AS cum_return
        FROM months)
    SELECT *,
           cum_return - max(cum_return) OVER (PARTITION BY benchmark_id ORDER BY month) AS drawdown
    FROM paths ORDER BY month, benchmark_id
"""

DRAWDOWN_SUMMARY = f"""
    SELECT benchmark_id, min(drawdown) AS max_drawdown,
           first(month ORDER BY drawdown NULLS LAST, month) AS worst_month,
           max(month) AS latest_month, first(drawdown ORDER BY month DESC) AS current_drawdown
    FROM ({MONTHLY_DRAWDOWNS}) GROUP BY ALL HAVING count(drawdown) > 0
"""

DRAWDOWN_EPISODES = f"""
    WITH {USD_FEED},
    levels AS (
        SELECT *, list_product(list(greatest(1 + r, 0)) OVER history) AS level,
               row_number() OVER history AS n
        FROM usd_returns WINDOW history AS (PARTITION BY benchmark_id ORDER BY trade_date)),
    below AS (
        SELECT *, max(greatest(level, 1)) OVER (PARTITION BY benchmark_id ORDER BY n) AS peak
        FROM levels QUALIFY level < peak),
    runs AS (
        SELECT benchmark_id, min(trade_date) AS start_date, max(n) AS last_n, count(*) AS n_days,
               first(trade_date ORDER BY level / peak - 1, trade_date) AS trough_date,
               min(level / peak - 1) AS depth
        FROM (SELECT *, n - row_number() OVER (PARTITION BY benchmark_id ORDER BY n) AS run
              FROM below)
        GROUP BY benchmark_id, run)
    SELECT runs.benchmark_id, start_date, trough_date, trade_date AS recovery_date, depth, n_days
    FROM runs LEFT JOIN levels ON levels.benchmark_id = runs.benchmark_id AND n = last_n + 1
    WHERE depth < -0.05e0
"""

TRAILING_RETURNS = f"""
    WITH {USD_FEED},
    periods AS (
        SELECT benchmark_id, months,
               CASE WHEN trade_date > {AS_OF} - to_months(months) THEN r END AS r
        FROM usd_returns, (VALUES (1), (3), (6), (12)) lengths(months))
    SELECT benchmark_id, months::BIGINT AS months, count(r) AS n_obs,
           {compound_return_sql("r")} AS trailing_return
    FROM periods GROUP BY 1, 2
"""

PRICE_RETURNS = f"WITH {PRICES} SELECT * FROM price_moves"

PRICE_VS_SMA = f"""
    WITH {PRICES}
    SELECT ticker, trade_date AS latest_date, adjusted_close,
           CASE WHEN count(*) OVER recent = 20 THEN avg(adjusted_close) OVER recent END AS sma,
           adjusted_close / sma - 1 AS price_vs_sma
    FROM price_days WHERE adjusted_close > 0 AND trade_date <= {AS_OF}
    WINDOW recent AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING)
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
"""

BENCHMARK_OVERVIEW_FEED = f"""
    WITH periods AS (
        SELECT benchmark_id,
               max(trailing_return) FILTER (months = 1) AS return_1m,
               max(trailing_return) FILTER (months = 3) AS return_3m,
               max(trailing_return) FILTER (months = 6) AS return_6m,
               max(trailing_return) FILTER (months = 12) AS return_12m
        FROM ({TRAILING_RETURNS}) GROUP BY ALL)
    SELECT benchmark_id, benchmark_name, region, return_1m, return_3m, return_6m, return_12m,
           max_drawdown, current_drawdown, price_vs_sma
    FROM benchmark_master
    LEFT JOIN periods USING (benchmark_id)
    LEFT JOIN ({DRAWDOWN_SUMMARY}) USING (benchmark_id)
    LEFT JOIN ({PRICE_VS_SMA}) ON ticker = benchmark_id
"""

LATEST_CONSTITUENTS = f"""
    WITH {CONSTITUENTS}
    SELECT as_of_date, benchmark_id, benchmark_name, ticker, weight, sector, country
    FROM newest_rows JOIN benchmark_master USING (benchmark_id)
    ORDER BY benchmark_id, weight DESC NULLS LAST
"""

TOP_CONSTITUENTS = f"""
    SELECT benchmark_id, benchmark_name,
           row_number() OVER (
               PARTITION BY benchmark_id ORDER BY weight DESC NULLS LAST, ticker) AS rank,
           ticker, weight, sector, country
    FROM (SELECT DISTINCT * FROM ({LATEST_CONSTITUENTS})) QUALIFY rank <= 10
"""

COMPOSITION_EXPOSURE = f"""
    WITH {CONSTITUENTS}
    SELECT benchmark_id, level,
           if(level = 'country', 'All', coalesce(m.sector, 'Unknown')) AS sector,
           if(level = 'sector', 'All', coalesce(m.country, 'Unknown')) AS country,
           count(*) AS n_members, sum(coalesce(weight, 0)) AS weight
    FROM (SELECT DISTINCT * FROM newest_rows) m,
         (VALUES ('sector'), ('country'), ('sector_country')) levels(level)
    GROUP BY 1, 2, 3, 4
"""

_DIMENSION_VALUES = "(VALUES ('sector'), ('country')) dimensions(dimension)"
_BUCKET_EXPR = "coalesce(if(dimension = 'sector', sector, country), 'Unknown')"

SECTOR_COUNTRY_TILTS = f"""
    WITH {CONSTITUENTS},
    held AS (
        SELECT *, weight / sum(weight) OVER (PARTITION BY benchmark_id) AS share
        FROM (SELECT DISTINCT * FROM newest_rows WHERE weight > 0)),
    parent AS (
        SELECT benchmark_id AS parent_id FROM held GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
    shares AS (
        SELECT benchmark_id AS holder, dimension, {_BUCKET_EXPR} AS bucket, sum(share) AS part
        FROM held, {_DIMENSION_VALUES} GROUP BY ALL)
    SELECT benchmark_id, parent_id, dimension, bucket,
           sum(if(holder = benchmark_id, part, 0)) AS share,
           sum(if(holder = parent_id, part, 0)) AS parent_share, share - parent_share AS tilt
    FROM (SELECT DISTINCT benchmark_id FROM held), parent, shares
    WHERE benchmark_id <> parent_id AND holder IN (benchmark_id, parent_id)
    GROUP BY 1, 2, 3, 4
"""

_MEMBER_CHANGES = f"""
    {CONSTITUENTS},
    newer AS (
        SELECT lists.*, ticker, coalesce(weight, 0) AS new_weight
        FROM lists JOIN list_members USING (benchmark_id, as_of_date)
        WHERE previous_date IS NOT NULL),
    older AS (
        SELECT lists.*, ticker, coalesce(weight, 0) AS old_weight
        FROM lists JOIN list_members m
             ON m.benchmark_id = lists.benchmark_id AND m.as_of_date = previous_date),
    changes AS (
        SELECT benchmark_id, as_of_date, previous_date, ticker, new_weight, old_weight,
               coalesce(new_weight, 0) - coalesce(old_weight, 0) AS drift
        FROM newer FULL JOIN older USING (benchmark_id, as_of_date, previous_date, ticker))
"""

CONSTITUENT_DRIFT = f"""
    WITH {_MEMBER_CHANGES}
    SELECT benchmark_id, ticker, as_of_date, previous_date AS target_date,
           coalesce(new_weight, 0) AS weight, coalesce(old_weight, 0) AS target_weight, drift,
           CASE WHEN old_weight IS NULL THEN 'added' WHEN new_weight IS NULL THEN 'dropped'
                ELSE 'kept' END AS change
    FROM changes QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY benchmark_id)
"""

REBALANCE_TURNOVER = f"""
    WITH {_MEMBER_CHANGES}
    SELECT benchmark_id, as_of_date, previous_date, count(new_weight) AS n_members,
           count(*) - count(old_weight) AS n_added, count(*) - count(new_weight) AS n_dropped,
           sum(abs(drift)) / 2 AS turnover
    FROM changes GROUP BY 1, 2, 3
"""

_WEIGHTED_RATIOS = """
    sum(weight * pe_ratio) AS weighted_pe, sum(weight * pb_ratio) AS weighted_pb,
    sum(weight * dividend_yield) AS weighted_dividend_yield,
    sum(weight * revenue_growth) AS weighted_revenue_growth
"""

WEIGHTED_FUNDAMENTALS = f"""
    WITH {CONSTITUENTS}, {FUNDAMENTALS}
    SELECT benchmark_id, benchmark_name, {_WEIGHTED_RATIOS}
    FROM newest_rows JOIN newest_periods USING (ticker) JOIN benchmark_master USING (benchmark_id)
    GROUP BY 1, 2 ORDER BY 1
"""

FUNDAMENTAL_TRENDS = f"""
    WITH {CONSTITUENTS}, {FUNDAMENTALS}
    SELECT benchmark_id, as_of_date, count(period_end_date) AS n_covered, {_WEIGHTED_RATIOS}
    FROM list_members m
    ASOF LEFT JOIN periods p ON m.ticker = p.ticker AND as_of_date >= period_end_date
    GROUP BY 1, 2
"""

ATTRIBUTION_FACT = f"""
    WITH {USD_FEED}, {CONSTITUENTS}, {FUNDAMENTALS}
    SELECT trade_date, benchmark_id, benchmark_name, ticker, weight, total_return_usd, pe_ratio,
           revenue_growth, f.sector, f.country
    FROM usd_rows JOIN member_rows USING (benchmark_id) JOIN benchmark_master USING (benchmark_id)
    LEFT JOIN newest_periods f USING (ticker)
    WHERE trade_date >= {AS_OF} - INTERVAL 6 MONTH
      AND as_of_date <= trade_date AND (trade_date > next_rebalance_date) IS NOT TRUE
"""

_IN_EFFECT_CONDITION = """
    as_of_date <= trade_date AND (next_list_date <= trade_date) IS NOT TRUE
    AND (next_rebalance_date <= trade_date) IS NOT TRUE
"""

ATTRIBUTION_FACT_POINT_IN_TIME = f"""
    WITH {USD_FEED}, {CONSTITUENTS}, {FUNDAMENTALS},
    member_days AS (
        SELECT trade_date, benchmark_id, ticker, weight, sector, country, r AS total_return_usd
        FROM usd_returns JOIN lists USING (benchmark_id)
        JOIN list_members USING (benchmark_id, as_of_date)
        WHERE trade_date >= {AS_OF} - INTERVAL 6 MONTH AND {_IN_EFFECT_CONDITION})
    SELECT m.*, period_end_date, pe_ratio, revenue_growth
    FROM member_days m
    ASOF LEFT JOIN periods p ON m.ticker = p.ticker AND trade_date >= period_end_date
"""

_MEMBER_DAYS = f"""
    {CONSTITUENTS}, {PRICES},
    member_days AS (
        SELECT *, date_trunc('month', trade_date)::DATE AS month
        FROM lists JOIN list_members USING (benchmark_id, as_of_date)
        JOIN ticker_returns USING (ticker)
        WHERE weight IS NOT NULL AND {_IN_EFFECT_CONDITION})
"""

RETURN_CONTRIBUTION = f"""
    WITH {_MEMBER_DAYS}
    SELECT benchmark_id, month, dimension, {_BUCKET_EXPR} AS bucket, count(*) AS n_member_days,
           sum(weight * r) AS contribution
    FROM member_days, {_DIMENSION_VALUES} GROUP BY ALL
"""

FACTOR_PROXY_CONTRIBUTION = f"""
    WITH {_MEMBER_DAYS}, {FUNDAMENTALS}
    SELECT benchmark_id, month,
           CASE WHEN pb_ratio IS NULL OR pb_ratio <= 0 THEN 'unknown' WHEN pb_ratio < 1 THEN 'value'
                WHEN pb_ratio < 3 THEN 'core' ELSE 'growth' END AS band,
           count(*) AS n_member_days, sum(weight * r) AS contribution
    FROM member_days m
    ASOF LEFT JOIN periods p ON m.ticker = p.ticker AND as_of_date >= period_end_date
    GROUP BY ALL
"""

FACTOR_PROXY_RETURNS = f"""
    WITH {PRICES}, {FUNDAMENTALS},
    rated AS (
        SELECT t.*, unnest(['pe_ratio', 'pb_ratio', 'dividend_yield', 'revenue_growth']) AS factor,
               unnest([pe_ratio, pb_ratio, dividend_yield, revenue_growth]) AS ratio
        FROM ticker_returns t
        ASOF JOIN periods p ON t.ticker = p.ticker AND trade_date > period_end_date),
    ranked AS (
        SELECT *, count(*) OVER (PARTITION BY trade_date, factor) AS n_tickers,
               row_number() OVER (PARTITION BY trade_date, factor ORDER BY ratio, ticker) AS rank
        FROM rated WHERE ratio IS NOT NULL)
    SELECT trade_date, factor, n_tickers, avg(r) FILTER (rank <= n_tickers // 5) AS low_return,
           avg(r) FILTER (rank > n_tickers - n_tickers // 5) AS high_return,
           high_return - low_return AS spread
    FROM ranked WHERE n_tickers >= 5 GROUP BY 1, 2, 3
"""


def _row_count_sql(
    output_name: str,
    query: str,
    benchmark_count_expr: str = "count(DISTINCT benchmark_id)",
) -> str:
    return f"""
        SELECT {AS_OF} AS as_of, '{output_name}' AS output, count(*) AS n_rows,
               {benchmark_count_expr} AS n_benchmarks
        FROM ({query})
    """


BENCHMARK_ANALYTICS_RUN = "UNION ALL".join(
    [
        _row_count_sql("benchmark_freshness", BENCHMARK_FRESHNESS),
        _row_count_sql("fx_normalized_returns", FX_NORMALIZED_RETURNS),
        _row_count_sql("monthly_drawdowns", MONTHLY_DRAWDOWNS),
        _row_count_sql("latest_constituents", LATEST_CONSTITUENTS),
        _row_count_sql("weighted_fundamentals", WEIGHTED_FUNDAMENTALS),
        _row_count_sql("attribution_fact", ATTRIBUTION_FACT),
        _row_count_sql("data_quality_checks", DATA_QUALITY_CHECKS, "NULL"),
    ]
)

BENCHMARK_COMPOSITION_FEED = f"""
    SELECT benchmark_id, benchmark_name, section,
           row_number() OVER (PARTITION BY benchmark_id, section ORDER BY rank, label) AS seq,
           label, weight, target_weight, drift
    FROM (
        SELECT benchmark_id, 'top' AS section, rank, ticker AS label, weight
        FROM ({TOP_CONSTITUENTS})
        UNION ALL BY NAME
        SELECT benchmark_id, level AS section, weight,
               if(level = 'sector', sector, country) AS label
        FROM ({COMPOSITION_EXPOSURE}) WHERE level IN ('sector', 'country')
        UNION ALL BY NAME
        SELECT benchmark_id, 'drift' AS section, ticker AS label, weight, target_weight, drift
        FROM ({CONSTITUENT_DRIFT})
    ) JOIN benchmark_master USING (benchmark_id)
"""

BENCHMARK_VALUATION_FEED = f"""
    SELECT benchmark_id, benchmark_name, section,
           row_number() OVER (PARTITION BY benchmark_id, section ORDER BY as_of_date) AS seq,
           as_of_date, weighted_pe, weighted_pb, weighted_dividend_yield, weighted_revenue_growth
    FROM (
        SELECT * EXCLUDE (benchmark_name), 'current' AS section,
               (SELECT max(as_of_date) FROM benchmark_constituents) AS as_of_date
        FROM ({WEIGHTED_FUNDAMENTALS})
        UNION ALL BY NAME
        SELECT *, 'trend' AS section FROM ({FUNDAMENTAL_TRENDS})
    ) JOIN benchmark_master USING (benchmark_id)
"""

BENCHMARK_ATTRIBUTION_FEED = f"""
    SELECT benchmark_id, benchmark_name, month, dimension, bucket, n_member_days, contribution,
           sum(contribution) OVER (PARTITION BY benchmark_id, month) / 3 AS month_total
    FROM (
        SELECT * FROM ({RETURN_CONTRIBUTION})
        UNION ALL BY NAME
        SELECT *, 'factor_proxy' AS dimension, band AS bucket FROM ({FACTOR_PROXY_CONTRIBUTION})
    ) JOIN benchmark_master USING (benchmark_id)
"""

BENCHMARK_INDEX_LEVELS = f"""
    WITH {LOCAL_FEED}, {USD_FEED}
    SELECT benchmark_id, trade_date,
           100 * (1 + {compound_return_sql("total_return_local", "OVER so_far")}) AS local_level,
           100 * (1 + {compound_return_sql("total_return_usd", "OVER so_far")}) AS usd_level
    FROM local_days FULL JOIN usd_days USING (benchmark_id, trade_date)
    WINDOW so_far AS (PARTITION BY benchmark_id ORDER BY trade_date)
"""

TARGET_WEIGHT_DRIFT = f"""
    WITH {CONSTITUENTS},
    in_force AS (
        SELECT benchmark_id, as_of_date, max(effective_date) AS effective_date
        FROM lists JOIN benchmark_target_weights USING (benchmark_id)
        WHERE effective_date <= as_of_date GROUP BY ALL),
    held AS (
        SELECT in_force.*, ticker, coalesce(weight, 0) AS actual
        FROM in_force JOIN list_members USING (benchmark_id, as_of_date)),
    wanted AS (
        SELECT DISTINCT in_force.*, ticker, coalesce({number("target_weight")}, 0) AS approved
        FROM in_force JOIN benchmark_target_weights USING (benchmark_id, effective_date))
    SELECT benchmark_id, as_of_date, ticker, effective_date, coalesce(actual, 0) AS weight,
           coalesce(approved, 0) AS target_weight, weight - target_weight AS drift,
           CASE WHEN approved IS NULL THEN 'untargeted' WHEN actual IS NULL THEN 'unheld'
                ELSE 'matched' END AS status,
           sum(abs(drift)) OVER (PARTITION BY benchmark_id, as_of_date) / 2 AS list_drift
    FROM held FULL JOIN wanted USING (benchmark_id, as_of_date, effective_date, ticker)
"""

ACTIVE_RETURN_ATTRIBUTION = f"""
    WITH {_MEMBER_DAYS},
    parent AS (
        SELECT benchmark_id FROM newest_rows WHERE weight > 0
        GROUP BY 1 ORDER BY count(DISTINCT ticker) DESC, 1 LIMIT 1),
    sectors AS (
        SELECT benchmark_id, trade_date, month, coalesce(sector, 'Unknown') AS sector,
               sum(weight) / sum(sum(weight)) OVER (PARTITION BY benchmark_id, trade_date) AS w,
               sum(weight * r) / sum(weight) AS r
        FROM member_days WHERE weight > 0 GROUP BY 1, 2, 3, 4),
    days AS (
        SELECT DISTINCT own.benchmark_id, parent_id, trade_date, whole
        FROM sectors own JOIN (
            SELECT benchmark_id AS parent_id, trade_date, sum(w * r) AS whole
            FROM sectors JOIN parent USING (benchmark_id) GROUP BY ALL) USING (trade_date)
        WHERE own.benchmark_id <> parent_id),
    compared AS (
        SELECT d.benchmark_id, parent_id, month, sector, trade_date, whole,
               coalesce(max(w) FILTER (s.benchmark_id <> parent_id), 0) AS own_share,
               coalesce(max(w) FILTER (s.benchmark_id = parent_id), 0) AS parent_share,
               coalesce(max(r) FILTER (s.benchmark_id = parent_id), whole) AS parent_r,
               coalesce(max(r) FILTER (s.benchmark_id <> parent_id), parent_r) AS own_r
        FROM days d JOIN sectors s USING (trade_date)
        WHERE s.benchmark_id IN (d.benchmark_id, parent_id) GROUP BY 1, 2, 3, 4, 5, 6)
    SELECT benchmark_id, parent_id, month, sector,
           sum((own_share - parent_share) * (parent_r - whole)) AS allocation,
           sum(own_share * (own_r - parent_r)) AS selection
    FROM compared GROUP BY ALL
"""
