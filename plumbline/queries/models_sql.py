"""DuckDB SQL equivalents of the model reports that can be expressed exactly in SQL."""

from plumbline.queries.research_sql import WEEKLY_FACTOR_REVIEW_RUN
from plumbline.queries.shared_sql import (
    AS_OF,
    LOCAL_FEED,
    PRICES,
    UNIVERSE,
    compound_return_sql,
)

FACTOR_TIMING_GRID = f"SELECT * EXCLUDE (as_of) FROM ({WEEKLY_FACTOR_REVIEW_RUN})"

_LOOKBACK_RETURNS = f"""
    {UNIVERSE},
    recent AS (SELECT * FROM member_returns
               QUALIFY dense_rank() OVER (ORDER BY trade_date DESC) <= 252)
"""

VOLATILITY = f"""
    WITH {_LOOKBACK_RETURNS}
    SELECT asset_class, benchmark_id, count(r) AS n_obs, count(r) / 252 AS coverage,
           CASE WHEN count(r) >= 227 THEN stddev_samp(r) * sqrt(252) END AS volatility
    FROM members LEFT JOIN recent USING (benchmark_id) GROUP BY 1, 2
"""

CROSS_ASSET_HEATMAP = f"""
    WITH {UNIVERSE},
    latest AS (
        SELECT benchmark_id, max(trade_date) AS latest_date, arg_max(r, trade_date) AS latest_return
        FROM member_returns GROUP BY 1),
    classes AS (
        SELECT asset_class, arg_max(r, trade_date) AS class_return FROM class_returns GROUP BY 1)
    SELECT asset_class, benchmark_id, latest_date, latest_return, volatility, class_return,
           avg(volatility) OVER (PARTITION BY asset_class) AS class_volatility
    FROM ({VOLATILITY}) JOIN latest USING (benchmark_id) JOIN classes USING (asset_class)
"""

CORRELATIONS = f"""
    WITH {_LOOKBACK_RETURNS},
    covered AS (SELECT * FROM recent QUALIFY count(*) OVER (PARTITION BY benchmark_id) >= 227)
    SELECT a.benchmark_id AS benchmark_a, b.benchmark_id AS benchmark_b, count(*) AS n_obs,
           CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r)
                THEN corr(a.r, b.r) END AS correlation
    FROM covered a JOIN covered b ON a.trade_date = b.trade_date AND a.benchmark_id < b.benchmark_id
    GROUP BY 1, 2
"""

_ALL_ORDERED_PAIRS = f"""
    {_LOOKBACK_RETURNS},
    covered AS (SELECT * FROM recent QUALIFY count(*) OVER (PARTITION BY benchmark_id) >= 227),
    pairs AS (
        SELECT a.benchmark_id, b.benchmark_id AS lead_id, count(*) AS n_shared,
               CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r)
                    THEN corr(a.r, b.r) END AS correlation
        FROM covered a JOIN covered b USING (trade_date) GROUP BY 1, 2)
"""

PAIR_CORRELATIONS = f"""
    WITH {_ALL_ORDERED_PAIRS},
    wanted AS (
        SELECT DISTINCT benchmark_id,
               arg_min(benchmark_id, entry_id) OVER (PARTITION BY asset_class) AS lead_id
        FROM benchmark_universe WHERE benchmark_id IS NOT NULL)
    SELECT benchmark_id AS benchmark_a, lead_id AS benchmark_b, n_shared AS n_obs, correlation
    FROM wanted JOIN pairs USING (benchmark_id, lead_id)
"""

RISK_METRICS_RUN = f"""
    WITH {_ALL_ORDERED_PAIRS},
    leads AS (
        SELECT asset_class, arg_min(benchmark_id, entry_id) AS lead_id
        FROM benchmark_universe SEMI JOIN covered USING (benchmark_id) GROUP BY 1)
    SELECT {AS_OF} AS as_of, asset_class, benchmark_id, n_obs, coverage, volatility,
           lead_id, n_shared, correlation
    FROM ({VOLATILITY}) LEFT JOIN leads USING (asset_class)
    LEFT JOIN pairs USING (benchmark_id, lead_id)
"""

RISK_FACTOR_ZSCORES = f"""
    WITH {UNIVERSE}
    SELECT benchmark_id, trade_date, r AS "return",
           CASE WHEN count(r) OVER earlier = 252 THEN avg(r) OVER earlier END AS prior_mean,
           CASE WHEN prior_mean IS NULL THEN NULL
                WHEN min(r) OVER earlier = max(r) OVER earlier THEN 0
                ELSE stddev_samp(r) OVER earlier END AS prior_stddev,
           (r - prior_mean) / nullif(prior_stddev, 0) AS zscore
    FROM member_returns
    WINDOW earlier AS (
        PARTITION BY benchmark_id ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
"""

PRICE_BETA_PROXIES = f"""
    WITH {PRICES},
    recent AS (
        SELECT *, avg(r) OVER (PARTITION BY trade_date) AS market
        FROM ticker_returns WHERE abs(r) <= 0.3e0
        QUALIFY dense_rank() OVER (ORDER BY trade_date DESC) <= 252)
    SELECT ticker, count(*) AS n_obs,
           CASE WHEN n_obs >= 227 AND min(market) < max(market)
                THEN regr_slope(r, market) END AS beta,
           CASE WHEN beta IS NOT NULL THEN regr_intercept(r, market) END AS alpha,
           CASE WHEN beta IS NOT NULL AND min(r) < max(r) THEN corr(r, market) ** 2 END AS r_squared
    FROM recent GROUP BY 1
"""

ROLLING_CLASS_CORRELATIONS = f"""
    WITH {UNIVERSE}
    SELECT a.asset_class AS class_a, b.asset_class AS class_b, trade_date,
           covar_samp(a.r, b.r) OVER recent * 252 AS covariance,
           CASE WHEN min(a.r) OVER recent < max(a.r) OVER recent
                 AND min(b.r) OVER recent < max(b.r) OVER recent
                THEN corr(a.r, b.r) OVER recent END AS correlation
    FROM class_returns a JOIN class_returns b USING (trade_date) WHERE a.asset_class < b.asset_class
    WINDOW recent AS (
        PARTITION BY a.asset_class, b.asset_class ORDER BY trade_date ROWS 251 PRECEDING)
    QUALIFY count(*) OVER recent = 252
"""

_PAYOFFS = f"""
    {UNIVERSE},
    tests AS (
        SELECT *, sign({compound_return_sql("r", "OVER earlier")}) AS stance
        FROM member_returns, (SELECT unnest([21, 63, 252])::BIGINT AS horizon)
        WINDOW history AS (PARTITION BY benchmark_id, horizon ORDER BY trade_date),
               earlier AS (PARTITION BY benchmark_id, horizon ORDER BY trade_date
                           ROWS BETWEEN horizon PRECEDING AND 1 PRECEDING)
        QUALIFY row_number() OVER history > 500),
    payoffs AS (
        SELECT *, stance * r AS payoff, stance <> lag(stance) OVER (
                   PARTITION BY benchmark_id, horizon ORDER BY trade_date) AS switched
        FROM tests)
"""

FACTOR_TIMING_BACKTEST = f"""
    WITH {_PAYOFFS}
    SELECT benchmark_id, horizon, count(*) AS n_days, avg((payoff > 0)::INT) AS hit_rate,
           avg(payoff) * 252 AS annual_return, stddev_samp(payoff) * sqrt(252) AS annual_volatility,
           count(*) FILTER (switched) AS n_switches
    FROM payoffs GROUP BY 1, 2
"""

# The normal tail probability uses the series expansion of the incomplete gamma function.
TIMING_SIGNAL_SIGNIFICANCE = f"""
    WITH {_PAYOFFS},
    days AS (
        SELECT benchmark_id, horizon, payoff, payoff - avg(payoff) OVER signal AS demeaned,
               row_number() OVER (signal ORDER BY trade_date) AS day_no
        FROM payoffs WINDOW signal AS (PARTITION BY benchmark_id, horizon)),
    variances AS (
        SELECT benchmark_id, horizon,
               sum((1 - abs(a.day_no - b.day_no) / 22) * a.demeaned * b.demeaned) AS weighted
        FROM days a JOIN days b USING (benchmark_id, horizon)
        WHERE abs(a.day_no - b.day_no) < 22 GROUP BY ALL),
    scores AS (
        SELECT benchmark_id, horizon, count(*) AS n_days, avg(payoff) AS mean_payoff,
               CASE WHEN n_days >= 63 AND min(payoff) < max(payoff)
                    THEN sqrt(any_value(weighted)) / n_days END AS std_error,
               mean_payoff / std_error AS t_stat
        FROM days JOIN variances USING (benchmark_id, horizon) GROUP BY 1, 2),
    tails AS (
        SELECT * EXCLUDE (x), (1 - sign(t_stat) * list_sum(
                   [exp((k + 0.5e0) * ln(x) - x - lgamma(k + 1.5e0)) FOR k IN range(200)])) / 2
               AS p_value
        FROM (SELECT *, least(t_stat * t_stat / 2, 50) + 1e-300 AS x FROM scores)),
    ranked AS (
        SELECT *, p_value * count(p_value) OVER () / count(*) OVER (ORDER BY p_value) AS scaled
        FROM tails)
    SELECT * EXCLUDE (scaled), min(scaled) OVER (ORDER BY p_value DESC NULLS FIRST) AS q_value,
           (q_value <= 0.05e0) IS TRUE AS significant
    FROM ranked
"""

TIMING_SIGNAL_STEP_DOWN = f"""
    WITH {_PAYOFFS},
    months AS (
        SELECT benchmark_id, horizon, year(trade_date) * 12 + month(trade_date) AS period,
               sum(payoff) AS payoff
        FROM payoffs GROUP BY 1, 2, 3),
    scores AS (
        SELECT benchmark_id, horizon, count(*) AS n_periods, avg(payoff) AS mean_payoff,
               sqrt(sum(payoff * payoff)) AS norm,
               CASE WHEN n_periods >= 12 AND norm > 0 THEN sum(payoff) / norm END AS score
        FROM months GROUP BY 1, 2),
    coins AS (
        SELECT period, draw, if(sha256(draw || ':' || period) < '8', 1, -1) AS coin
        FROM (SELECT DISTINCT period FROM months), range(999) AS draws(draw)),
    draws AS (
        SELECT benchmark_id, horizon, score,
               max(sum(coin * payoff / norm)) OVER (PARTITION BY draw ORDER BY score) AS luckiest
        FROM months JOIN scores USING (benchmark_id, horizon) JOIN coins USING (period)
        WHERE score IS NOT NULL GROUP BY benchmark_id, horizon, score, draw),
    chances AS (
        SELECT benchmark_id, horizon,
               (1 + count(*) FILTER (luckiest >= score - 1e-9)) / 1000 AS chance
        FROM draws GROUP BY 1, 2)
    SELECT * EXCLUDE (norm, chance), max(chance) OVER (ORDER BY score DESC NULLS FIRST) AS p_value,
           (p_value <= 0.05e0) IS TRUE AS significant
    FROM scores LEFT JOIN chances USING (benchmark_id, horizon)
"""

NEAREST_BENCHMARKS = f"""
    WITH {LOCAL_FEED},
    recent AS (
        SELECT * FROM local_returns WHERE abs(r) <= 0.3e0
        QUALIFY dense_rank() OVER (ORDER BY trade_date DESC) <= 252),
    centred AS (
        SELECT benchmark_id, trade_date, r - avg(r) OVER series AS x FROM recent
        WINDOW series AS (PARTITION BY benchmark_id)
        QUALIFY count(*) OVER series >= 227 AND min(r) OVER series < max(r) OVER series),
    units AS (
        SELECT *, x / sqrt(sum(x * x) OVER (PARTITION BY benchmark_id)) AS unit FROM centred),
    pairs AS (
        SELECT a.benchmark_id, b.benchmark_id AS neighbor_id, sum(a.unit * b.unit) AS similarity
        FROM units a JOIN units b USING (trade_date)
        WHERE a.benchmark_id <> b.benchmark_id GROUP BY ALL)
    SELECT benchmark_id, row_number() OVER closest_first AS rank, neighbor_id, similarity FROM pairs
    WINDOW closest_first AS (
        PARTITION BY benchmark_id ORDER BY round(similarity, 10) DESC, neighbor_id)
    QUALIFY rank <= 5
"""

_PROXY_FITS = f"""
    {LOCAL_FEED},
    last_year AS (SELECT * FROM local_returns WHERE abs(r) <= 0.3e0 AND trade_date > {AS_OF} - 365),
    peer_days AS (
        SELECT n.benchmark_id, rank, neighbor_id, p.trade_date, p.r AS peer, own.r AS own
        FROM ({NEAREST_BENCHMARKS}) n JOIN last_year p ON p.benchmark_id = neighbor_id
        LEFT JOIN last_year own
               ON own.benchmark_id = n.benchmark_id AND own.trade_date = p.trade_date),
    estimates AS (
        SELECT *, regr_intercept(own, peer) OVER pair AS alpha,
               regr_slope(own, peer) OVER pair AS beta, alpha + beta * peer AS estimate
        FROM peer_days WINDOW pair AS (PARTITION BY benchmark_id, rank)),
    fits AS (
        SELECT benchmark_id, rank, neighbor_id, count(own) AS n_shared, max(alpha) AS alpha,
               max(beta) AS beta, corr(own, peer) ** 2 AS r_squared,
               sqrt(sum((own - estimate) ** 2) / (n_shared - 2)) AS std_error
        FROM estimates GROUP BY 1, 2, 3)
"""

PROXY_FITS = f"WITH {_PROXY_FITS} SELECT * FROM fits"

PROXY_RETURNS = f"""
    WITH {_PROXY_FITS},
    spans AS (
        SELECT benchmark_id, min(trade_date) AS first_day, max(trade_date) AS last_day
        FROM last_year GROUP BY 1)
    SELECT benchmark_id, trade_date, neighbor_id, estimate, std_error,
           trade_date > last_day AS is_late
    FROM estimates JOIN fits USING (benchmark_id, rank, neighbor_id) JOIN spans USING (benchmark_id)
    WHERE own IS NULL AND trade_date > first_day AND n_shared >= 63 AND r_squared >= 0.25e0
    QUALIFY row_number() OVER (PARTITION BY benchmark_id, trade_date ORDER BY rank) = 1
"""
