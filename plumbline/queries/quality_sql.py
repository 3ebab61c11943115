"""The data quality reports in DuckDB SQL."""

from plumbline.queries.shared_sql import (
    AS_OF,
    CONSTITUENTS,
    LOCAL_FEED,
    PRICES,
    USD_FEED,
    compound_return_sql,
)

BENCHMARK_FRESHNESS = """
    SELECT benchmark_id, max(trade_date) AS latest_date, count(*) AS rows_loaded
    FROM benchmark_returns GROUP BY ALL ORDER BY latest_date DESC, benchmark_id
"""

DATA_QUALITY_CHECKS = f"""
    WITH {CONSTITUENTS}, {USD_FEED}
    SELECT * FROM (VALUES
        ('missing_constituent_weights',
         (SELECT count(*) FROM member_rows WHERE (weight > 0) IS NOT TRUE)),
        ('extreme_returns', (SELECT count(*) FROM usd_rows WHERE abs(total_return_usd) > 0.3e0)),
        ('stale_fundamentals',
         (SELECT count(*) FROM constituent_fundamentals
          WHERE period_end_date < {AS_OF} - INTERVAL 18 MONTH))
    ) checks(check_name, issue_count)
"""

DATA_HEALTH_BOARD = f"""
    WITH {CONSTITUENTS}, {USD_FEED},
    ids AS (
        SELECT benchmark_id AS id FROM benchmark_master
        UNION SELECT benchmark_id FROM benchmark_returns
        UNION SELECT benchmark_id FROM benchmark_returns_fx
        UNION SELECT benchmark_id FROM benchmark_constituents),
    dated AS (
        SELECT id,
               (SELECT max(trade_date) FROM benchmark_returns
                WHERE benchmark_id = id AND trade_date <= {AS_OF}) AS latest_date,
               (SELECT max(as_of_date) FROM lists WHERE benchmark_id = id) AS list_date
        FROM ids),
    extremes AS (SELECT * FROM usd_days WHERE abs(total_return_usd) > 0.3e0)
    SELECT id AS benchmark_id, id IN (SELECT m.benchmark_id FROM benchmark_master m) AS in_master,
           latest_date, {AS_OF} - latest_date AS lag_days, list_date,
           (SELECT count(*) FROM list_members m
            WHERE m.benchmark_id = id AND as_of_date = list_date
              AND (weight > 0) IS NOT TRUE) AS bad_weights,
           (SELECT count(*) FROM extremes e WHERE e.benchmark_id = id) AS extreme_days,
           (SELECT max(trade_date) FROM extremes e WHERE e.benchmark_id = id) AS last_extreme_date
    FROM dated
"""


def _key_audit_sql(table: str, *key_columns: str) -> str:
    columns = ", ".join(key_columns)
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
    return f"""
        SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
               (SELECT count(*) FROM {table} WHERE NOT ({key_not_null})) AS null_key_rows,
               count(*) FILTER (n > 1) AS duplicate_keys,
               coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
               count(*) FILTER (variants > 1) AS conflicting_keys
        FROM (SELECT sum(copies) AS n, count(*) AS variants
              FROM (SELECT *, count(*) AS copies FROM {table} WHERE {key_not_null} GROUP BY ALL)
              GROUP BY {columns})
    """


KEY_VIOLATIONS = "UNION ALL".join(
    [
        _key_audit_sql("benchmark_master", "benchmark_id"),
        _key_audit_sql("benchmark_returns", "benchmark_id", "trade_date"),
        _key_audit_sql("benchmark_returns_fx", "benchmark_id", "trade_date"),
        _key_audit_sql(
            "benchmark_constituents", "benchmark_id", "ticker", "as_of_date"
        ),
        _key_audit_sql("constituent_fundamentals", "ticker", "period_end_date"),
        _key_audit_sql("prices_snapshots", "ticker", "trade_date"),
    ]
)

RECENCY_CHECK = f"""
    WITH limits AS (
        SELECT asset_class, benchmark_id, min(max_lag_days)::BIGINT AS max_lag_days
        FROM benchmark_universe WHERE benchmark_id IS NOT NULL GROUP BY 1, 2),
    seen AS (
        SELECT benchmark_id, max(trade_date) AS last_date
        FROM benchmark_returns WHERE trade_date <= {AS_OF} GROUP BY 1)
    SELECT *, {AS_OF} - last_date AS lag_days,
           last_date IS NULL OR (lag_days > max_lag_days) IS TRUE AS stale
    FROM limits LEFT JOIN seen USING (benchmark_id)
"""

FEED_GAPS = f"""
    WITH present AS (
        SELECT DISTINCT benchmark_id, trade_date FROM benchmark_returns
        WHERE trade_date <= {AS_OF}
          AND benchmark_id IN (SELECT benchmark_id FROM benchmark_universe)),
    calendar AS (
        SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM present GROUP BY 1),
    spans AS (
        SELECT benchmark_id, min(trade_date) AS first_date, max(trade_date) AS last_date
        FROM present GROUP BY 1),
    absences AS (
        SELECT *, n - row_number() OVER (PARTITION BY benchmark_id ORDER BY n) AS run
        FROM (SELECT * FROM spans JOIN calendar ON trade_date BETWEEN first_date AND last_date)
        ANTI JOIN present USING (benchmark_id, trade_date))
    SELECT benchmark_id, min(trade_date) AS gap_start, max(trade_date) AS gap_end,
           count(*) AS n_missing
    FROM absences GROUP BY benchmark_id, run
"""

CONSTITUENT_LIST_AUDIT = f"""
    WITH {CONSTITUENTS}
    SELECT benchmark_id, as_of_date, count(*) AS n_members,
           count(*) FILTER ((weight > 0) IS NOT TRUE) AS n_bad_weights,
           coalesce(sum(weight) FILTER (weight > 0), 0) AS weight_sum,
           count(*) FILTER (ticker NOT IN (SELECT ticker FROM prices_snapshots)) AS n_unpriced,
           max(next_rebalance_date) AS declared_end, next_list_date,
           CASE WHEN next_list_date IS NULL THEN 'latest' WHEN declared_end IS NULL THEN 'unclosed'
                WHEN declared_end < next_list_date THEN 'gap'
                WHEN declared_end > next_list_date THEN 'overlap' ELSE 'ok' END AS status
    FROM lists JOIN list_members USING (benchmark_id, as_of_date)
    GROUP BY benchmark_id, as_of_date, next_list_date
"""

PRICE_FEED_AUDIT = f"""
    WITH {PRICES},
    usable AS (
        SELECT ticker, trade_date, adjusted_close,
               abs(adjusted_close / lag(adjusted_close) OVER history - 1) AS move,
               row_number() OVER history - row_number() OVER (
                   PARTITION BY ticker, adjusted_close ORDER BY trade_date) AS run
        FROM price_days WHERE adjusted_close > 0
        WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)),
    measured AS (
        SELECT *, count(*) OVER (PARTITION BY ticker, adjusted_close, run) AS flat FROM usable)
    SELECT ticker, count(*) AS n_days, count(*) - count(flat) AS n_unusable,
           max(trade_date) FILTER (flat IS NOT NULL) AS last_usable_date,
           count(*) FILTER (move > 0.3e0) AS n_extreme_moves, max(move) AS largest_move,
           coalesce(max(flat), 0) AS longest_flat_run
    FROM price_days LEFT JOIN measured USING (ticker, trade_date) GROUP BY 1
"""

USD_FEED_RECONCILIATION = f"""
    WITH {LOCAL_FEED}, {USD_FEED}
    SELECT benchmark_id,
           count(*) FILTER (l.trade_date IS NOT NULL AND u.trade_date IS NOT NULL) AS n_both,
           count(*) FILTER (u.trade_date IS NULL) AS n_local_only,
           count(*) FILTER (l.trade_date IS NULL) AS n_usd_only,
           avg(abs(converted_return_usd - total_return_usd)) AS mean_gap,
           max(abs(converted_return_usd - total_return_usd)) AS max_gap
    FROM converted_days l FULL JOIN usd_days u USING (benchmark_id, trade_date) GROUP BY 1
"""

VENDOR_REVISION_IMPACT = f"""
    WITH {LOCAL_FEED},
    versions AS (
        SELECT benchmark_id, trade_date,
               first(total_return_local ORDER BY vendor_batch_id NULLS FIRST) AS published,
               first(total_return_local ORDER BY vendor_batch_id DESC NULLS LAST) AS revised
        FROM local_rows GROUP BY 1, 2)
    SELECT benchmark_id, date_trunc('month', trade_date)::DATE AS month, count(*) AS n_days,
           count(*) FILTER (published IS DISTINCT FROM revised) AS n_revised,
           {compound_return_sql("published")} AS first_return, {compound_return_sql("revised")} AS current_return
    FROM versions GROUP BY 1, 2 HAVING n_revised > 0
"""


def _confirms_break_sql(confirming_ratio: str, break_ratio: str) -> str:
    return f"(ln(nullif({confirming_ratio}, 0)) / nullif(ln(nullif({break_ratio}, 0)), 0) >= 0.5e0) IS TRUE"


# Change-point detection can't be done in SQL, so the next two queries read the detected breaks
# from the `feed_segments` table.
_SEGMENT_EVIDENCE = f"""
    {LOCAL_FEED}, {USD_FEED},
    segment_days AS (
        SELECT benchmark_id, trade_date, segment_no, own.r, usd.r AS usd_r,
               (own.r = lag(own.r) OVER (PARTITION BY benchmark_id ORDER BY trade_date)) IS TRUE
               AS repeats
        FROM local_returns own LEFT JOIN usd_returns usd USING (benchmark_id, trade_date)
        JOIN feed_segments USING (benchmark_id) WHERE trade_date BETWEEN start_date AND end_date),
    sizes AS (
        SELECT benchmark_id, segment_no, min(trade_date) AS break_date, sqrt(avg(r * r)) AS rms,
               median(abs(r)) AS usual, median(abs(usd_r)) AS usual_usd,
               avg(repeats::INT) > 0.5 AS is_frozen
        FROM segment_days GROUP BY 1, 2),
    ratios AS (
        SELECT *, rms > lag(rms) OVER series AS is_rise, lag(is_frozen) OVER series AS was_frozen,
               rms / nullif(lag(rms) OVER series, 0) AS scale_ratio,
               usual / nullif(lag(usual) OVER series, 0) AS median_ratio,
               usual_usd / nullif(lag(usual_usd) OVER series, 0) AS second_ratio
        FROM sizes WINDOW series AS (PARTITION BY benchmark_id ORDER BY segment_no)),
    evidence AS (
        SELECT *, CASE WHEN is_frozen OR was_frozen THEN 0
                       WHEN {_confirms_break_sql("second_ratio", "median_ratio")} THEN 0
                       WHEN median_ratio BETWEEN 100 / 3 AND 300 THEN 1
                       WHEN median_ratio BETWEEN 1 / 300 AND 3 / 100 THEN -1 ELSE 0 END AS unit_step
        FROM ratios)
"""

BREAK_CAUSES_FROM_SEGMENTS = f"""
    WITH {_SEGMENT_EVIDENCE},
    reporting AS (SELECT trade_date, count(*) AS n FROM local_returns GROUP BY 1),
    compared AS (
        SELECT *, (SELECT count(*) FROM evidence peer
                   WHERE peer.benchmark_id <> e.benchmark_id AND peer.is_rise = e.is_rise
                     AND abs(peer.break_date - e.break_date) <= 10)
                  / (SELECT greatest(max(n) - 1, 1) FROM reporting
                     WHERE abs(trade_date - e.break_date) <= 10) AS peer_share
        FROM evidence e WHERE segment_no > 1)
    SELECT benchmark_id, break_date, scale_ratio, median_ratio, second_ratio, peer_share,
           CASE WHEN is_frozen THEN 'frozen' WHEN was_frozen THEN 'thawed'
                WHEN unit_step <> 0 THEN 'units'
                WHEN NOT ({_confirms_break_sql("median_ratio", "scale_ratio")}) THEN 'outliers'
                WHEN peer_share >= 0.1e0 THEN 'market'
                WHEN {_confirms_break_sql("second_ratio", "median_ratio")} THEN 'regime'
                ELSE 'unconfirmed' END AS cause
    FROM compared
"""

REPAIRED_RETURNS_FROM_SEGMENTS = f"""
    WITH {_SEGMENT_EVIDENCE},
    levels AS (
        SELECT *, sum(unit_step) OVER (PARTITION BY benchmark_id ORDER BY segment_no) AS level
        FROM evidence),
    units AS (
        SELECT *, 100 ** (level - min(level) OVER (PARTITION BY benchmark_id)) AS unit FROM levels),
    judged AS (
        SELECT *, CASE WHEN is_frozen AND repeats AND segment_no > 1 THEN 'withheld'
                       WHEN abs(r) > 20 * usual AND abs(r / unit - usd_r) > near
                            AND abs(r / unit / 100 - usd_r) <= near THEN 'slip'
                       WHEN unit > 1 THEN 'rescaled' END AS repair
        FROM (SELECT *, 6 * greatest(median(abs(r / unit - usd_r)) OVER series, 1e-6) AS near
              FROM segment_days JOIN units USING (benchmark_id, segment_no)
              WINDOW series AS (PARTITION BY benchmark_id)))
    SELECT benchmark_id, trade_date, r AS delivered,
           r / unit / CASE repair WHEN 'withheld' THEN NULL WHEN 'slip' THEN 100 ELSE 1 END
           AS "return", repair
    FROM judged
"""
