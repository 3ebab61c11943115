"""The research reports in DuckDB SQL, except those that require solving a linear system."""

from plumbline.queries.shared_sql import (
    AS_OF,
    LOCAL_FEED,
    UNIVERSE,
    compound_return_sql,
)

STANDARDIZE_RETURNS = f"""
    WITH {LOCAL_FEED}
    SELECT trade_date AS as_of_date, benchmark_id, total_return_local AS "return" FROM local_rows
"""

SCAN_BENCHMARK_RETURNS = f"""
    WITH {UNIVERSE}
    SELECT asset_class, trade_date AS as_of_date, benchmark_id, total_return_local AS "return"
    FROM local_rows JOIN members USING (benchmark_id) WHERE trade_date <= {AS_OF}
"""


def _research_ctes_sql(dates_query: str) -> str:
    return f"""
        {UNIVERSE},
        dates AS ({dates_query}),
        coverages AS (
            SELECT as_of, asset_class, min(entry_id) AS first_entry,
                   count(benchmark_id) AS expected,
                   count(DISTINCT benchmark_id) FILTER (EXISTS (
                       SELECT 1 FROM benchmark_returns b
                       WHERE b.benchmark_id = u.benchmark_id AND trade_date <= as_of)) AS actual,
                   coalesce(actual / nullif(expected, 0), 1) AS coverage
            FROM benchmark_universe u, dates GROUP BY 1, 2),
        aged AS (
            SELECT *, CASE WHEN horizon >= row_number() OVER (
                PARTITION BY as_of, asset_class, horizon ORDER BY trade_date DESC
            ) THEN r END AS recent
            FROM class_returns, dates, (SELECT unnest([21, 63, 252])::BIGINT AS horizon)
            WHERE trade_date <= as_of),
        grid AS (
            SELECT as_of, asset_class, horizon, count(*) AS n_obs,
                   {compound_return_sql("recent")} AS trailing_return,
                   if(n_obs < 500, 0, sign(trailing_return))::DOUBLE AS signal
            FROM aged GROUP BY 1, 2, 3)
    """


_SINGLE_RUN_CTES = _research_ctes_sql(f"SELECT {AS_OF} AS as_of")
_MONTH_TO_DATE_RUN_CTES = _research_ctes_sql(
    f"SELECT {AS_OF} - unnest(range(day({AS_OF})))::INT AS as_of"
)

UNIVERSE_COVERAGE = f"WITH {_SINGLE_RUN_CTES} SELECT asset_class, expected, actual, coverage FROM coverages"

WEEKLY_FACTOR_REVIEW_RUN = f"WITH {_SINGLE_RUN_CTES} SELECT * FROM grid"

COVERAGE_SUMMARY = f"""
    WITH {_SINGLE_RUN_CTES}
    SELECT as_of, row_number() OVER (ORDER BY first_entry) AS seq, asset_class,
           printf('- **%s%s**: coverage %.1f%% (%d of %d benchmarks)', upper(asset_class[:1]),
                  lower(asset_class[2:]), coverage * 100, actual, expected) AS line
    FROM coverages
"""

COVERAGE_ALERTS = f"""
    WITH {_SINGLE_RUN_CTES}
    SELECT as_of, asset_class, coverage,
           printf('Data quality alert: %s coverage %.1f%% on %s',
                  asset_class, coverage * 100, as_of::VARCHAR) AS title,
           concat_ws(chr(10) || chr(10),
                     printf('Data coverage for %s fell below the threshold on %s.',
                            asset_class, as_of::VARCHAR),
                     printf('- Coverage: %.1f%%', coverage * 100),
                     'Please review data ingestion and vendor feeds.') AS body
    FROM coverages WHERE coverage < 0.8e0
"""

RESEARCH_RUN = f"""
    WITH {_SINGLE_RUN_CTES}
    SELECT 'coverage' AS output, count(*) AS n_rows FROM coverages
    UNION ALL SELECT 'timing', count(*) FROM grid
    UNION ALL SELECT 'tilts', 3 * count(DISTINCT asset_class) FROM class_returns
    UNION ALL SELECT 'feeds', 5
    UNION ALL SELECT 'alerts', count(*) FROM coverages WHERE coverage < 0.8e0
"""

SCHEDULED_RESEARCH_BACKFILL = f"""
    WITH {_MONTH_TO_DATE_RUN_CTES},
    runs AS (
        SELECT 'daily' AS cadence, as_of FROM dates WHERE isodow(as_of) <= 5
        UNION ALL SELECT 'weekly', as_of FROM dates WHERE isodow(as_of) = 5
        UNION ALL SELECT 'monthly', as_of FROM dates WHERE day(as_of) = 1)
    SELECT cadence, as_of, asset_class, expected, actual, coverage,
           cadence = 'daily' AND coverage < 0.8e0 AS alert, trailing_return AS trailing_return_21
    FROM runs JOIN coverages USING (as_of)
    LEFT JOIN (SELECT * FROM grid WHERE horizon = 21) USING (as_of, asset_class)
"""

GATED_RETURNS_PUBLISH_RUN = f"""
    WITH {LOCAL_FEED},
    runs AS (
        SELECT unnest(['2025-10-31', '2025-11-28', '2025-12-31', '2026-01-16'])::DATE AS as_of),
    entries AS (
        SELECT asset_class, benchmark_id, count(benchmark_id) AS n, min(max_lag_days) AS allowed
        FROM benchmark_universe GROUP BY ALL),
    loads AS (
        SELECT as_of, entries.*, count(trade_date) AS n_days, as_of - max(trade_date) AS lag,
               count(trade_date) FILTER ((abs(total_return_local) <= 0.3e0) IS NOT TRUE) AS bad
        FROM runs CROSS JOIN entries LEFT JOIN local_days
             ON local_days.benchmark_id = entries.benchmark_id AND trade_date <= as_of
        GROUP BY 1, 2, 3, 4, 5),
    verdicts AS (
        SELECT as_of, asset_class, sum(n_days)::BIGINT AS n_rows, sum(bad)::BIGINT AS n_bad,
               coalesce(count(lag) / nullif(sum(n), 0), 1) AS coverage,
               count(*) FILTER (lag > allowed) AS n_stale,
               CASE WHEN n_rows = 0 THEN 'empty' WHEN coverage < 0.8e0 THEN 'low_coverage'
                    WHEN 5 * n_stale > count(lag) THEN 'stale'
                    WHEN 100 * n_bad > n_rows THEN 'bad_values' ELSE 'published' END AS verdict
        FROM loads GROUP BY 1, 2)
    SELECT *, max(as_of) FILTER (verdict = 'published') OVER so_far AS live_as_of,
           coalesce(arg_max(n_rows, as_of) FILTER (verdict = 'published') OVER so_far, 0)
               AS live_rows
    FROM verdicts WINDOW so_far AS (PARTITION BY asset_class ORDER BY as_of)
"""
