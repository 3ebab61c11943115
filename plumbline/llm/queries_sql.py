"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""


def _terms_subquery(table: str, id_col: str) -> str:
    lowercase_expr = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    terms_expr = rf"regexp_extract_all({lowercase_expr}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
    return f"""(
        SELECT row_no, {id_col}, len(terms) AS n, unnest(terms) AS term
        FROM (SELECT row_number() OVER () AS row_no, {id_col}, {terms_expr} AS terms FROM {table}))"""


BENCHMARK_SEARCH = f"""
    WITH postings AS MATERIALIZED (
        SELECT *, count(*) AS tf FROM {_terms_subquery("documents", "doc_id")} GROUP BY ALL),
    corpus AS (SELECT count(DISTINCT row_no) AS n_docs, sum(tf) AS n_terms FROM postings),
    impacts AS (
        SELECT row_no, doc_id, term, count(*) OVER (PARTITION BY term) AS df,
               floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT AS weight,
               10 + (90 * n * n_docs) // n_terms AS stretch,
               weight * ((1000000000 * tf) // (1000 * tf + 8 * stretch)) AS part
        FROM postings, corpus),
    asked AS (
        SELECT DISTINCT row_no AS item_no, item_id, term
        FROM {_terms_subquery("(SELECT DISTINCT item_id, text FROM benchmark)", "item_id")}),
    scores AS (
        SELECT item_no, item_id, row_no, doc_id, sum(part)::BIGINT AS score
        FROM asked JOIN impacts USING (term) GROUP BY ALL)
    SELECT item_id, (row_number() OVER best_first)::INT AS rank, doc_id, score
    FROM scores WHERE score > 0
    WINDOW best_first AS (PARTITION BY item_no ORDER BY score DESC, doc_id NULLS LAST)
    QUALIFY rank <= 10
"""
