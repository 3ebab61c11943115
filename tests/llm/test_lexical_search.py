import math
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm import queries, queries_sql
from plumbline.llm.lexical_search import SearchIndex, write_search_index
from plumbline.llm.postings import Bm25, Queries, Shard, ShardSearch
from tests.comparison import assert_rows_equal, data_dir, collect_rows
from tests.llm import corpora


def extract_terms(text) -> list[str]:
    return corpora.split_words(text, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)

    def bm25_score(counts: Counter, terms: set) -> int:
        length_norm = 10 + 90 * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term in terms
        )

    results = []
    for item_id, text in set(items):
        terms = set(extract_terms(text))
        hits = [
            (-bm25_score(counts, terms), doc is None, doc or 0, doc)
            for doc, counts in doc_term_counts
        ]
        top_k = sorted((hit for hit in hits if hit[0]), key=lambda hit: hit[:3])[:k]
        results += [
            (item_id, rank, hit[3], -hit[0]) for rank, hit in enumerate(top_k, 1)
        ]
    return results


def generate_zipf_texts(rng: random.Random, count: int, max_words: int) -> list[str]:
    vocabulary = [f"w{n}" for n in range(400)]
    weights = [1 / (n + 1) for n in range(400)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "k, shard_bytes, block_bytes", [(1, 2_000, 10**6), (7, 10**6, 2_000)]
)
def test_logged_and_unseen_queries_match_brute_force_search(
    spark, tmp_path, k, shard_bytes, block_bytes
):
    rng = random.Random(k)
    texts = generate_zipf_texts(rng, 500, 60)
    docs = list(zip(rng.sample(range(-500, 500), 700), texts + texts[:10] * 20))
    items = list(enumerate(generate_zipf_texts(rng, 80, 12) + texts[:3]))
    query_log = corpora.create_df(spark, items[::2], "item_id text")
    write_search_index(
        corpora.create_df(spark, docs),
        str(tmp_path),
        query_log,
        shard_bytes=shard_bytes,
    )
    queries_df = corpora.create_df(spark, items, "item_id text")
    actual = SearchIndex(spark, str(tmp_path)).search(queries_df, k, block_bytes)
    assert_rows_equal(collect_rows(actual), brute_force_search(docs, items, k))


def test_pilot_pass_prunes_most_hits_and_preserves_ties(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    hit_counts = []
    original_hits = SearchIndex._hits
    texts = generate_zipf_texts(rng, 900, 40)
    texts += texts[:2] * 150
    docs = list(
        zip(rng.sample(range(5_000), len(texts)), rng.sample(texts, len(texts)))
    )
    items = list(
        enumerate([*generate_zipf_texts(rng, 30, 6), *texts[:2], "w399", "absent"])
    )
    queries_df = corpora.create_df(spark, items, "item_id text")
    index = write_search_index(
        corpora.create_df(spark, docs), str(tmp_path), queries_df, shard_bytes=1_000
    )

    def spy_on_hits(*args):
        hits = original_hits(*args)
        hit_counts.append(hits.count())
        return hits

    monkeypatch.setattr(SearchIndex, "_hits", spy_on_hits)
    for share in (0, 0.5, 1):
        actual = index.search(queries_df, 5, pilot_share=share)
        assert_rows_equal(collect_rows(actual), brute_force_search(docs, items, 5))
    no_pilot_hits, half_pilot_hits, full_pilot_hits = hit_counts[1::2]
    assert full_pilot_hits == 0 < half_pilot_hits < no_pilot_hits / 2


def test_pair_bounds_prune_more_than_term_bounds_with_same_results():
    texts, query_texts = (
        pa.array([row["text"] for row in corpora.load_sample_rows(name)])
        for name in ("documents", "benchmark")
    )
    bm25 = Bm25(len(texts), 400 * len(texts), 8, 90)
    logged_queries = Queries.of(query_texts)
    results, n_scored = [], []
    for query_log in (Queries.of(query_texts[:0]), logged_queries):
        shard = Shard.of(texts, bm25, query_log)
        doc_freqs = np.append(shard.list_lengths, 0)[
            logged_queries.places_in(shard.terms)
        ]
        search = ShardSearch(shard, bm25, logged_queries, bm25.weights(doc_freqs))
        hits = (search.reaching(query, 1, 10) for query in range(len(query_texts)))
        results.append([sorted(zip(-scores, docs))[:10] for docs, scores in hits])
        n_scored.append(search.n_scored)
    assert results[0] == results[1]
    assert n_scored[1] < n_scored[0] < doc_freqs[logged_queries.numbers].sum()


def test_sample_corpus_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(queries_sql.BENCHMARK_SEARCH).to_arrow_table()
    actual = queries.benchmark_search(spark, input_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark, tmp_path):
    docs = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (9, "again " * 70_000),
    ]
    items = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (None, "One, again"),
        (3, "one"),
        (3, "éa"),
        (20, "no"),
    ]
    conflicting_cols = "score rank query terms"
    queries_df = corpora.with_conflicting_columns(
        corpora.create_df(spark, items, "item_id text"), conflicting_cols
    )
    docs_df = corpora.with_conflicting_columns(
        corpora.create_df(spark, docs), conflicting_cols
    )
    index = write_search_index(docs_df, f"{tmp_path}/full", queries_df)
    assert_rows_equal(
        collect_rows(index.search(queries_df)), brute_force_search(docs, items, 10)
    )
    assert index.search(queries_df.limit(0)).isEmpty()
    assert (
        write_search_index(docs_df.limit(0), f"{tmp_path}/empty")
        .search(queries_df)
        .isEmpty()
    )


def test_term_in_every_document_scores_zero_and_short_texts_fill_shards(
    spark, tmp_path
):
    text_expr = "IF(id % 65535 = 0, 'a b', 'a') AS text"
    docs = spark.range(0, 140_000, numPartitions=1).selectExpr(
        "id AS doc_id", text_expr
    )
    queries_df = corpora.create_df(spark, [(1, "a"), (2, "a b")], "item_id text")
    actual = write_search_index(docs, str(tmp_path), queries_df).search(queries_df)
    expected = [(2, 1, 0), (2, 2, 65_535), (2, 3, 131_070)]
    assert_rows_equal(collect_rows(actual, "item_id", "rank", "doc_id"), expected)


@pytest.mark.parametrize("table_cells", [1, 1 << 19])
def test_pair_list_equals_pareto_frontier_of_intersection_impacts(
    monkeypatch, table_cells
):
    monkeypatch.setattr("plumbline.llm.postings._TABLE_CELLS", table_cells)
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(40)]

    def generate_text(max_words: int) -> str:
        weights = [1 / rank**2 for rank in range(1, len(vocabulary) + 1)]
        return " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))

    texts = [generate_text(60) for _ in range(300)] * 2
    bm25 = Bm25(600, 18_000, 8, 90)
    query_log = Queries.of(
        pa.array([" ".join(rng.sample(vocabulary, 4)) for _ in range(200)])
    )
    shard = Shard.of(pa.array(texts), bm25, query_log)
    doc_term_counts = [Counter(text.split()) for text in texts]
    damping = bm25.damping(shard.doc_lengths)
    assert shard.pair_lengths.min() == 0 and shard.pair_lengths.max() > 2
    for pair, stored_impacts in zip(
        shard.pairs, np.split(shard.pair_impacts, shard.pair_lengths.cumsum())
    ):
        terms = shard.terms.take(list(divmod(pair, len(shard.terms)))).to_pylist()
        term_freqs = np.array(
            [[counts[term] for term in terms] for counts in doc_term_counts]
        )
        impacts = set(
            map(
                tuple,
                bm25.impacts(term_freqs, damping[:, None])[term_freqs.all(axis=1)],
            )
        )
        frontier = [
            (a, b)
            for a, b in impacts
            if sum(c >= a and d >= b for c, d in impacts) == 1
        ]
        assert sorted(divmod(entry, 1 << 20) for entry in stored_impacts) == sorted(
            frontier
        )
