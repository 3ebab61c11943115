import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from plumbline.llm import queries
from plumbline.llm.candidates import Tiling, find_shared_keys
from plumbline.llm.components import connected_components
from plumbline.llm.jaccard_join import JaccardJoin
from plumbline.llm.key_filter import KeyBloomFilter
from plumbline.llm.set_trie import SetTrie
from tests.comparison import assert_rows_equal, data_dir, collect_rows
from tests.llm import corpora


def shingles(text, n_words):
    words = corpora.split_words(text)
    return frozenset(
        zip(*(words[offset:] for offset in range(min(n_words, len(words)))))
    )


def find_similar_pairs(sets: dict, threshold) -> dict:
    threshold = Fraction(str(threshold))
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if min(len(sets[a]), len(sets[b]))
        >= threshold * max(len(sets[a]), len(sets[b]))
        > 0
        and len(sets[a] & sets[b]) * (1 + threshold)
        >= threshold * (len(sets[a]) + len(sets[b]))
    }


def expected_components(sets: dict, threshold) -> list[tuple]:
    component_ids = corpora.reference_connected_components(
        sets, find_similar_pairs(sets, threshold)
    )
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in sets.items()
    ]


def generate_near_duplicate_texts() -> list:
    """Generate texts for the deduplication tests.

    Includes exact duplicates, near-duplicates around the threshold, a chain of overlapping
    windows and shared boilerplate.
    """
    rng = random.Random(1)
    vocabulary = corpora.generate_random_words(rng, 50)
    footer = corpora.generate_random_words(rng, 40)
    texts = [
        corpora.generate_random_words(rng, rng.randint(0, 25)) + footer
        for _ in range(60)
    ]
    for length in (2, 5, 9, 30, 80, 200):
        base = corpora.generate_random_words(rng, length)
        texts += [
            corpora.apply_random_edits(rng, base, rng.randint(0, 5), vocabulary)
            for _ in range(25)
        ]
    chain = corpora.generate_random_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + corpora.EDGE_CASE_TEXTS * 2


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 140), max_size=6), min_size=1, max_size=12),
    st.integers(1, 140),
    st.sampled_from(["0.1", "0.5", "0.9", "0.95", "1"]),
)
def test_trie_similar_pairs_match_brute_force(changes, size, threshold):
    sets = dict(enumerate(set(range(size)) ^ change | {-1} for change in changes))
    elements = np.concatenate([sorted(element_set) for element_set in sets.values()])
    trie = SetTrie(
        elements, np.array([len(element_set) for element_set in sets.values()])
    )
    matches = zip(*trie.similar_pairs(Fraction(threshold)))
    pairs = [((min(a, b), max(a, b)), similarity) for a, b, similarity in matches]
    assert sorted(pairs) == sorted(find_similar_pairs(sets, threshold).items())


@pytest.mark.parametrize(
    "n_words, threshold, block", [(5, 0.8, 3_000), (2, 0.3, 400_000)]
)
def test_links_and_components_match_brute_force(spark, n_words, threshold, block):
    texts = dict(enumerate(generate_near_duplicate_texts(), -20))
    sets = {doc_id: shingles(text, n_words) for doc_id, text in texts.items()}
    join = JaccardJoin(
        corpora.create_df(spark, list(texts.items())), n_words, threshold, block
    )
    assert_rows_equal(
        collect_rows(join.components()), expected_components(sets, threshold)
    )

    canonical_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(sets.items())
        if shingle_set
    }
    duplicates = [
        (doc_id, canonical_ids[shingle_set])
        for doc_id, shingle_set in sets.items()
        if shingle_set and canonical_ids[shingle_set] != doc_id
    ]
    assert_rows_equal(collect_rows(join.copies()), duplicates)
    links = find_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()},
        threshold,
    )
    assert_rows_equal(
        collect_rows(join.links()),
        [(*pair, similarity) for pair, similarity in links.items()],
    )

    n_links = Counter(
        doc_id for pair in find_similar_pairs(sets, threshold) for doc_id in pair
    )
    assert_rows_equal(
        collect_rows(join.link_counts()), [(doc_id, n_links[doc_id]) for doc_id in sets]
    )


def test_sample_corpus_matches_brute_force(spark):
    sets = {
        row["doc_id"]: shingles(row["text"], 4) for row in corpora.load_sample_rows()
    }
    result_df = queries.near_duplicate_components(spark, data_dir("sf0.01"))
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id")
    ]
    assert_rows_equal(collect_rows(result_df), expected_components(sets, 0.85))


def test_handles_threshold_ties_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (2, "A b c d"),
        (None, "a b c d e"),
        (3, None),
    ]
    rows += [(4, "x y"), (5, "x y"), (5, "z"), (6, "z")]
    docs_df = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows), "id later_id place anchors"
    )
    join = JaccardJoin(docs_df, n_words=1)
    assert_rows_equal(
        collect_rows(join.components(), "doc_id", "component_id"),
        [(1, 1), (1, 1), (2, 1), (None, None), (3, 3), (4, 4), (5, 4), (5, 4), (6, 4)],
    )
    assert_rows_equal(
        collect_rows(join.link_counts()),
        [(1, 1), (1, 1), (2, 1), (None, 0), (3, 0), (4, 1), (5, 1), (5, 1), (6, 1)],
    )
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        collect_rows(deduplicated_df, "doc_id", "place"),
        [(doc_id, "place") for doc_id in (1, None, 3, 4)],
    )


def test_empty_input_has_no_components(spark):
    join = JaccardJoin(corpora.create_df(spark, []))
    assert join.components().isEmpty() and join.link_counts().isEmpty()


def test_finds_components_across_multiple_blocks(spark):
    ids = random.Random(2).sample(range(-500, 500), 300)
    edges = [*zip(ids[:59], ids[1:60]), *((ids[60], leaf) for leaf in ids[61:])]
    edges_df = corpora.create_df(spark, edges, "a_id b_id").toDF("a", "b")
    expected = [
        pair
        for pair in corpora.reference_connected_components(ids, edges).items()
        if pair[0] != pair[1]
    ]
    assert_rows_equal(
        collect_rows(connected_components(edges_df, edges_per_block=100)), expected
    )


@pytest.mark.parametrize("held_at_most", [3, 1_000])
def test_shared_key_counts_are_exact_across_chunks_and_tasks(
    spark, monkeypatch, held_at_most
):
    def extract_postings(texts):
        key_lists = [list(map(int, text.split())) for text in texts.to_pylist()]
        keys = np.concatenate(key_lists)
        return keys, list(map(len, key_lists)), keys % 7 > 0

    monkeypatch.setattr("plumbline.llm.candidates.POSTINGS_PER_BUCKET", held_at_most)
    rng = random.Random(12)
    keys_by_item = {item: {1, *rng.choices(range(900), k=3)} for item in range(600)}
    rows = [
        (item, " ".join(map(str, item_keys)))
        for item, item_keys in keys_by_item.items()
    ]
    items_df = corpora.create_df(spark, rows).toDF("id", "text")
    actual = collect_rows(
        find_shared_keys(items_df, extract_postings, n_postings=30, piece_bytes=300)
    )

    key_counts = Counter(
        key for item_keys in keys_by_item.values() for key in item_keys
    )
    expected = [
        (item, key, key_counts[key])
        for item, item_keys in keys_by_item.items()
        for key in item_keys
        if key % 7
    ]
    assert_rows_equal(
        [row[:3] for row in actual], [row for row in expected if row[2] > 1]
    )
    anchors = {(key, anchor) for _, key, _, anchor in actual}
    assert len(anchors) == len(dict(anchors)) and all(
        key in keys_by_item[item] for key, item in anchors
    )


def test_large_near_duplicate_group_has_bounded_tiles_and_linear_work(spark):
    members_df = spark.range(30_000).selectExpr(
        "0L AS anchor", "id", "1 AS load", "id AS rank"
    )
    tiling = Tiling(members_df, block_load=100)
    labels_df = spark.range(5, 30_000).withColumn("label", lit(5))
    for tiles_df in (tiling.first_round(), tiling.second_round(labels_df)):
        sizes = [size for _, size in tiles_df.groupBy("tile").count().collect()]
        assert max(sizes) < 200 and sum(sizes) < 33_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-50_000, 50_000).selectExpr("nullif(id, 1) AS word", "id AS bits")
    bloom_filter = KeyBloomFilter(df.filter("word % 10 = 0").select("word"))
    passed_df = bloom_filter.possible(df, col("word"))
    rejected_df = bloom_filter.impossible(df, col("word"))
    assert (
        passed_df.filter("word % 10 = 0").count()
        == 10_000
        <= passed_df.count()
        < 11_000
    )
    assert passed_df.count() + rejected_df.count() == 100_000
