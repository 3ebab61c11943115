import hashlib
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import queries
from plumbline.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from plumbline.llm.suffix_array import SuffixArray
from plumbline.session import get_checkpoint_dir
from tests.comparison import assert_rows_equal, data_dir, collect_rows
from tests.llm import corpora


def words_of(text):
    return tuple(corpora.split_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))


def expected_hits(
    docs: list[tuple], items: list[tuple], window_size: int
) -> list[tuple]:
    """Compute `(doc_id, n_words, n_hit, item_ids, contaminated)` by brute-force window matching."""
    item_ids_by_window, rows = defaultdict(set), []
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            item_ids_by_window[words[start : start + window_size]].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, words in ((doc_id, words_of(text)) for doc_id, text in docs):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                0 < len(words) <= 20 * len(hit_positions),
            )
        )
    return rows


def generate_repetitive_rows(
    rng: random.Random, count: int, max_words: int
) -> list[tuple]:
    words = ["a", "B,", "é", "c-1", "again"]
    texts = (
        " ".join(rng.choices(words, k=rng.randint(3, max_words))) for _ in range(count)
    )
    return list(enumerate(texts))


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 4))
def test_suffixes_are_sorted(symbols, n_repeats):
    symbols = symbols * n_repeats + [3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_hits_match_brute_force(spark, block_bytes):
    rng = random.Random(6)
    docs = (
        generate_repetitive_rows(rng, 80, 150)
        + list(enumerate(corpora.EDGE_CASE_TEXTS))
        + [(None, "One!")]
    )
    items = generate_repetitive_rows(rng, 15, 14)
    items += [
        (3, "again " * 40),
        items[0],
        (None, "one"),
        (20, None),
        (21, "?!"),
        (22, "absent"),
    ]
    input_dfs = corpora.create_df(spark, docs), corpora.create_df(
        spark, items, "item_id text"
    )
    result_df = find_contamination(*input_dfs, window=6, block_bytes=block_bytes)
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert_rows_equal(collect_rows(result_df, *columns), expected_hits(docs, items, 6))


def test_sample_corpus_matches_brute_force(spark):
    docs = [(row["doc_id"], row["text"]) for row in corpora.load_sample_rows()]
    items = [tuple(row.values()) for row in corpora.load_sample_rows("benchmark")]
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in expected_hits(docs, items, 13)
    ]
    result_df = queries.benchmark_contamination(spark, data_dir("sf0.01"))
    assert any(row[-1] for row in expected)
    assert_rows_equal([row[:6] for row in collect_rows(result_df)], expected)


def test_longest_matches_agree_with_brute_force(spark):
    rng = random.Random(7)
    docs = generate_repetitive_rows(rng, 30, 40)
    items = [*generate_repetitive_rows(rng, 6, 12), (9, "absent a")]
    first_occurrences = {}
    for doc_id, words in ((doc_id, words_of(text)) for doc_id, text in docs):
        for start in range(len(words)):
            for end in range(start + 1, len(words) + 1):
                first_occurrences.setdefault(
                    words[start:end], (end - start, doc_id, start)
                )
    expected = []
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(len(words)):
            spans = (words[start : end + 1] for end in range(start, len(words)))
            if matches := [
                first_occurrences[span] for span in spans if span in first_occurrences
            ]:
                expected.append((str(item_id), start, *max(matches)))
    result_df = find_longest_matches(
        corpora.create_df(spark, docs), corpora.create_df(spark, items, "item_id text")
    )
    assert_rows_equal(collect_rows(result_df), expected)


def test_threshold_is_inclusive_and_retained_rows_are_unchanged(spark):
    rows = [
        (1, "x " * 37 + "Quiz: answer? y"),
        (2, "x " * 39 + "quiz answer"),
        (3, None),
    ]
    docs_df = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows), "found matches contaminated"
    )
    items_df = corpora.create_df(
        spark, [(1, "quiz answer"), (2, "answer")], "item_id text"
    )
    result_df = find_contamination(docs_df, items_df).filter("doc_id = 1")
    assert collect_rows(result_df, "matches", "longest_match", "found") == [
        ([{"start": 37, "length": 2}], 2, "found")
    ]
    assert_rows_equal(
        collect_rows(decontaminate(docs_df, items_df)),
        collect_rows(docs_df.filter("doc_id > 1")),
    )
    assert decontaminate(docs_df, items_df.limit(0)).count() == 3
    assert decontaminate(docs_df.limit(0), items_df).isEmpty()


def test_multiple_item_blocks_give_same_result_as_single_block(spark):
    rng = random.Random(13)
    docs_df = corpora.create_df(spark, generate_repetitive_rows(rng, 40, 200))
    items_df = corpora.create_df(
        spark, generate_repetitive_rows(rng, 20, 12), "item_id text"
    )
    single_block_df, multi_block_df = (
        find_contamination(docs_df, items_df, 4, block_bytes=n) for n in (1 << 20, 200)
    )
    assert single_block_df.toArrow().sort_by(
        "doc_id"
    ) == multi_block_df.toArrow().sort_by("doc_id")


def test_long_text_retains_all_matches(spark):
    docs_df = corpora.create_df(spark, [(1, "yes or " * 300_000)])
    result_df = find_contamination(
        docs_df, corpora.create_df(spark, [(1, "yes")], "item_id text")
    )
    summary_df = result_df.selectExpr(
        "n_words", "n_hit", "size(matches) n", "array_max(matches.start) at"
    )
    assert collect_rows(summary_df) == [(600_000, 300_000, 300_000, 599_998)]


def test_additional_item_blocks_do_not_checkpoint_text(spark):
    def list_checkpoint_files() -> set[Path]:
        return set(
            Path(get_checkpoint_dir(spark).removeprefix("file:")).rglob("*.parquet")
        )

    folder = data_dir("sf0.01")
    existing_files = list_checkpoint_files()
    docs_df, items_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    assert (
        0
        < decontaminate(docs_df, items_df, block_bytes=3_000).count()
        < docs_df.count()
    )
    columns = {
        name
        for file in list_checkpoint_files() - existing_files
        for name in pq.read_schema(file).names
    }
    assert "matches" in columns and "text" not in columns


@pytest.mark.parametrize("min_length", [1, 13])
def test_long_verbatim_match_search_is_near_linear(min_length):
    words = np.random.default_rng(1).integers(50, size=4_000)
    index = SuffixArray(np.concatenate([words, words, [50]]))
    steps = list(index.search(np.append(words, -1), min_length))
    assert steps[-1][0] == 4_000 and sum(len(step[1]) for step in steps) < 20 * 4_000
