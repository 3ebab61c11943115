import math
import random
from collections import Counter

import numpy as np
import pytest

from plumbline.llm import queries
from plumbline.llm.mixing import (
    choose_exponent,
    mix_sources,
    compute_reading_order,
    with_word_counts,
)
from tests.comparison import assert_rows_equal, data_dir, collect_rows
from tests.llm import corpora

TOKENS = np.array([100, 1_000, 50_000])
N_SOURCES = np.array([3, 2, 1])
TOTAL_TOKENS = int(TOKENS @ N_SOURCES)


def weights(exponent):
    powers = np.repeat(TOKENS, N_SOURCES) ** exponent
    return powers / powers.sum()


def test_exponent_meets_entropy_target():
    shares = weights(choose_exponent(TOKENS, N_SOURCES, TOTAL_TOKENS, 0.7, None))
    assert -(shares * np.log(shares)).sum() == pytest.approx(0.7 * math.log(6))
    assert choose_exponent(TOKENS, N_SOURCES, TOTAL_TOKENS, 0.01, None) == 1
    assert choose_exponent(TOKENS, N_SOURCES, TOTAL_TOKENS, None, None) == 0


@pytest.mark.parametrize("target_entropy", [None, 0.99])
def test_max_epochs_takes_precedence_over_entropy_target(target_entropy):
    shares = weights(
        choose_exponent(TOKENS, N_SOURCES, TOTAL_TOKENS, target_entropy, 4)
    )
    assert TOTAL_TOKENS * shares[0] / TOKENS[0] == pytest.approx(4)
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(TOKENS, N_SOURCES, 5 * TOTAL_TOKENS, target_entropy, 4)


def test_each_source_fills_its_budget_evenly_and_deterministically(spark):
    rng = random.Random(4)
    sources = ["web"] * 2_000 + ["books"] * 200 + [None] * 30 + ["rare"]
    rows = [
        (doc_id, source, rng.randint(1, 60)) for doc_id, source in enumerate(sources)
    ]
    docs = corpora.create_df(spark, rows, "doc_id source n_tokens")
    options = {
        "target_entropy": 0.7,
        "max_epochs": None,
        "budget": 50_000,
        "block_tokens": 2_000,
    }
    mixed = mix_sources(docs, **options).toArrow()
    samples = mixed.sort_by("offset").to_pylist()

    totals = {
        name: sum(n for _, source, n in rows if source == name) for name in set(sources)
    }
    powers = {name: total ** samples[0]["exponent"] for name, total in totals.items()}
    for name, total in totals.items():
        source_samples = [sample for sample in samples if sample["source"] == name]
        end_offsets = np.cumsum(
            [sample["n_tokens"] for sample in source_samples]
        ).tolist()
        assert [sample["offset"] for sample in source_samples] == [0, *end_offsets[:-1]]
        assert (
            end_offsets[-2]
            < round(50_000 * powers[name] / sum(powers.values()))
            <= end_offsets[-1]
        )
        assert all(
            sample["epoch"] == sample["offset"] // total and sample["position"] < 1
            for sample in source_samples
        )
        samples_per_doc = Counter(sample["doc_id"] for sample in source_samples)
        counts = [
            samples_per_doc[doc_id] for doc_id, source, _ in rows if source == name
        ]
        assert max(counts) - min(counts) <= 1

    order = [sample["doc_id"] for sample in samples if sample["source"] is None]
    assert sorted(order[:30]) == sorted(order[30:60]) and order[:30] != order[30:60]
    assert_rows_equal(
        collect_rows(mix_sources(docs.repartition(7), **options)), collect_rows(mixed)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(doc_id, "a", text) for doc_id, text in enumerate(corpora.EDGE_CASE_TEXTS)]
    rows += [(None, "a", "no id")] * 2
    docs = corpora.create_df(spark, rows, "doc_id source text")
    docs = with_word_counts(
        corpora.with_conflicting_columns(docs, "row block size weight n_tokens")
    )
    word_counts = [(doc_id, len(corpora.split_words(text))) for doc_id, _, text in rows]
    assert_rows_equal(
        collect_rows(mix_sources(docs), "doc_id", "n_tokens", "weight", "row", "a.b"),
        [(doc_id, count, 1.0, "row", "a.b") for doc_id, count in word_counts if count],
    )
    assert mix_sources(docs.limit(0)).isEmpty()


def test_sampled_rows_match_sequential_scan_of_permuted_blocks(spark):
    rows = [(n, "ab"[n % 9 == 0], 1 + n % 7) for n in range(400)]
    docs = corpora.create_df(spark, rows, "doc_id source n_tokens")
    row_hash = "xxhash64(0, doc_id, n_tokens)"
    sort_keys = (
        "source",
        "epoch",
        f"xxhash64(0, source, epoch, pmod({row_hash}, 16))",
        row_hash,
    )
    all_epochs_df = docs.selectExpr("*", "explode(sequence(0L, 9L)) epoch")
    candidates_df = all_epochs_df.selectExpr(*sort_keys, "doc_id", "n_tokens")
    tokens_read = Counter()
    expected = []
    for source, *_, doc_id, n_tokens in sorted(collect_rows(candidates_df)):
        if tokens_read[source] < 700:
            expected.append((doc_id, tokens_read[source]))
        tokens_read[source] += n_tokens
    mixed = mix_sources(docs, None, None, budget=1_400, block_tokens=150)
    assert_rows_equal(collect_rows(mixed, "doc_id", "offset"), expected)
    recomputed = compute_reading_order(mixed.select(*docs.columns), block_tokens=150)
    assert_rows_equal(collect_rows(recomputed, "doc_id", "offset"), expected)


@pytest.mark.parametrize("telling", ["text", "note"])
def test_rows_with_null_ids_are_sampled_by_content_not_input_order(spark, telling):
    rows = [(None, "a", 5, letter) for letter in "pqrstuvw"]
    columns = f"doc_id source n_tokens {telling}"
    dfs = (
        corpora.create_df(spark, ordered_rows, columns)
        for ordered_rows in (rows, rows[::-1])
    )
    forward, backward = (
        sorted(collect_rows(mix_sources(docs, budget=15), telling)) for docs in dfs
    )
    assert forward == backward and len(forward) == 3


def test_source_mix_query_rebalances_sample_corpus(spark):
    totals = Counter()
    for row in corpora.load_sample_rows():
        totals[row["source"]] += len(corpora.split_words(row["text"]))
    mixed = queries.source_mix(spark, data_dir("sf0.01")).toArrow()
    shares = np.array(
        [dict(collect_rows(mixed, "source", "weight"))[source] for source in totals]
    )
    assert -(shares @ np.log(shares)) == pytest.approx(0.9999 * math.log(len(totals)))
    powers = np.array(list(totals.values())) ** mixed["exponent"][0].as_py()
    assert shares == pytest.approx(powers / powers.sum())
    samples_per_doc = Counter(mixed["doc_id"].to_pylist())
    assert max(samples_per_doc.values()) == 2 and len(samples_per_doc) < 0.98 * len(
        corpora.load_sample_rows()
    )
