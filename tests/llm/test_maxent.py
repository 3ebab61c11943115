import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import chain, product

import numpy as np
import pytest

from plumbline.llm import queries
from plumbline.llm.maxent import fit_maxent_model
from plumbline.llm.softmax_tree import FAN_OUT, SoftmaxTree
from tests.comparison import assert_rows_equal, data_dir, collect_rows
from tests.llm import corpora

SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "base_score"


def tokenize_text(text):
    return [*corpora.split_words(text), None]


def unigram_scores(rows: list[tuple], training_texts: list) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    smoothed_total = counts.total() + len(counts) + 1
    scores = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize_text(text)]
        score = sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        scores.append((doc_id, len(token_counts), sum(map(bool, token_counts)), score))
    return scores


@pytest.mark.parametrize("n_outcomes, n_slots", [(1, 1), (9, 3), (700, 50)])
def test_softmax_tree_is_normalized_and_counts_match_numerical_gradient(
    n_outcomes, n_slots
):
    def log_likelihood(weights: np.ndarray) -> float:
        return tree.log_probabilities(
            np.exp(weights), features, outcomes
        ).sum() * math.log(10)

    rng = np.random.default_rng(4)
    tree = SoftmaxTree(1 + 5_000 // np.arange(1, n_outcomes + 1), n_slots)
    weights, direction = rng.standard_normal((2, *tree.shape), np.float32) / 4
    shared_context = np.tile(rng.integers(1 << 32, size=(2, 1)), n_outcomes)
    log_probs = tree.log_probabilities(
        np.exp(weights), shared_context, np.arange(n_outcomes)
    )
    assert (10**log_probs).sum() == pytest.approx(1)

    features = rng.integers(1 << 32, size=(2, 20_000))
    outcomes = np.arange(20_000) % n_outcomes
    tree.count(np.exp(weights), features, outcomes, sums := tree.no_sums())
    observed, expected = sums.swapaxes(0, 1)
    finite_diff = (
        log_likelihood(weights + direction / 20)
        - log_likelihood(weights - direction / 20)
    ) * 10
    assert ((observed - expected) * direction).sum() == pytest.approx(
        finite_diff, rel=0.01, abs=0.1
    )


def test_sample_corpus_counts_are_exact_and_model_beats_unigram_baseline(spark):
    rows = [(row["doc_id"], row["text"]) for row in corpora.load_sample_rows()]
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    actual = queries.language_model_scores(spark, data_dir("sf0.01")).toArrow()
    assert_rows_equal(
        collect_rows(actual, *SCORE_COLUMNS), unigram_scores(rows, training_texts)
    )
    assert set(actual["train_tokens"].to_pylist()) == {
        sum(map(len, map(tokenize_text, training_texts)))
    }
    held_out = collect_rows(actual.filter(actual["held_out"]), "score", "base_score")
    assert sum(score > baseline for score, baseline in held_out) > 0.9 * len(held_out)


def test_learns_skip_gram_features_regardless_of_partitioning(spark):
    rng = random.Random(10)
    pairs = [("open", "shut"), ("up", "down")] * 300
    rows = [(f"{first} {rng.choice('abcdef')} {third}",) for first, third in pairs]
    docs = corpora.create_df(spark, rows, "text")
    eval_df = corpora.create_df(spark, [(1, "open new shut"), (2, "open new down")])
    models = (fit_maxent_model(df, n_batches=2) for df in (docs, docs.coalesce(1)))
    scores, coalesced_scores = (
        dict(collect_rows(model.score(eval_df), "doc_id", "score")) for model in models
    )
    assert scores[1] > scores[2] + 0.2
    assert scores == pytest.approx(coalesced_scores, rel=1e-5)


@pytest.mark.parametrize("max_common_words", [10, 10_000])
def test_every_word_is_predicted_from_its_context(spark, max_common_words):
    docs = corpora.create_df(
        spark, [(f"a{n:03} b{n:03}",) for n in range(600)] * 10, "text"
    )
    options = {"max_common_words": max_common_words, "tokens_per_shard": 3_000}
    model = fit_maxent_model(docs, n_batches=1, **options)
    eval_texts = [f"a{n:03} b{n ^ swap:03}" for n in range(600) for swap in (0, 1)]
    scored_df = model.score(corpora.create_df(spark, list(enumerate(eval_texts))))
    scores = np.array(
        [score for _, score in sorted(collect_rows(scored_df, "doc_id", "score"))]
    )
    assert (scores[::2] > scores[1::2] + 0.1).all()


def test_shards_scale_with_corpus_size_but_head_does_not(spark):
    def measure_model_sizes(n_texts: int) -> tuple[int, int]:
        docs = spark.range(n_texts).selectExpr(
            "repeat(concat('a ', id, ' '), 100) AS text"
        )
        options = {"table_bits": 10, "max_common_words": 2, "tokens_per_shard": 10_000}
        model = fit_maxent_model(docs, n_batches=1, **options)
        shard_totals = model.shards.selectExpr(
            "sum(size(words))", "sum(length(weights))"
        ).first()
        assert shard_totals[0] + 2 == model.n_words == n_texts + 2
        return model.head_factors.value.size, shard_totals[1]

    small = measure_model_sizes(200)
    large = measure_model_sizes(1_200)
    # Ten extra shards add ten leaves to the head's softmax tree, which requires one more class.
    assert large == (small[0] + FAN_OUT, pytest.approx(6 * small[1], rel=0.001))


@pytest.mark.parametrize("max_common_words", [0, 100])
def test_scores_and_weight_updates_match_flat_softmax(spark, max_common_words):
    def iter_examples(text: str):
        tokens = ["", "", *tokenize_text(text)]
        for prev2, prev1, word in zip(tokens, tokens[1:], tokens[2:]):
            yield [(1, prev1), (prev1, prev2), (2, prev2)], vocabulary.index(word)

    def predict_proba(features: list) -> np.ndarray:
        unnormalized = smoothed_counts * np.exp(
            sum(weights[feature] for feature in features)
        )
        return unnormalized / unnormalized.sum()

    rng = random.Random(1)
    vocabulary = [*"abc", None, "unknown"]
    phrases = ["a b", "a c c", "b"]
    rows = [(" ".join(rng.choices(phrases, k=rng.randrange(9))),) for _ in range(200)]
    docs = corpora.create_df(spark, rows, "text")
    batched = collect_rows(docs.selectExpr("text", "pmod(xxhash64(text), 3)"))
    counts = Counter(token for (text,) in rows for token in tokenize_text(text))
    smoothed_counts = np.array([counts[word] + 1 for word in vocabulary])
    weights = defaultdict(lambda: np.zeros(5))
    precision = defaultdict(lambda: np.full(5, 12.0))
    for batch in range(3):
        sums = defaultdict(lambda: np.zeros((2, 5)))
        for features, word in chain(
            *(iter_examples(text) for text, batch_id in batched if batch_id == batch)
        ):
            for feature in features:
                sums[feature] += np.eye(5)[word], predict_proba(features)
        for feature, (observed, expected) in sums.items():
            curvature = (observed + expected) / 2
            weights[feature] += (observed - expected) / (
                precision[feature] + 3 * curvature
            )
            precision[feature] += curvature

    eval_rows = list(enumerate(["", "a b a c c", "c unknown b b"]))
    expected = {
        n: sum(math.log10(predict_proba(f)[w]) for f, w in iter_examples(text))
        for n, text in eval_rows
    }
    model = fit_maxent_model(docs, n_batches=3, max_common_words=max_common_words)
    actual = collect_rows(
        model.score(corpora.create_df(spark, eval_rows)), "doc_id", "score"
    )
    assert dict(actual) == pytest.approx(expected, rel=1e-3)


def test_probabilities_of_all_texts_sum_to_one(spark):
    docs = corpora.create_df(
        spark, [("",)] * 200 + [("a",)] * 20 + [("a b",)] * 3, "text"
    )
    model = fit_maxent_model(docs, table_bits=8, n_batches=1, max_common_words=2)
    texts = [
        words for n in range(7) for words in product(["a", "b", "unknown"], repeat=n)
    ]
    scores = model.score(
        corpora.create_df(spark, [(" ".join(words),) for words in texts], "text")
    )
    assert sum(
        10**score for (score,) in collect_rows(scores, "score")
    ) == pytest.approx(1, abs=1e-5)


def test_handles_edge_case_rows_rare_words_and_conflicting_columns(spark):
    rows = [*enumerate(corpora.EDGE_CASE_TEXTS), *[(None, "one again and again")] * 2]
    docs = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows), "score rare row_id found n"
    )
    model = fit_maxent_model(docs.filter("doc_id > 0"), n_batches=1, max_common_words=1)
    actual = model.score(docs).toArrow()
    assert_rows_equal(
        collect_rows(actual, *SCORE_COLUMNS),
        unigram_scores(rows, corpora.EDGE_CASE_TEXTS[1:]),
    )
    assert all(-math.inf < score < 0 for score in actual["score"].to_pylist())
    assert set(collect_rows(actual, "rare", "row_id", "a.b")) == {
        ("rare", "row_id", "a.b")
    }
    assert model.score(docs.limit(0)).isEmpty()


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    docs = corpora.create_df(spark, [(1, "two words")])
    model = fit_maxent_model(docs.limit(0), n_batches=1)
    assert collect_rows(model.score(docs)) == [(1, 3, 0, 0.0, 0.0)]
