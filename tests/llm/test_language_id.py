import math
import random
import string
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import regex

from plumbline.llm import queries
from plumbline.llm.language_id import fit_language_identifier
from tests.comparison import assert_rows_equal, data_dir, collect_rows
from tests.llm import corpora

ALPHABET_SIZE = 1 << 17


def extract_ngrams(text: str, order: int) -> list[str]:
    padded_words = (
        f"{' ' * (order - 1)}{word} " for word in regex.findall(r"\pL+", text.lower())
    )
    return [
        word[start : start + order]
        for word in padded_words
        for start in range(len(word) - order + 1)
    ]


def kneser_ney(counts: Counter, ngram: str) -> float:
    """Return the n-gram's probability using the standard interpolated Kneser-Ney recursion."""
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = kneser_ney(Counter(gram[1:] for gram in counts), ngram[1:])
    context_counts = [
        count for gram, count in counts.items() if gram[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    discounted_count = max(counts[ngram] - discount, 0)
    return (
        (discounted_count + discount * len(context_counts) * lower_order_prob)
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


@pytest.fixture(scope="module")
def two_languages():
    rng = random.Random(8)
    alphabets = [("x", "abcÉé,"), ("y", "bcdeß1")] * 15
    return [
        (lang, " ".join(corpora.generate_random_words(rng, 4, alphabet)))
        for lang, alphabet in alphabets
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(queries.read_table(spark, data_dir("sf0.01")))


def test_cross_entropies_match_reference_model(spark, two_languages):
    classifier = fit_language_identifier(
        corpora.create_df(spark, two_languages, "lang text"), order=3
    )
    counts = {"x": Counter(), "y": Counter()}
    for lang, text in two_languages:
        counts[lang].update(extract_ngrams(text, 3))
    expected = []
    for text in ["Abé, cab!", "deß 1 bed", "zz top", "b"]:
        ngrams = extract_ngrams(text, 3)
        likelihoods = {
            lang: math.prod(kneser_ney(counts[lang], ngram) for ngram in ngrams)
            for lang in "xy"
        }
        best_lang = max(likelihoods, key=likelihoods.get)
        cross_entropy = -math.log2(likelihoods[best_lang]) / len(ngrams)
        expected.append(
            (
                text,
                best_lang,
                likelihoods[best_lang] / sum(likelihoods.values()),
                cross_entropy,
            )
        )
    result_df = classifier.identify(corpora.create_df(spark, expected, "text"))
    assert_rows_equal(
        collect_rows(result_df, "text", "lang_pred", "score", "cross_entropy"), expected
    )


def test_pruned_model_respects_size_limit_and_sums_to_one(spark, two_languages):
    docs_df = corpora.create_df(spark, two_languages, "lang text")
    models = fit_language_identifier(docs_df, order=3, max_ngrams=60).models
    assert sum(len(model.shares.hashes) for model in models.values()) <= 60
    ngrams = np.tile(np.array([ord(" "), ord("b"), 0], np.uint32), (ALPHABET_SIZE, 1))
    ngrams[:, 2] = np.arange(1, ALPHABET_SIZE + 1)
    assert np.exp2(-models["x"].bits(ngrams)).sum() == pytest.approx(1)


def test_models_exceeding_task_memory_match_in_memory_results(spark, two_languages):
    docs_df = corpora.create_df(
        spark, [*two_languages, ("small", "где еж")], "lang text"
    )
    texts = [*corpora.EDGE_CASE_TEXTS, "еж", "еж", *(text for _, text in two_languages)]
    input_df = corpora.create_df(spark, list(enumerate(texts)))
    input_df = corpora.with_conflicting_columns(input_df, "row row_id bits score")
    in_memory_classifier, stored_classifier = (
        fit_language_identifier(docs_df, max_held_ngrams=n) for n in (10_000, 60)
    )
    result = stored_classifier.identify(input_df).toArrow()
    assert_rows_equal(
        collect_rows(result), collect_rows(in_memory_classifier.identify(input_df))
    )
    assert ("еж", "small") in collect_rows(result, "text", "lang_pred")


def test_held_out_documents_are_identified_and_accepted(spark):
    labels = {row["doc_id"]: row["lang"] for row in corpora.load_sample_rows()}
    predictions = (
        queries.document_languages(spark, data_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert sorted(row.doc_id for row in predictions) == held_out_ids
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) >= 0.98
    assert np.mean([row.rejected for row in predictions]) <= 0.01
    assert all(0 <= row.score <= 1 for row in predictions)


def test_unknown_languages_are_rejected(spark, identifier):
    rng = random.Random(9)
    alphabets = "абвгдежз", string.ascii_lowercase, "漢字かなカナ"
    rows = [
        (" ".join(corpora.generate_random_words(rng, 80, alphabet)),)
        for alphabet in alphabets
    ]
    predictions = identifier.identify(corpora.create_df(spark, rows, "text")).collect()
    assert all(
        row.rejected and row.lang_pred in identifier.models for row in predictions
    )


def test_accepts_rare_language_and_rejects_random_text(spark):
    rng = random.Random(14)
    alphabets = ["абвгдежз", string.ascii_lowercase, "漢字かなカナ", "αβγδε"] * 10
    noise_rows = [
        (None, " ".join(corpora.generate_random_words(rng, 80, alphabet)))
        for alphabet in alphabets
    ]
    rare_row = ("it", "una sola frase scritta in una lingua che nessun altro testo usa")
    rows = [(row["lang"], row["text"]) for row in corpora.load_sample_rows()]
    classifier = fit_language_identifier(
        corpora.create_df(spark, [*rows, rare_row], "lang text")
    )
    assert collect_rows(
        classifier.accepted(
            corpora.create_df(spark, [*noise_rows, rare_row], "lang text")
        )
    ) == [rare_row]


def test_ties_are_broken_alphabetically(spark):
    docs_df = corpora.create_df(
        spark, [("b", "same words"), ("a", "same words")], "lang text"
    )
    result_df = fit_language_identifier(docs_df).identify(docs_df)
    assert collect_rows(result_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_excluded_language_is_mostly_rejected(spark):
    docs_df = queries.read_table(spark, data_dir("sf0.1"))
    classifier = fit_language_identifier(docs_df)
    assert classifier.accepted(docs_df).count() >= 0.999 * docs_df.count()
    for lang in classifier.models:
        other_models = {
            name: model for name, model in classifier.models.items() if name != lang
        }
        excluded_df = docs_df.filter(docs_df["lang"] == lang)
        assert (
            replace(classifier, models=other_models).accepted(excluded_df).count()
            <= 0.11 * excluded_df.count()
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark, identifier):
    sample_text = corpora.load_sample_rows()[0]["text"]
    rows = [
        *enumerate([*corpora.EDGE_CASE_TEXTS, "12 … 😀 ́"]),
        *[(None, sample_text)] * 2,
    ]
    docs_df = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows), "score rejected lang c0"
    )
    for row in identifier.identify(docs_df).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter
        assert has_letter or row.rejected
    null_id_df = docs_df.filter("doc_id IS NULL")
    assert collect_rows(identifier.accepted(null_id_df)) == collect_rows(null_id_df)
    assert identifier.identify(docs_df.limit(0)).isEmpty()


def test_predicts_undetermined_without_labeled_training_text(spark):
    docs_df = corpora.create_df(
        spark, [(None, "words"), ("x", None), ("x", "12")], "lang text"
    )
    actual = collect_rows(
        fit_language_identifier(docs_df).identify(docs_df),
        "text",
        "lang_pred",
        "rejected",
    )
    assert_rows_equal(
        actual, [("words", "und", False), (None, "und", True), ("12", "und", True)]
    )
