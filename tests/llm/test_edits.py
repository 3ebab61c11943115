"""Tests for the report that compares each document with an edited version."""

import hashlib

import numpy as np
import pytest

from plumbline.llm import queries
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpora
from tests.llm.test_fingerprints import reference_fingerprint


def run_edited_fingerprints(spark, folder, rows: list[tuple]):
    docs_df = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows), "next edited own n_chars"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    return queries.edited_fingerprints(spark, str(folder))


def reference_similarity(*texts: str) -> float:
    a, b = (
        np.frombuffer(reference_fingerprint(text), "<i4").astype(float)
        for text in texts
    )
    return 1.0 if (a == b).all() else max(a @ b / max(np.sqrt(a @ a * (b @ b)), 1), 0.0)


@pytest.mark.parametrize("n_docs", [0, 1, 2, 1_016])
def test_edit_replaces_suffix_with_prefix_of_next_document(spark, tmp_path, n_docs):
    texts = [
        *(row["text"] for row in corpora.load_sample_rows()),
        *corpora.EDGE_CASE_TEXTS * 2,
    ][:n_docs]
    ids = [(i - 500) ** 5 for i in range(n_docs)]
    result = (
        run_edited_fingerprints(spark, tmp_path, list(zip(ids, texts)))
        .toArrow()
        .sort_by("doc_id")
    )

    texts = [text or "" for text in texts]
    next_texts = texts[1:] + texts[:1]
    edited_texts = [
        a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(texts, next_texts)
    ]
    digests = [
        hashlib.sha256(edited_text.encode()).hexdigest() for edited_text in edited_texts
    ]
    expected = list(zip(ids, map(len, texts), digests))
    assert collect_rows(result, "doc_id", "n_chars", "edited_sha256") == expected

    fingerprints = (
        result["fingerprint"].to_pylist() + result["edited_fingerprint"].to_pylist()
    )
    assert len(set(zip(texts + edited_texts, fingerprints))) == len(
        set(texts + edited_texts)
    )
    near_edited, near_next = (
        result[name].to_numpy() for name in ("near_edited", "near_next")
    )
    assert all(0 <= similarity <= 1 for similarity in [*near_edited, *near_next])
    assert n_docs < 100 or near_edited.mean() > 0.5 > 0.05 > near_next.mean()

    expected_fingerprints = (
        reference_fingerprint(text, queries.REPORTED_LANES).hex()
        for text in texts[-30:]
    )
    expected_similarities = (
        map(reference_similarity, texts[-30:], others[-30:])
        for others in (edited_texts, next_texts)
    )
    actual = collect_rows(result, "fingerprint", "near_edited", "near_next")[-30:]
    assert_rows_equal(actual, list(zip(expected_fingerprints, *expected_similarities)))


def test_null_ids_sort_first_and_duplicate_ids_sort_by_text(spark, tmp_path):
    rows = [(1, "cccc"), (None, "aaaa"), (1, "bbbb"), (1, "bbbb"), (2, "dddd")]
    edited_rows = [(None, "aaab"), (1, "bbbb"), (1, "bbbc"), (1, "cccd"), (2, "ddda")]
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in edited_rows
    ]
    assert_rows_equal(
        collect_rows(
            run_edited_fingerprints(spark, tmp_path, rows), "doc_id", "edited_sha256"
        ),
        expected,
    )
