import hashlib
import struct

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull, when

from plumbline.llm.fingerprints import (
    LANES,
    compare_texts,
    update_fingerprints,
    with_fingerprints,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpora


def reference_fingerprint(text: str | None, lanes: int = LANES) -> bytes:
    sums = [0] * lanes
    for paragraph in filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))):
        lane_hashes = struct.unpack(
            f"<{lanes}h", hashlib.shake_128(paragraph).digest(2 * lanes)
        )
        sums = [
            (total + lane_hash) % 2**32 for total, lane_hash in zip(sums, lane_hashes)
        ]
    return struct.pack(f"<{lanes}I", *sums)


def build_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_edge_case_fingerprints_match_reference(spark):
    rows = [
        *enumerate([*corpora.EDGE_CASE_TEXTS, build_paragraphs(range(3_000))]),
        *[(None, "a\na\nb")] * 2,
    ]
    docs_df = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows), "fingerprint c1"
    )
    assert_rows_equal(
        collect_rows(
            with_fingerprints(docs_df, lanes=16), "doc_id", "fingerprint", "c1"
        ),
        [(doc_id, reference_fingerprint(text, 16), "c1") for doc_id, text in rows],
    )
    assert with_fingerprints(docs_df.limit(0)).isEmpty()


def test_incremental_update_matches_full_recompute(spark):
    rows = [
        ("a\nb\nb", "c\nd", "b", "d\nc\nb\na"),
        ("a", None, "a", ""),
        (None, "a", None, "a"),
    ]
    original_df = with_fingerprints(
        corpora.create_df(spark, rows, "text inserted deleted after")
    )
    original_df = original_df.withColumn(
        "fingerprint", when(isnotnull("text"), col("fingerprint"))
    )
    for updated_text, fingerprint in collect_rows(
        update_fingerprints(original_df), "after", "fingerprint"
    ):
        assert fingerprint == reference_fingerprint(updated_text)


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    docs_df = corpora.create_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id text draft",
    )
    result_rows = compare_texts(docs_df, {"draft": "draft"}).orderBy("doc_id").collect()
    for row in result_rows:
        assert (row.fingerprint == row.draft_fingerprint) == (row.near_draft == 1)
    return [row.near_draft for row in result_rows]


def test_similarity_ignores_order_and_whitespace_but_not_duplicates(spark):
    pairs = [("a\nb", " b\r\n\na"), (None, " "), (None, "a"), ("a\nb", "a\nb\nb")]
    *exact_scores, duplicate_score = compute_similarities(spark, pairs)
    assert exact_scores == [1, 1, 0] and 0.9 < duplicate_score < 1


@pytest.mark.parametrize("n_shared", [0, 10, 20, 30])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, n_shared):
    pairs = [
        (
            build_paragraphs(range(start, start + 40)),
            build_paragraphs(range(start + 40 - n_shared, start + 80 - n_shared)),
        )
        for start in range(0, 20_000, 100)
    ]
    errors = np.array(compute_similarities(spark, pairs)) - n_shared / 40
    assert abs(np.median(errors)) < 0.01 and np.sqrt(
        np.mean(errors**2)
    ) < 1.1 / np.sqrt(LANES)
