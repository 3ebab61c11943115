import random

import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm import queries
from plumbline.llm.edit_distance import LineMatcher
from plumbline.llm.line_dedup import deduplicate_lines
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpora


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Check the Levenshtein distance by recursively trying each edit at the first mismatch."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    pos = next((pos for pos, pair in enumerate(zip(a, b)) if pair[0] != pair[1]), None)
    steps = (1, 1), (0, 1), (1, 0)
    return pos is None or any(
        is_within_edit_distance(a[pos + i :], b[pos + j :], max_edits - 1)
        for i, j in steps
    )


def expected_rows(texts: list, max_edits: int, min_chars: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        exact_dups = []
        near_dups = []
        for line_idx, line in enumerate(lines):
            candidates = (
                prev for prev in seen if min(len(prev), len(line)) >= min_chars
            )
            if not line.strip(" \t\r\v\f"):
                kept_lines.append(line)
                continue
            if line in seen:
                exact_dups.append(line_idx)
            elif any(
                is_within_edit_distance(line, prev, max_edits) for prev in candidates
            ):
                near_dups.append(line_idx)
            else:
                kept_lines.append(line)
            seen.add(line)
        rows.append(
            (doc_id, text and "\n".join(kept_lines), len(lines), exact_dups, near_dups)
        )
    return rows


@pytest.mark.parametrize("max_edits", [0, 1, 3, 4, 8])
def test_near_duplicate_lines_share_a_signature_and_pass_verification(max_edits):
    rng, pairs = random.Random(max_edits), []
    for _ in range(400 if max_edits < 8 else 40):
        alphabet = "abé😀"[: rng.randint(2, 4)]
        base = rng.choices(alphabet, k=rng.randint(3 * max_edits + 4, 110))
        edited = corpora.apply_random_edits(
            rng, base, rng.randint(0, max_edits + 3), list("abé")
        )
        pairs.append(("".join(base), "".join(edited)))
    matcher = LineMatcher(
        pa.array([line for pair in pairs for line in pair]), max_edits
    )
    expected = [is_within_edit_distance(*pair, max_edits) for pair in pairs]
    left_indices = 2 * np.arange(len(pairs))
    assert matcher.are_close(left_indices, left_indices + 1).tolist() == expected

    keys, is_index_key = matcher.signatures(range(-max_edits, max_edits + 1))
    for left in left_indices[expected]:
        assert set(keys[left]) & set(keys[left + 1, is_index_key])


@pytest.mark.parametrize("block_chars", [2_000, 500_000])
def test_removed_lines_match_brute_force(spark, block_chars):
    rng = random.Random(3)
    bases = [
        list(" ".join(corpora.generate_random_words(rng, count)))
        for count in (2, 3, 6, 20)
    ]
    lines = ["", " \r"] * 5 + [
        f"{'-' * 30} {word}" for word in corpora.generate_random_words(rng, 60)
    ]
    for base in bases * 50:
        lines.append(
            "".join(
                corpora.apply_random_edits(rng, base, rng.randint(0, 5), list("aé😀"))
            )
        )
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(90)]
    texts += [*corpora.EDGE_CASE_TEXTS, "x" * 30_000 + "y" + "x" * 40_001]
    docs = corpora.create_df(spark, list(enumerate(texts)))
    actual = deduplicate_lines(docs, max_edits=3, min_chars=12, block_chars=block_chars)
    assert_rows_equal(collect_rows(actual), expected_rows(texts, 3, 12))


def test_shorter_lines_are_allowed_fewer_edits(spark, tmp_path):
    # These lines and their corrupted variants are synthetic test data.
    rng, lines = random.Random(5), [
        "Are, is anwh reenen.",
        "Are. Is anwh reenen.",
        "No.",
        "Yes.",
    ]
    for length in [*range(7, 35)] * 12:
        base = rng.choices("abcdé😀", k=length)
        lines += map(
            "".join,
            (
                base,
                corpora.apply_random_edits(rng, base, rng.randint(1, 4), list("xy")),
            ),
        )
    lines = list(dict.fromkeys(lines))
    expected = [
        i
        for i, line in enumerate(lines)
        if any(
            is_within_edit_distance(line, prev, min(len(line), len(prev), 30) // 10)
            for prev in lines[:i]
        )
    ]
    corpora.create_df(spark, list(enumerate(lines))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.deduplicated_lines(spark, str(tmp_path))
    assert sorted(row.doc_id for row in actual.collect() if row.near_lines) == expected
    assert 1 in expected and 3 not in expected


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(1, "a\nb\nb"), (1, "a\nb\nb"), (None, "a"), (2, "b")]
    docs = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows), "owner split id n_lines"
    )
    actual = collect_rows(
        deduplicate_lines(docs), "doc_id", "text", "n_lines", "owner", "a.b"
    )
    expected = [(1, "b", 3), (1, "b", 3), (None, "a", 1), (2, "", 1)]
    assert_rows_equal(actual, [(*row, "owner", "a.b") for row in expected])


def test_empty_input_returns_empty_output(spark):
    assert deduplicate_lines(corpora.create_df(spark, [])).isEmpty()
