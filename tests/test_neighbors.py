"""Tests for the pivot-pruned top-k similarity join against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest

from plumbline.functions.vectors import from_matrix
from plumbline.operators.research.neighbors import NearestNeighbors
from tests.comparison import assert_rows_equal, collect_rows


def assert_matches_brute_force(
    spark, points: np.ndarray, k: int = 5, **options
) -> NearestNeighbors:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    # These ID prefixes sort differently by code point than by UTF-16 code unit.
    ids = [f"{'Ａ📈b'[i % 3]}{i}" for i in range(len(unit_vectors))]
    expected = []
    for benchmark_id, similarities in zip(ids, unit_vectors @ unit_vectors.T):
        candidates = sorted(zip(-similarities.round(10), ids, similarities.tolist()))
        top_k = [
            candidate[1:]
            for candidate in candidates[: k + 1]
            if candidate[1] != benchmark_id
        ][:k]
        expected += [
            (benchmark_id, rank, *neighbor) for rank, neighbor in enumerate(top_k, 1)
        ]

    vectors_df = spark.createDataFrame(
        pa.table({"benchmark_id": ids, "vector": from_matrix(unit_vectors)})
    )
    knn = NearestNeighbors(vectors_df, k, **options)
    assert_rows_equal(collect_rows(knn.neighbors()), expected)
    return knn


def test_prunes_most_pairs_for_clustered_series(spark):
    rng = np.random.default_rng(1)
    centers = np.repeat(rng.standard_normal((12, 40)), 125, axis=0)
    outliers = rng.standard_normal((10, 40))
    points = np.vstack([centers + 0.3 * rng.standard_normal(centers.shape), outliers])
    assert assert_matches_brute_force(spark, points, block_size=50).pruned_share() > 0.8


def test_prunes_noisy_series_with_shared_market_factor(spark):
    rng = np.random.default_rng(3)
    market_factor = rng.standard_normal(252)
    class_factors = rng.standard_normal((8, 252))
    systematic = 0.5 * market_factor + 0.7 * np.repeat(class_factors, 100, axis=0)
    points = systematic + 0.5 * rng.standard_normal(systematic.shape)
    assert assert_matches_brute_force(spark, points).pruned_share() > 0.7


@pytest.mark.parametrize("width", [2, 3, 30])
def test_finds_exact_neighbors_for_random_series(spark, monkeypatch, width):
    monkeypatch.setattr(
        "plumbline.operators.research.neighbors._VISITORS_PER_TILE", 100
    )
    points = np.random.default_rng(width).standard_normal((600, width))
    assert_matches_brute_force(spark, points, k=7, block_size=20)


def test_duplicate_series_scale_linearly_and_break_ties_by_id(spark):
    points = np.random.default_rng(2).standard_normal((30, 8))
    knn = assert_matches_brute_force(
        spark, np.vstack([points, np.tile(points[0], (1_000, 1))])
    )
    assert knn.pruned_share() > 0.96


@pytest.mark.parametrize(
    "points", [[[1, 0]], [[1, 0], [-1, 0]], [[1, 0], [-1, 0], [0, 1]]]
)
def test_returns_all_other_series_when_fewer_than_k(spark, points):
    assert_matches_brute_force(spark, np.array(points, float))
