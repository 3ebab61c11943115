import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import queries
from plumbline.llm.spectrum import Spectrum, rank_one_update
from plumbline.llm.whitening import Whitener, fit_whitener
from tests.comparison import data_dir, collect_rows
from tests.llm import corpora

MAGNITUDES = st.sampled_from(
    [0.0, 1e-17, 1e-12, 1e-7, 1.0, 1 + 1e-15, 1 + 1e-9, 3.0, 1e8]
)


def create_vector_df(spark, vectors: list, n_partitions: int = 3):
    embeddings = pa.array(vectors, pa.list_(pa.float64()))
    table = pa.table(
        {"vec_id": pa.array(range(len(vectors)), pa.int64()), "embedding": embeddings}
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def generate_correlated_vectors(n_rows: int, n_dims: int) -> np.ndarray:
    rng = np.random.default_rng(n_rows)
    return (
        rng.standard_normal((n_rows, n_dims)) @ rng.standard_normal((n_dims, n_dims))
        + 1e6
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(MAGNITUDES, MAGNITUDES, st.sampled_from([-1, 1])),
        min_size=1,
        max_size=12,
    )
)
def test_rank_one_update_is_accurate_for_clustered_eigenvalues_and_tiny_updates(
    entries,
):
    eigenvalues, magnitudes, signs = map(np.array, zip(*sorted(entries)))
    update_vector = magnitudes * signs
    expected = np.diag(eigenvalues) + np.outer(update_vector, update_vector)
    new_eigenvalues, eigenvectors = rank_one_update(
        eigenvalues, np.eye(len(eigenvalues)), update_vector
    )
    assert (np.diff(new_eigenvalues) >= 0).all()
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )
    assert (
        np.abs(eigenvectors * new_eigenvalues @ eigenvectors.T - expected).max()
        <= 1e-13 * expected.max()
    )


@pytest.mark.parametrize("block_rows", [1, 7, 300])
def test_merged_partition_spectra_match_full_dataset(block_rows):
    vectors = generate_correlated_vectors(900, 20)
    merged = Spectrum.empty(20)
    for partition in np.split(vectors, [0, 1, 5, 400]):
        spectrum = Spectrum.empty(20)
        for start in range(0, len(partition), block_rows):
            spectrum = spectrum.with_rows(partition[start : start + block_rows])
        merged = merged.merged(spectrum)
    scatter = 900 * np.cov(vectors, rowvar=False, bias=True)
    assert merged.n == 900 and np.allclose(
        merged.mean, vectors.mean(axis=0), rtol=1e-14
    )
    assert np.allclose(
        merged.axes * merged.values @ merged.axes.T, scatter, rtol=0, atol=1e-5
    )


def expected_report(rows: list[dict]) -> tuple:
    """Return valid ids, deviations, whitened vectors, fit size and explained variance ratios."""
    valid_rows = [
        row
        for row in rows
        if row["embedding"]
        and all(c is not None and math.isfinite(c) for c in row["embedding"])
    ]
    x = np.array(
        [
            [math.floor(64 * c) + 1_000_000 for c in row["embedding"]]
            for row in valid_rows
        ]
    )
    x_unique = np.unique(x, axis=0)
    n, sums = len(x_unique), x_unique.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (x_unique - sums / n).T @ (x_unique - sums / n) / n
    )
    top_indices = np.argsort(-eigenvalues)[:16]
    whitened = (
        (x - sums / n)
        @ eigenvectors[:, top_indices]
        / np.sqrt(eigenvalues[top_indices])
    )
    deviations = ((n * x - sums) ** 2).sum(axis=1)
    return (
        [row["vec_id"] for row in valid_rows],
        deviations,
        whitened,
        n,
        eigenvalues[top_indices] / eigenvalues.sum(),
    )


@pytest.mark.parametrize("with_odd_rows", [False, True])
def test_report_matches_direct_eigendecomposition(spark, tmp_path, with_odd_rows):
    rows = corpora.load_sample_rows("embeddings")
    input_dir = data_dir("sf0.01")
    if with_odd_rows:
        first_vector = rows[0]["embedding"]
        edge_cases = [
            None,
            *([invalid, *first_vector[1:]] for invalid in (None, math.nan, -math.inf)),
            *[first_vector] * 300,
        ]
        rows += [
            {"vec_id": 10_000 + i, "embedding": vector}
            for i, vector in enumerate(edge_cases)
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / "embeddings.parquet")
        input_dir = str(tmp_path)
    ids, deviations, whitened, n, explained = expected_report(rows)

    report_df = queries.whitened_embeddings(spark, input_dir)
    expected_dtypes = [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert [dtype for _, dtype in report_df.dtypes] == expected_dtypes
    table = report_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(-1, 16) for name in table.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == range(1, 17)
    ).all()
    assert (actual["n"] == n).all() and (actual["deviation"].T == deviations).all()
    signs = np.sign((actual["whitened"] * whitened).sum(axis=0))
    assert np.abs(actual["whitened"] - signs * whitened).max() < 1e-8
    assert np.allclose(actual["explained"], explained, rtol=1e-9)
    assert (actual["identity_error"] < 1e-10).all()


def test_fit_is_independent_of_partitioning_and_block_size(spark):
    vectors = generate_correlated_vectors(400, 30).tolist()
    single_partition_fit = fit_whitener(create_vector_df(spark, vectors, 1), 4)
    multi_partition_fit = fit_whitener(
        create_vector_df(spark, vectors, 40), 4, block_rows=1
    )
    assert np.allclose(
        single_partition_fit.components, multi_partition_fit.components, atol=1e-8
    )
    assert np.allclose(
        single_partition_fit.explained, multi_partition_fit.explained, rtol=1e-9
    )


def test_handles_invalid_vectors_tied_eigenvalues_and_conflicting_columns(spark):
    corners = [[a, b, 5.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0)] * 2
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 2.0],
        [math.inf, 0.0, 0.0],
        [0.0] * 5_000,
    ]
    df = corpora.with_conflicting_columns(
        create_vector_df(spark, corners + invalid_vectors), "whitened vector c0"
    )
    whitener = fit_whitener(df, 3)
    assert whitener.n == 8 and whitener.variances == pytest.approx([1, 1])
    assert whitener.identity_error(df) < 1e-12
    actual = sorted(
        collect_rows(whitener.transform(df), "vec_id", "whitened", "vector", "a.b")
    )
    assert [math.hypot(*row[1]) for row in actual[:8]] == pytest.approx(
        [math.sqrt(2)] * 8
    )
    assert [row[1:] for row in actual[8:]] == [(None, "vector", "a.b")] * len(
        invalid_vectors
    )


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 1e6 / 3]] * 7])
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    df = create_vector_df(spark, vectors)
    whitener = fit_whitener(df, 2)
    assert len(whitener.variances) == 0 and whitener.transform(df).count() == len(
        vectors
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("n_old", [0, 1, 300, 500])
def test_incremental_update_of_saved_whitener_matches_full_fit(spark, tmp_path, n_old):
    vectors = generate_correlated_vectors(500, 12)
    vectors[300:] += 5
    old_vectors = vectors[:n_old].tolist()
    new_vectors = [*vectors[n_old:].tolist(), None, [1.0], [math.nan] * 12]
    fitted = fit_whitener(create_vector_df(spark, old_vectors), 3)
    fitted.save(spark, str(tmp_path))
    loaded = Whitener.load(spark, str(tmp_path))
    assert np.array_equal(loaded.components, fitted.components)
    assert all(map(np.array_equal, loaded.spectrum, fitted.spectrum))

    updated = loaded.updated(
        create_vector_df(spark, new_vectors),
        create_vector_df(spark, old_vectors + new_vectors),
        3,
    )
    variances, eigenvectors = np.linalg.eigh(np.cov(vectors, rowvar=False, bias=True))
    assert updated.n == 500 and np.allclose(
        updated.explained, variances[:-4:-1] / variances.sum()
    )
    assert np.allclose(
        np.abs(updated.components.T @ eigenvectors[:, :-4:-1]), np.eye(3)
    )
