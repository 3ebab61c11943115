"""Test models that cannot be expressed in SQL against brute-force NumPy implementations."""

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from plumbline.functions import solvers
from plumbline.operators.panels import build_unit_vectors
from plumbline.operators.research import (
    allocation,
    forecast,
    risk_parity,
    similarity,
    structure,
)
from plumbline.queries import models, research
from plumbline.queries.shared_sql import UNIVERSE
from plumbline.session import reliable_checkpoint
from plumbline.settings import TimingSettings
from tests.builders import AS_OF, day, dates_ending_on, write_tables
from tests.comparison import assert_rows_equal, data_dir, collect_rows, run_sql
from tests.odd_tables import generate_edge_case_tables

RISK_AVERSION_BY_PROFILE = {"low": 2.0, "base": 3.0, "high": 4.0}


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return data_dir("sf0.01")
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


def select(folder: str, query: str) -> pd.DataFrame:
    return run_sql(folder, f"WITH {UNIVERSE} {query}").to_pandas()


def load_aligned_class_returns(folder: str) -> pd.DataFrame:
    long_pdf = select(folder, "SELECT * FROM class_returns")
    return (
        long_pdf.pivot(index="trade_date", columns="asset_class", values="r")
        .dropna()
        .sort_index()
    )


def normalize_returns(wide_pdf: pd.DataFrame) -> pd.DataFrame:
    """Return mean-centred unit vectors, one column per non-constant series with enough observations."""
    wide_pdf = wide_pdf.sort_index().tail(252)
    wide_pdf = wide_pdf.loc[:, (wide_pdf.count() >= 227) & (wide_pdf.nunique() > 1)]
    centred = (wide_pdf - wide_pdf.mean()).fillna(0)
    return centred / np.linalg.norm(centred, axis=0)


def load_plausible_returns(folder: str) -> pd.DataFrame:
    long_pdf = select(folder, "SELECT * FROM local_returns WHERE abs(r) <= 0.3e0")
    return long_pdf.pivot(index="trade_date", columns="benchmark_id", values="r")


def solve_optimal_weights(
    history: pd.DataFrame, risk_aversion: float, budget: float
) -> np.ndarray:
    """Solve the KKT system for the optimal mean-variance weights that sum to `budget`."""
    ones = np.ones((history.shape[1], 1))
    kkt_matrix = np.block(
        [[risk_aversion * 252 * history.cov().to_numpy(), ones], [ones.T, 0]]
    )
    return np.linalg.solve(kkt_matrix, [*(252 * history.mean()), budget])[:-1]


def to_wide_df(matrix: np.ndarray) -> pd.DataFrame:
    names = [f"S{i:03d}" for i in range(matrix.shape[1])]
    return pd.DataFrame(
        matrix, index=dates_ending_on(AS_OF, len(matrix)), columns=names
    )


def to_long_df(spark, wide_pdf: pd.DataFrame, key_col: str = "benchmark_id"):
    long_pdf = (
        wide_pdf.rename_axis("trade_date")
        .reset_index()
        .melt("trade_date", None, key_col, "return")
    )
    return spark.createDataFrame(long_pdf.dropna())


def vectors_of(spark, wide_pdf: pd.DataFrame):
    return build_unit_vectors(to_long_df(spark, wide_pdf), AS_OF)


def test_tilts_satisfy_first_order_conditions(spark, folder):
    history = load_aligned_class_returns(folder)
    expected = [
        (profile, risk_aversion, name, tilt)
        for profile, risk_aversion in RISK_AVERSION_BY_PROFILE.items()
        for name, tilt in zip(
            history, solve_optimal_weights(history, risk_aversion, 0).tolist()
        )
    ]
    for query in (models.saa_tilts, research.monthly_saa_review_run):
        tilts = collect_rows(
            query(spark, folder), "profile", "risk_aversion", "asset_class", "tilt"
        )
        assert_rows_equal(tilts, expected)


def test_daily_run_and_feeds_include_coverage_signal_and_tilt(spark, folder):
    history = load_aligned_class_returns(folder)
    tilts = dict(zip(history, solve_optimal_weights(history, 3, 0).tolist()))
    grid_df = models.factor_timing_grid(spark, folder).where("horizon = 21")
    signals = dict(collect_rows(grid_df, "asset_class", "signal"))
    coverage = collect_rows(research.universe_coverage(spark, folder))
    expected = [(*row, signals.get(row[0]), tilts.get(row[0])) for row in coverage]
    columns = (
        "asset_class",
        "expected",
        "actual",
        "coverage",
        "signal_21",
        "base_tilt",
    )

    daily_result = research.daily_cross_asset_run(spark, folder).toArrow()
    assert_rows_equal(collect_rows(daily_result, *columns), expected)
    assert all(
        alert == (ratio < 0.8)
        for alert, ratio in collect_rows(daily_result, "alert", "coverage")
    )
    assert_rows_equal(
        collect_rows(research.dashboard_feeds(spark, folder), *columns), expected * 5
    )


def test_long_only_weights_match_exhaustive_subset_search(spark, folder):
    history = load_aligned_class_returns(folder)
    subsets = [
        list(subset)
        for size in range(1, history.shape[1] + 1)
        for subset in combinations(history, size)
    ]
    expected = []
    for profile, risk_aversion in RISK_AVERSION_BY_PROFILE.items():
        candidates = [
            pd.Series(solve_optimal_weights(history[subset], risk_aversion, 1), subset)
            for subset in subsets
        ]
        candidates = [
            w.reindex(history.columns).fillna(0) for w in candidates if w.min() >= 0
        ]
        utilities = [
            (history @ w).mean() - risk_aversion / 2 * (history @ w).var()
            for w in candidates
        ]
        best_weights = candidates[np.argmax(utilities)]
        expected += [
            (profile, name, 252 * history[name].mean(), best_weights[name])
            for name in history
        ]
    weights_df = models.saa_long_only_weights(spark, folder).drop("risk_aversion")
    assert_rows_equal(collect_rows(weights_df), expected)


def test_backtest_computes_monthly_tilts_from_trailing_year(spark, folder):
    history = load_aligned_class_returns(folder)
    expected = []
    for month, returns in history.groupby(lambda trade_date: trade_date.replace(day=1)):
        lookback = history[history.index < month].tail(252)
        if len(lookback) == 252:
            monthly_returns = (1 + returns).clip(lower=0).prod() - 1
            for name, tilt in zip(
                history, solve_optimal_weights(lookback, 3, 0).tolist()
            ):
                expected.append(
                    (
                        month,
                        name,
                        tilt,
                        monthly_returns[name],
                        tilt * monthly_returns[name],
                    )
                )
    assert_rows_equal(collect_rows(models.saa_backtest(spark, folder)), expected)


@pytest.mark.parametrize("flaw", ["twin", "blend", "constant", "short", "disjoint"])
def test_allocations_are_null_for_degenerate_inputs(spark, flaw):
    wide_pdf = to_wide_df(
        np.random.default_rng(1).normal(0, 0.01, (3 if flaw == "short" else 40, 3))
    )
    overrides = {
        "twin": wide_pdf["S000"],
        "blend": (wide_pdf["S000"] + wide_pdf["S001"]) / 2,
        "constant": 1e-4,
    }
    wide_pdf["S002"] = overrides.get(flaw, wide_pdf["S002"])
    if flaw == "disjoint":
        wide_pdf.iloc[:20, 0] = wide_pdf.iloc[20:, 1] = np.nan
    returns_df = to_long_df(spark, wide_pdf, "asset_class")
    assert (
        collect_rows(allocation.compute_saa_tilts(returns_df, [AS_OF]), "tilt")
        == [(None,)] * 9
    )
    assert (
        collect_rows(
            allocation.compute_saa_long_only_weights(returns_df, [AS_OF]), "weight"
        )
        == [(None,)] * 9
    )


def test_return_quantiles_are_within_rank_error_bound(spark, folder):
    returns_by_group = select(
        folder,
        "SELECT asset_class, year(trade_date) AS year, list(r ORDER BY r) AS pool "
        "FROM member_returns JOIN members USING (benchmark_id) GROUP BY ALL",
    ).set_index(["asset_class", "year"])["pool"]
    rows = models.return_quantiles(spark, folder).collect()
    assert len(rows) == len(returns_by_group)
    for row in rows:
        returns = returns_by_group[row.asset_class, row.year]
        assert (row.n_obs, row.min_return, row.max_return) == (
            len(returns),
            returns[0],
            returns[-1],
        )
        for percentile in (1, 5, 50, 95, 99):
            ranks = np.flatnonzero(returns == row[f"p{percentile:02d}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(returns)).min()
                <= 0.001 * len(returns) + 1
            )


def test_risk_factors_match_leading_eigenvectors(spark, folder):
    vectors = normalize_returns(load_plausible_returns(folder))
    eigvals, eigvecs = np.linalg.eigh(vectors.T @ vectors)
    expected = []
    for factor in (1, 2, 3):
        loadings = (
            eigvecs[:, -factor]
            * np.sqrt(eigvals[-factor])
            * np.sign(eigvecs[:, -factor].sum())
        )
        variance_ratio = eigvals[-factor] / len(eigvals)
        expected += [
            (factor, name, loading, variance_ratio)
            for name, loading in zip(vectors, loadings)
        ]
    assert_rows_equal(
        collect_rows(models.statistical_risk_factors(spark, folder)), expected
    )


def test_zero_variance_factors_are_excluded(spark):
    series = np.random.default_rng(2).normal(0, 0.01, 252)
    vectors_df = vectors_of(spark, to_wide_df(np.column_stack([series, 2 * series])))
    expected = [(1, "S000", 1.0, 1.0), (1, "S001", 1.0, 1.0)]
    assert_rows_equal(
        collect_rows(structure.statistical_risk_factors(vectors_df)), expected
    )


def test_peer_groups_converge_and_are_deterministic(spark, folder):
    vectors = normalize_returns(load_plausible_returns(folder)).T
    result = models.benchmark_peer_groups(spark, folder).toArrow()
    groups = result.to_pandas().set_index("benchmark_id").loc[vectors.index]
    centroids = vectors.groupby(groups["peer_group"]).mean()
    distances = centroids.apply(
        lambda centroid: ((vectors - centroid) ** 2).sum(axis=1), axis=1
    ).T
    assert len(result) == len(vectors) and len(centroids) == 6
    assert np.allclose(distances.min(axis=1), groups["distance"], atol=1e-12)
    assert all(
        name == min(members.index) for name, members in groups.groupby("peer_group")
    )
    assert_rows_equal(
        collect_rows(models.benchmark_peer_groups(spark, folder)), collect_rows(result)
    )


def test_one_peer_group_per_distinct_vector_when_fewer_than_k(spark):
    series = np.random.default_rng(3).normal(0, 0.01, (252, 2))
    vectors_df = vectors_of(spark, to_wide_df(series[:, [0, 1] * 4]))
    expected = [(f"S00{i}", f"S00{i % 2}", 0.0) for i in range(8)]
    assert_rows_equal(
        collect_rows(structure.benchmark_peer_groups(vectors_df)), expected
    )


def test_empty_clusters_are_reseeded(spark):
    rng = np.random.default_rng(9)
    series = rng.normal(0, 0.01, (252, 3))[:, [0, 1, 2] * 4] + rng.normal(
        0, 0.001, (252, 12)
    )
    # Two clusters start empty: no vector is nearest to the second centroid, and the third is missing.
    centroids = [[0.0] * 252, [9.0] * 252]
    vectors_df = reliable_checkpoint(vectors_of(spark, to_wide_df(series)))
    result_df = structure.with_converged_clusters(vectors_df, centroids, 3)
    clusters = [
        cluster
        for _, cluster in sorted(collect_rows(result_df, "benchmark_id", "cluster"))
    ]
    assert clusters == clusters[:3] * 4 and len(set(clusters)) == 3


def test_peer_groups_converge_when_initial_iteration_limit_is_reached(
    spark, monkeypatch
):
    monkeypatch.setattr(structure, "_FIRST_PASSES", 1)
    rng = np.random.default_rng(10)
    wide_pdf = to_wide_df(rng.normal(0, 0.01, (252, 2)) @ rng.normal(0, 1, (2, 40)))
    groups = structure.benchmark_peer_groups(
        vectors_of(spark, wide_pdf), n_groups=4
    ).toPandas()
    vectors = normalize_returns(wide_pdf).T
    groups = groups.set_index("benchmark_id").sort_index()
    centroids = vectors.groupby(groups["peer_group"]).mean().to_numpy()
    min_distances = (
        ((vectors.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert len(centroids) == 4 and np.allclose(min_distances, groups["distance"])


def find_correlated_pairs(vectors: pd.DataFrame) -> list[tuple]:
    correlations = (vectors.T @ vectors).to_dict()
    pairs = combinations(sorted(vectors), 2)
    return [(a, b, correlations[a][b]) for a, b in pairs if correlations[a][b] >= 0.95]


def test_finds_all_near_duplicates(spark, folder):
    expected = find_correlated_pairs(normalize_returns(load_plausible_returns(folder)))
    assert_rows_equal(
        collect_rows(models.near_duplicate_benchmarks(spark, folder)), expected
    )


def test_finds_near_duplicates_with_long_hashes_and_skewed_bucket(spark):
    rng = np.random.default_rng(4)
    base_series = rng.normal(0, 0.01, (252, 41))
    duplicated_series = base_series[:, [*range(40), *range(40), *[40] * 40]]
    wide_pdf = to_wide_df(
        duplicated_series + rng.normal(0, 0.0022, duplicated_series.shape)
    )
    result_df = similarity.find_near_duplicate_benchmarks(
        vectors_of(spark, wide_pdf), bucket_size=2, block_size=8, miss_rate=1e-6
    )
    expected = find_correlated_pairs(normalize_returns(wide_pdf))
    assert len(expected) > 100
    assert_rows_equal(collect_rows(result_df), expected)


def test_correlations_are_independent_of_block_size(spark):
    rng = np.random.default_rng(5)
    wide_pdf = to_wide_df(rng.normal(0, 0.01, (252, 12)))
    wide_pdf = wide_pdf.mask(rng.random(wide_pdf.shape) < 0.04)
    # One series is constant except on a single date, which is missing from another series.
    wide_pdf["S000"] = 1e-4
    wide_pdf.iloc[7, :3] = [0.2, np.nan, 0.01]
    expected = []
    for a, b in combinations(wide_pdf, 2):
        overlap = wide_pdf[[a, b]].dropna()
        correlation = (
            overlap[a].corr(overlap[b]) if overlap.nunique().min() > 1 else None
        )
        expected.append((a, b, len(overlap), correlation))
    # With the later as-of date, the initial scan of recent weeks returns too few dates.
    for as_of, block_size in [(AS_OF, 2), (day("2026-09-01"), 100)]:
        result_df = similarity.compute_correlations(
            to_long_df(spark, wide_pdf), as_of, block_size=block_size
        )
        assert_rows_equal(collect_rows(result_df), expected)

    pairs_df = spark.createDataFrame(
        [row[:2] for row in expected[:15]], result_df.columns[:2]
    )
    pair_correlations_df = similarity.compute_pair_correlations(
        to_long_df(spark, wide_pdf), pairs_df, AS_OF
    )
    assert_rows_equal(collect_rows(pair_correlations_df), expected[:15])


def assert_risk_parity(
    result_df, wide_pdf: pd.DataFrame, expected_members: dict[str, set]
) -> None:
    centred = (wide_pdf - wide_pdf.mean()).fillna(0)
    groups = dict(
        list(result_df.toPandas().set_index("benchmark_id").groupby("asset_class"))
    )
    assert {
        name: set(group.index) for name, group in groups.items()
    } == expected_members
    for group in groups.values():
        portfolio_returns = centred[group.index] @ group["weight"]
        risk_shares = (
            group["weight"]
            * (portfolio_returns @ centred[group.index])
            / (portfolio_returns @ portfolio_returns)
        )
        assert group["weight"].min() > 0 and group["weight"].sum() == pytest.approx(1)
        assert np.allclose(
            [risk_shares, group["risk_share"]], 1 / len(group), rtol=1e-8, atol=0
        )


def test_risk_parity_equalizes_risk_shares(spark, folder):
    wide_pdf = load_plausible_returns(folder).sort_index().tail(252)
    members_pdf = select(folder, "SELECT * FROM members")
    members_pdf = members_pdf[
        members_pdf["benchmark_id"].isin(normalize_returns(wide_pdf).columns)
    ]
    expected_members = (
        members_pdf.groupby("asset_class")["benchmark_id"].agg(set).to_dict()
    )
    assert_risk_parity(
        models.risk_parity_weights(spark, folder), wide_pdf, expected_members
    )


@pytest.mark.parametrize("members_per_task", [1000, 10])
def test_risk_parity_with_more_members_than_dates(spark, table, members_per_task):
    rng = np.random.default_rng(6)
    betas = np.append(rng.uniform(0.5, 1.5, 279), -1)
    wide_pdf = to_wide_df(
        rng.normal(0, 0.01, (252, 1)) * betas + rng.normal(0, 0.01, (252, 280))
    )
    universe_df = table(
        "benchmark_universe",
        "asset_class benchmark_id",
        *(("x", name) for name in wide_pdf),
    )
    vectors_df = vectors_of(spark, wide_pdf)
    result_df = risk_parity.compute_risk_parity_weights(
        vectors_df, universe_df, members_per_task
    )
    assert_risk_parity(result_df, wide_pdf, {"x": set(wide_pdf)})


def test_risk_parity_raises_when_solver_does_not_converge(monkeypatch):
    vectors = normalize_returns(
        to_wide_df(np.random.default_rng(11).normal(0, 0.01, (252, 100)))
    ).T
    solve = partial(
        solvers.solve_risk_parity_direction,
        partial(solvers.risk_parity_terms, vectors.to_numpy()),
    )
    assert solve(*vectors.shape) is not None
    monkeypatch.setattr(solvers, "_MAX_NEWTON_STEPS", 0)
    with pytest.raises(ArithmeticError, match="did not settle"):
        solve(*vectors.shape)


def test_risk_parity_is_null_for_perfectly_hedged_members(spark, table):
    series = np.random.default_rng(7).normal(0, 0.01, (252, 2))
    wide_pdf = to_wide_df(np.column_stack([series, -2 * series[:, 0]]))
    universe_rows = [("hedged", name) for name in wide_pdf] + [("alone", "S001")]
    universe_df = table(
        "benchmark_universe", "asset_class benchmark_id", *universe_rows
    )
    result_df = risk_parity.compute_risk_parity_weights(
        vectors_of(spark, wide_pdf), universe_df
    )
    expected = [("hedged", name, None, None) for name in wide_pdf] + [
        ("alone", "S001", 1.0, 1.0)
    ]
    assert_rows_equal(collect_rows(result_df), expected)


@pytest.fixture(scope="module")
def trending() -> pd.DataFrame:
    """Generate series that each have a constant drift, so past returns predict future returns."""
    rng = np.random.default_rng(8)
    return to_wide_df(rng.normal(np.linspace(-0.002, 0.002, 8), 0.005, (720, 8)))


def forward_returns(wide_pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    index_level = (1 + wide_pdf).cumprod()
    return (index_level.shift(-horizon) / index_level - 1).iloc[251:].dropna()


def test_forecast_recovers_synthetic_signal(spark, trending):
    settings = TimingSettings(horizons=(21, 63, 252))
    result_pdf = forecast.forecast_factor_timing(
        to_long_df(spark, trending), settings
    ).toPandas()
    assert len(result_pdf) == 24 and set(result_pdf["feature_date"]) == {AS_OF}
    for horizon, group in result_pdf.sort_values("benchmark_id").groupby("horizon"):
        labels = forward_returns(trending, horizon).to_numpy()
        assert set(group["n_train"]) == {labels.size}
        assert np.allclose(group["baseline_rmse"], labels.std())
        assert (group["train_rmse"] < group["baseline_rmse"]).all()
        assert np.corrcoef(group["prediction"], range(8))[0, 1] > 0.8


def test_forecast_is_null_with_insufficient_training_data(spark, trending):
    result_df = forecast.forecast_factor_timing(
        to_long_df(spark, trending.iloc[-500:, :1])
    )
    columns = ("horizon", "n_train", "baseline_rmse", "prediction", "train_rmse")
    expected = [
        (horizon, max(249 - horizon, 0), None, None, None) for horizon in (21, 63, 252)
    ]
    assert_rows_equal(collect_rows(result_df, *columns), expected)


def test_walk_forward_predicts_held_out_returns_without_lookahead_bias(spark, trending):
    def run_walk_forward(wide_pdf: pd.DataFrame, num_partitions: int) -> pd.DataFrame:
        returns_df = to_long_df(spark, wide_pdf).repartition(num_partitions)
        result_pdf = forecast.run_factor_timing_walk_forward(
            returns_df, 2025
        ).toPandas()
        return result_pdf.set_index(["trade_date", "benchmark_id"]).sort_index()

    result_pdf = run_walk_forward(trending, 1)
    labels = forward_returns(trending, 21)
    assert np.allclose(
        result_pdf["actual"], labels[labels.index >= day("2025-01-01")].stack()
    )
    assert (
        result_pdf["n_train"].iloc[0] == labels[labels.index < day("2024-12-11")].size
    )
    assert result_pdf["prediction"].corr(result_pdf["actual"]) > 0.6

    perturbed_pdf = trending.copy()
    perturbed_pdf[perturbed_pdf.index > day("2025-08-15")] *= -1
    up_to_cutoff = slice(None, day("2025-08-15"))
    assert np.allclose(
        run_walk_forward(perturbed_pdf, 5).loc[up_to_cutoff, "prediction"],
        result_pdf.loc[up_to_cutoff, "prediction"],
    )
