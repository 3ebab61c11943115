"""Tests for bounded allocation proposals against a brute-force search over active constraint sets."""

import json
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.functions.solvers import bounded_tilts
from plumbline.plans.allocation_proposals import feed_file, run_saa_proposals
from plumbline.queries import models
from plumbline.queries.shared_sql import UNIVERSE, number
from plumbline.settings import AllocationSettings
from plumbline.sources.warehouse import Warehouse
from tests.builders import AS_OF, write_tables
from tests.comparison import assert_rows_equal, data_dir, collect_rows, run_sql
from tests.odd_tables import generate_edge_case_tables

BASE_ALLOCATIONS_SQL = f"""
    SELECT DISTINCT base_saa_id, asset_class, coalesce({number("base_weight")}, 0) AS base,
           least(coalesce({number("min_weight")}, 0), base) - base AS least_tilt,
           greatest(coalesce({number("max_weight")}, 1), base) - base AS most_tilt
    FROM saa_base_weights WHERE effective_date <= DATE '{AS_OF}'
    QUALIFY rank() OVER (PARTITION BY base_saa_id ORDER BY effective_date DESC) = 1
"""


def brute_force_tilts(mean, penalty, lower, upper) -> np.ndarray:
    size = len(mean)
    candidates = [np.zeros(len(mean))]
    for active_bounds in product(*((None, *bounds) for bounds in zip(lower, upper))):
        if None in active_bounds:
            kkt_matrix = np.block([[penalty, np.ones((size, 1))], [np.ones(size), 0]])
            rhs = np.append(mean, 0)
            for i in (i for i, bound in enumerate(active_bounds) if bound is not None):
                kkt_matrix[i], rhs[i] = np.eye(size + 1)[i], active_bounds[i]
            tilts = np.linalg.solve(kkt_matrix, rhs)[:-1]
            if (tilts >= lower - 1e-12).all() and (tilts <= upper + 1e-12).all():
                candidates.append(tilts)
    return max(candidates, key=lambda tilts: mean @ tilts - tilts @ penalty @ tilts / 2)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 10_000),
    st.lists(
        st.tuples(*[st.sampled_from([0.0, 0.1, 0.2, 5.0])] * 2), min_size=1, max_size=5
    ),
)
def test_solver_finds_optimal_tilts_including_degenerate_bounds(seed, tilt_limits):
    rng, (max_down, max_up) = np.random.default_rng(seed), np.array(tilt_limits).T
    factor = rng.standard_normal((len(max_up) + 2, len(max_up)))
    problem = rng.standard_normal(len(max_up)), factor.T @ factor, -max_down, max_up
    assert np.allclose(bounded_tilts(*problem), brute_force_tilts(*problem), atol=1e-8)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_tilts_are_optimal_within_bounds_for_each_base_allocation(
    spark, tmp_path, tables
):
    input_dir = (
        write_tables(tmp_path, **generate_edge_case_tables())
        if tables == "odd"
        else data_dir("sf0.01")
    )
    daily_returns = run_sql(
        input_dir, f"WITH {UNIVERSE} FROM class_returns"
    ).to_pandas()
    aligned_returns = daily_returns.pivot(
        index="trade_date", columns="asset_class", values="r"
    ).dropna()
    allocations, expected = defaultdict(dict), []
    for base_id, name, *values in collect_rows(
        run_sql(input_dir, BASE_ALLOCATIONS_SQL)
    ):
        allocations[base_id][name] = values
    for (base_id, allocation), profile in product(
        allocations.items(), [("low", 2), ("base", 3), ("high", 4)]
    ):
        class_returns = aligned_returns[
            [name for name in allocation if name in aligned_returns]
        ]
        bounds = (
            np.array([allocation[name][1:] for name in class_returns]).reshape(-1, 2).T
        )
        moments = (
            252 * class_returns.mean().to_numpy(),
            252 * profile[1] * class_returns.cov().to_numpy(),
        )
        tilts = defaultdict(
            float, zip(class_returns, brute_force_tilts(*moments, *bounds))
        )
        for name, (weight, *_) in allocation.items():
            values = weight, tilts[name], weight + tilts[name]
            expected.append((AS_OF, base_id, *profile, name, *values))
    assert sum(abs(row[-2]) > 0.01 for row in expected) > 20
    assert_rows_equal(
        collect_rows(models.saa_proposal_run(spark, input_dir)),
        expected,
        tolerance=1e-8,
    )


def test_feed_uses_configured_base_and_insufficient_history_gives_null_tilts(
    spark, tmp_path
):
    base_row = {"effective_date": AS_OF, "asset_class": "equity", "base_weight": 0.5}
    base_dir = write_tables(
        tmp_path,
        saa_base_weights=[
            {"base_saa_id": name, **base_row} for name in ("ours", "theirs")
        ],
        benchmark_universe=generate_edge_case_tables()["benchmark_universe"],
        benchmark_returns=generate_edge_case_tables()["benchmark_returns"][:9],
    )
    allocation_settings = AllocationSettings(
        base_saa_id="ours", risk_aversion={"bold": 1}
    )
    result_df = run_saa_proposals(
        Warehouse(spark, base_dir), AS_OF, base_dir, allocation_settings
    )
    assert (
        collect_rows(result_df, "profile", "risk_aversion", "proposed_weight")
        == [("bold", 1, None)] * 2
    )
    weights = [
        {
            "asset_class": "equity",
            "base_weight": 0.5,
            "tilt": None,
            "proposed_weight": None,
        }
    ]
    profiles = [{"profile": "bold", "risk_aversion": 1, "weights": weights}]
    feed = json.loads((tmp_path / feed_file(AS_OF)).read_text("utf-8"))
    assert feed["data"] == {"base_saa_id": "ours", "profiles": profiles}
