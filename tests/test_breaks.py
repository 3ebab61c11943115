"""Tests for changepoint detection in return feeds, against unpruned reference searches."""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.operators.benchmarks.breaks import find_optimal_changepoints
from plumbline.queries import quality
from plumbline.queries.shared_sql import LOCAL_FEED
from tests.builders import AS_OF, dates_ending_on, write_tables
from tests.comparison import assert_rows_equal, data_dir, collect_rows, run_sql
from tests.odd_tables import generate_edge_case_tables


def segment_cost(
    squared_returns: np.ndarray, n_obs: int, penalty_weight: float
) -> float:
    return len(squared_returns) * math.log(
        squared_returns.mean() + 1e-12
    ) + penalty_weight * math.log(n_obs)


def enumerate_segmentations(n_obs: int, min_length: int) -> Iterator[list[int]]:
    yield [0, n_obs]
    for last_start in range(min_length, n_obs - min_length + 1):
        yield from (
            [*prefix, n_obs]
            for prefix in enumerate_segmentations(last_start, min_length)
        )


def reference_breakpoints(squared_returns: np.ndarray) -> list[int]:
    n_obs = len(squared_returns)
    best_costs = np.append(0, np.full(n_obs, np.inf))
    breakpoints = {0: [0]}
    for end in range(min(21, n_obs), n_obs + 1):
        lengths = end - np.arange(end)
        means = squared_returns[:end][::-1].cumsum()[::-1] / lengths
        costs = (best_costs[:end] + lengths * np.log(means + 1e-12))[: max(end - 20, 1)]
        best_costs[end] = costs.min() + 3 * math.log(n_obs)
        breakpoints[end] = [
            *breakpoints[np.flatnonzero(costs <= costs.min() + 1e-9)[0]],
            end,
        ]
    return breakpoints[n_obs]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from([0.0, 1e-4, 4e-4, 1.0]), min_size=1, max_size=11),
    st.integers(1, 4),
    st.sampled_from([0.0, 0.5, 3.0]),
)
def test_changepoints_are_optimal_and_ties_resolve_to_earliest(
    squared_returns, min_length, penalty_weight
):
    squared_returns, n_obs = np.array(squared_returns), len(squared_returns)
    candidates = [
        (
            sum(
                segment_cost(squared_returns[a:b], n_obs, penalty_weight)
                for a, b in pairwise(bounds)
            ),
            bounds[::-1],
        )
        for bounds in enumerate_segmentations(n_obs, min_length)
    ]
    min_cost = min(candidates)[0]
    expected = min(bounds for cost, bounds in candidates if cost <= min_cost + 1e-9)
    assert (
        find_optimal_changepoints(squared_returns, min_length, penalty_weight)
        == expected[::-1]
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_report_matches_unpruned_search(spark, tmp_path, tables):
    input_dir = (
        write_tables(tmp_path, **generate_edge_case_tables())
        if tables == "odd"
        else data_dir("sf0.01")
    )
    daily_returns = run_sql(
        input_dir, f"WITH {LOCAL_FEED} FROM local_returns ORDER BY ALL"
    )
    expected = []
    for benchmark_id, rows in groupby(
        collect_rows(daily_returns), key=lambda row: row[0]
    ):
        _, dates, returns = zip(*rows)
        squared_returns = np.square(returns)
        previous_rms = None
        for segment_number, (start, end) in enumerate(
            pairwise(reference_breakpoints(squared_returns)), 1
        ):
            rms = math.sqrt(squared_returns[start:end].mean())
            metrics = end - start, rms, rms / previous_rms if previous_rms else None
            expected.append(
                (benchmark_id, segment_number, dates[start], dates[end - 1], *metrics)
            )
            previous_rms = rms
    assert max(row[1] for row in expected) > 2
    assert_rows_equal(
        collect_rows(quality.return_feed_breaks(spark, input_dir)), expected
    )


def test_detects_exact_dates_of_unit_change_and_frozen_segment(spark, tmp_path):
    rng = np.random.default_rng(6)
    dates = dates_ending_on(AS_OF, 500)
    values = rng.choice([-0.01, 0.01], 500) * np.repeat(
        [1, 100, 0, 1], [200, 100, 50, 150]
    )
    returns = [
        {"benchmark_id": "A", "trade_date": trade_date, "total_return_local": value}
        for trade_date, value in zip(dates, values)
    ]
    actual = quality.return_feed_breaks(
        spark, write_tables(tmp_path, benchmark_returns=returns)
    )
    expected = [
        (dates[0], None),
        (dates[200], 100.0),
        (dates[300], 0.0),
        (dates[350], None),
    ]
    assert_rows_equal(collect_rows(actual, "start_date", "scale_ratio"), expected)
