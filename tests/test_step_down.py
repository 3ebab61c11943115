"""Tests for step-down multiple testing, using a reference implementation and synthetic signals."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from plumbline.operators.research.step_down import step_down_tests
from tests.comparison import assert_rows_equal, collect_rows
from tests.plans import (
    LARGE_SCALE_SETTINGS,
    measure_max_task_shuffle_rows,
    override_spark_conf,
)

N_DRAWS = 199


def run_step_down(spark, payoffs: np.ndarray):
    """Run the step-down tests on a signal-by-period payoff matrix, where NaN marks a missing period."""
    signals, periods = np.nonzero(~np.isnan(payoffs))
    arrow_table = pa.table(
        {"signal": signals, "period": periods, "payoff": payoffs[signals, periods]}
    )
    return step_down_tests(spark.createDataFrame(arrow_table), ["signal"], N_DRAWS)


def compute_p_values(spark, payoffs: np.ndarray) -> list:
    return [
        p
        for _, p in sorted(
            collect_rows(run_step_down(spark, payoffs), "signal", "p_value")
        )
    ]


def reference_step_down(payoffs: np.ndarray) -> dict[int, float]:
    def draw_sign(draw: int, period: int) -> int:
        return 1 if sha256(f"{draw}:{period}".encode()).hexdigest() < "8" else -1

    normalized = np.nan_to_num(
        payoffs / np.sqrt(np.nansum(payoffs**2, axis=1, keepdims=True))
    )
    resampled_scores = normalized @ [
        [draw_sign(draw, period) for draw in range(N_DRAWS)]
        for period in range(normalized.shape[1])
    ]
    scores = normalized.sum(axis=1)
    p_values = {}
    running_max = 0.0
    remaining = sorted(range(len(normalized)), key=scores.__getitem__)
    while remaining:
        n_exceedances = (
            resampled_scores[remaining].max(axis=0) >= scores[remaining[-1]] - 1e-9
        ).sum()
        p_values[remaining.pop()] = running_max = max(
            running_max, (n_exceedances + 1) / (N_DRAWS + 1)
        )
    return p_values


@pytest.mark.parametrize("settings, cells", [({}, 1 << 21), (LARGE_SCALE_SETTINGS, 1)])
def test_p_values_match_reference_with_missing_periods_and_ties_across_blocks(
    spark, monkeypatch, settings, cells
):
    monkeypatch.setattr("plumbline.operators.research.step_down._CELLS_AT_ONCE", cells)
    rng = np.random.default_rng(2)
    payoffs = rng.normal(rng.uniform(-0.3, 1.5, (120, 1)), 1, (120, 30)) + rng.normal(
        size=30
    )
    payoffs[rng.random(payoffs.shape) < 0.1] = np.nan
    payoffs = np.vstack([payoffs, *[payoffs[:2]] * 20])
    with override_spark_conf(spark, settings):
        p_values = compute_p_values(spark, payoffs)
    assert_rows_equal(
        list(enumerate(p_values)), list(reference_step_down(payoffs).items())
    )
    assert min(p_values) <= 0.05 < max(p_values)


def test_only_true_signals_are_significant_and_duplicates_do_not_change_p_values(spark):
    payoffs = np.random.default_rng(3).normal(size=(200, 36))
    payoffs[:3] += 1.2
    p_values, p_values_with_duplicates = (
        compute_p_values(spark, np.tile(payoffs, (n_copies, 1))) for n_copies in (1, 5)
    )
    assert [signal for signal, p in enumerate(p_values) if p <= 0.05] == [0, 1, 2]
    assert p_values_with_duplicates == p_values * 5


def test_short_and_all_zero_signals_have_null_p_values(spark):
    payoffs = np.array([[1.0] * 20, [0.0] * 20, [1.0] * 11 + [np.nan] * 9])
    assert compute_p_values(spark, payoffs) == [1 / (N_DRAWS + 1), None, None]


def test_tied_signals_do_not_cause_shuffle_skew(spark, tmp_path):
    payoffs_df = spark.range(20_000).selectExpr(
        "id AS signal", "0 AS period", "1D AS payoff"
    )

    def run_query() -> None:
        step_down_tests(payoffs_df, ["signal"], N_DRAWS, min_periods=1).toArrow()

    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        assert measure_max_task_shuffle_rows(spark, run_query, tmp_path) < 5_000
