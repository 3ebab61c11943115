"""Tests for Newey-West standard errors and false discovery rate control, checked against NumPy."""

import re
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest

from plumbline.operators.research.significance import (
    compute_newey_west_means,
    compute_timing_signal_significance,
    with_q_values,
)
from plumbline.settings import TimingSettings
from tests.builders import AS_OF, dates_ending_on
from tests.comparison import assert_rows_equal, collect_rows
from tests.plans import (
    LARGE_SCALE_SETTINGS,
    get_executed_plan,
    measure_max_task_shuffle_rows,
    override_spark_conf,
)


@pytest.mark.parametrize("n_lags", [0, 21])
def test_newey_west_standard_errors_match_numpy(spark, n_lags):
    rng = np.random.default_rng(3)
    rows = []
    expected = []
    for size in (1, 2, 21, 22, 23, 400):
        values = np.convolve(rng.standard_normal(size + 4), np.ones(5), "valid")
        demeaned = values - values.mean()
        weights = np.maximum(1 - abs(np.arange(1 - size, size)) / (n_lags + 1), 0)
        variance = np.correlate(demeaned, demeaned, "full") @ weights / size
        expected.append((size, values.mean(), np.sqrt(variance / size)))
        rows += [(size, i, float(value)) for i, value in enumerate(values)]
    result_df = compute_newey_west_means(
        spark.createDataFrame(rows, ["id", "at", "x"]), ["id"], "at", "x", n_lags
    )
    assert_rows_equal(collect_rows(result_df, "n", "mean", "std_error"), expected)


def test_q_values_match_global_sort_without_skew_from_ties(spark, tmp_path):
    rng = np.random.default_rng(4)
    p_values = np.sort(np.concatenate([rng.random(40_000) ** 3, np.full(20_000, 0.02)]))
    scaled = p_values * len(p_values) / np.arange(1, len(p_values) + 1)
    expected = np.minimum.accumulate(scaled[::-1])[::-1]
    arrow_table = pa.table({"id": range(60_002), "p_value": [*p_values, None, None]})
    df = spark.createDataFrame(arrow_table.take(rng.permutation(len(arrow_table))))

    def check_q_values() -> None:
        result_df = with_q_values(df, ["id"])
        *q_values, first_null, second_null = (
            result_df.toArrow().sort_by("id")["q_value"].to_pylist()
        )
        assert (
            np.allclose(q_values, expected, rtol=1e-12, atol=0)
            and first_null is second_null is None
        )
        assert not re.search("SinglePartition", get_executed_plan(result_df))

    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        assert measure_max_task_shuffle_rows(spark, check_q_values, tmp_path) < 12_000


def test_only_trending_series_is_significant(spark):
    rng = np.random.default_rng(5)
    series = {f"noise{n}": rng.normal(0, 0.01, 400) for n in range(20)}
    series["trending"] = np.repeat([0.01, -0.01] * 4, 50) + rng.normal(0, 0.003, 400)
    series |= {"flat": np.full(400, 0.001), "short": rng.normal(0, 0.01, 72)}
    rows = [
        (name, trade_date, float(value))
        for name, values in series.items()
        for trade_date, value in zip(dates_ending_on(AS_OF, len(values)), values)
    ]
    returns_df = spark.createDataFrame(rows, ["benchmark_id", "trade_date", "return"])
    results = compute_timing_signal_significance(
        returns_df, TimingSettings(horizons=[3], min_obs=10)
    ).collect()
    assert [row.benchmark_id for row in results if row.significant] == ["trending"]
    assert {row.benchmark_id for row in results if row.q_value is None} == {
        "flat",
        "short",
    }
    for row in results:
        assert row.p_value == (
            row.t_stat and pytest.approx(NormalDist().cdf(-row.t_stat))
        )
