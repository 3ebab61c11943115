"""Tests for break classification and return repair, against injected faults and reference SQL."""

import numpy as np
import pytest

from plumbline.operators.benchmarks.break_causes import break_causes, repair_returns
from plumbline.operators.benchmarks.breaks import detect_return_feed_breaks
from plumbline.queries import quality, quality_sql
from plumbline.session import create_config_df, materialize
from tests.builders import AS_OF, dates_ending_on, write_tables
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    collect_rows,
)
from tests.odd_tables import generate_edge_case_tables

DAYS = dates_ending_on(AS_OF, 400)
CRISIS_BENCHMARKS = [f"crisis{i}" for i in range(5)]
BENCHMARK_IDS = [
    *CRISIS_BENCHMARKS,
    *"percent stuck slipped crashed wilder doubted calm cash".split(),
]


def generate_feeds_with_faults() -> tuple[dict, dict]:
    """Return the true returns (the secondary vendor's feed) and a copy with injected faults."""
    rng = np.random.default_rng(1)
    true_returns = {
        name: rng.choice([-1, 1], 400) * rng.uniform(0.009, 0.011, 400)
        for name in BENCHMARK_IDS
    }
    for name in CRISIS_BENCHMARKS:
        true_returns[name][350:] *= 5
    true_returns["wilder"][200:] *= 5
    true_returns["crashed"][-1] = -0.6
    true_returns["cash"][:] = 0.0001
    faulty_returns = {name: values.copy() for name, values in true_returns.items()}
    faulty_returns["percent"][:50] *= 100
    faulty_returns["percent"][300:] *= 100
    faulty_returns["stuck"][100:150] = 0
    faulty_returns["slipped"][0] *= 100
    faulty_returns["doubted"][250:] *= 5
    return true_returns, faulty_returns


@pytest.fixture(scope="module")
def evidence(spark) -> list:
    def to_df(feed: dict):
        rows = (
            (name, *point)
            for name, values in feed.items()
            for point in zip(DAYS, values)
        )
        columns = "benchmark_id", "trade_date", "return"
        return create_config_df(spark, [dict(zip(columns, row)) for row in rows])

    secondary_df, primary_df = map(to_df, generate_feeds_with_faults())
    return [
        materialize(detect_return_feed_breaks(primary_df)),
        primary_df,
        secondary_df,
    ]


def test_classifies_each_injected_break(evidence):
    expected = [
        *((name, 350, "market") for name in CRISIS_BENCHMARKS),
        ("percent", 50, "units"),
        ("percent", 300, "units"),
        ("stuck", 100, "frozen"),
        ("stuck", 150, "thawed"),
        ("slipped", 21, "outliers"),
        ("crashed", 379, "outliers"),
        ("wilder", 200, "regime"),
        ("doubted", 250, "unconfirmed"),
    ]
    actual = collect_rows(
        break_causes(*evidence), "benchmark_id", "break_date", "cause"
    )
    assert_rows_equal(actual, [(name, DAYS[i], cause) for name, i, cause in expected])


def test_repairs_restore_true_returns_and_preserve_real_moves(evidence):
    expected_returns, faulty_returns = generate_feeds_with_faults()
    expected_returns["doubted"] = faulty_returns["doubted"]
    expected_returns["stuck"] = [
        *faulty_returns["stuck"][:101],
        *[None] * 49,
        *faulty_returns["stuck"][150:],
    ]
    actual = repair_returns(*evidence).toArrow()
    expected = [
        (name, *point)
        for name, values in expected_returns.items()
        for point in zip(DAYS, values)
    ]
    assert_rows_equal(
        collect_rows(actual, "benchmark_id", "trade_date", "return"), expected
    )
    repairs = {row for row in collect_rows(actual, "benchmark_id", "repair") if row[1]}
    assert repairs == {
        ("percent", "rescaled"),
        ("stuck", "withheld"),
        ("slipped", "slip"),
    }


def test_only_segment_level_repairs_apply_without_secondary_feed(evidence):
    segments, primary_df, secondary_df = evidence
    repairs = collect_rows(
        repair_returns(segments, primary_df, secondary_df.limit(0)), "repair"
    )
    assert set(repairs) == {(None,), ("rescaled",), ("withheld",)}


@pytest.mark.parametrize("is_odd", [False, True])
def test_causes_and_repairs_match_reference_sql(spark, tmp_path, is_odd):
    input_dir = (
        write_tables(tmp_path, **generate_edge_case_tables())
        if is_odd
        else data_dir("sf0.01")
    )
    extra_tables = {
        "feed_segments": materialize(quality.return_feed_breaks(spark, input_dir))
    }
    for report, statement in [
        (quality.feed_break_causes, quality_sql.BREAK_CAUSES_FROM_SEGMENTS),
        (quality.repaired_returns, quality_sql.REPAIRED_RETURNS_FROM_SEGMENTS),
    ]:
        assert_matches_sql(
            report(spark, input_dir), input_dir, statement, **extra_tables
        )
