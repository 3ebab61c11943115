"""Tests for imputing missing returns from proxies, using hand-computed and holdout data."""

import numpy as np
from pyspark.sql.functions import left, lit, xxhash64

from plumbline.operators.panels import build_unit_vectors
from plumbline.operators.research.neighbors import NearestNeighbors
from plumbline.operators.research.proxies import proxy_fits, estimate_proxy_returns
from plumbline.operators.returns import DAY_KEY, current_returns, drop_extreme_returns
from plumbline.session import materialize
from plumbline.sources.warehouse import Warehouse
from tests.builders import AS_OF, dates_ending_on
from tests.comparison import assert_rows_equal, data_dir, collect_rows
from tests.plans import (
    LARGE_SCALE_SETTINGS,
    measure_max_task_shuffle_rows,
    override_spark_conf,
)

DAILY_RETURNS_SCHEMA = "benchmark_id string, trade_date date, return double"
NEIGHBORS_SCHEMA = "benchmark_id string, rank long, neighbor_id string"


def test_imputes_from_nearest_well_fitting_neighbor_with_data(spark):
    days, (market, noise) = dates_ending_on(AS_OF, 100), np.random.default_rng(
        0
    ).normal(size=(2, 100))
    target = 0.5 + 2 * market
    series = {
        "own": target,
        "flat": 0 * market,
        "noise": noise,
        "near": market,
        "far": -4 * market,
    }
    missing_days = {"own": {0, 10, 20, 30, 99}, "near": {20, 30}, "far": {30}}
    rows = [
        (name, days[i], float(value))
        for name, values in series.items()
        for i, value in enumerate(values)
        if i not in missing_days.get(name, ())
    ]
    neighbors = [("own", rank, name) for rank, name in enumerate(series) if rank]
    inputs = (
        spark.createDataFrame(rows, DAILY_RETURNS_SCHEMA),
        spark.createDataFrame(neighbors, NEIGHBORS_SCHEMA),
        AS_OF,
    )

    fits_df = (
        proxy_fits(*inputs)
        .filter("neighbor_id != 'noise'")
        .drop("benchmark_id", "rank")
    )
    expected_fits = [("near", 95, 0.5, 2.0, 1.0, 0.0), ("far", 95, 0.5, -0.5, 1.0, 0.0)]
    assert_rows_equal(
        collect_rows(fits_df), [("flat", 95, None, None, None, None), *expected_fits]
    )
    actual = collect_rows(
        estimate_proxy_returns(*inputs),
        "trade_date",
        "neighbor_id",
        "estimate",
        "is_late",
    )
    expected_proxies = {10: "near", 20: "far", 99: "near"}
    assert_rows_equal(
        actual,
        [(days[i], proxy, target[i], i == 99) for i, proxy in expected_proxies.items()],
    )


def test_holdout_error_is_consistent_with_reported_std_error(spark):
    feed_df = Warehouse(spark, data_dir("sf0.1")).table("benchmark_returns")
    daily_df = materialize(drop_extreme_returns(current_returns(feed_df, AS_OF)))
    train_df = daily_df.filter(xxhash64(*DAY_KEY) % 40 != 0)
    neighbors_df = materialize(
        NearestNeighbors(build_unit_vectors(train_df, AS_OF)).neighbors()
    )
    holdout_df = estimate_proxy_returns(train_df, neighbors_df, AS_OF).join(
        daily_df, DAY_KEY
    )
    observed, estimate, std_error = np.transpose(
        collect_rows(holdout_df, "return", "estimate", "std_error")
    )
    assert len(observed) > 500
    assert np.abs(observed - estimate).mean() < 0.6 * np.abs(observed).mean()
    assert 0.9 < (np.abs(observed - estimate) <= 2 * std_error + 1e-12).mean() < 0.99


def test_hot_neighbor_key_avoids_skew(spark, tmp_path):
    ids_df = spark.range(40_000).selectExpr("string(id) AS benchmark_id")
    daily_df = ids_df.withColumns({"trade_date": lit(AS_OF), "return": lit(0.01)})
    neighbors_df = ids_df.withColumns(
        {"rank": lit(1), "neighbor_id": left("benchmark_id", lit(1))}
    )
    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        assert (
            measure_max_task_shuffle_rows(
                spark, proxy_fits(daily_df, neighbors_df, AS_OF).toArrow, tmp_path
            )
            < 9_000
        )
