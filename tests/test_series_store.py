"""Tests for return feeds bucketed by benchmark and the index levels computed from them."""

import pytest

from plumbline.operators.benchmarks.levels import compute_index_levels
from plumbline.operators.research.risk import compute_risk_factor_zscores
from plumbline.operators.research.timing import factor_timing_backtest
from plumbline.operators.returns import current_returns, usd_returns_from_local
from plumbline.plans.series_store import FEEDS, open_series_store, store_return_feeds
from plumbline.queries import benchmarks_sql
from plumbline.sources.warehouse import Warehouse
from tests.builders import AS_OF, NAN, day, utc_timestamp, write_tables
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.odd_tables import generate_edge_case_tables
from tests.plans import (
    get_executed_plan,
    measure_max_task_shuffle_rows,
    expect_crash_before_write,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="module")
def stored(spark, folder, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("a store"))
    return store_return_feeds(Warehouse(spark, folder), output_dir, "shared_")


@pytest.mark.parametrize(
    "work",
    [
        compute_index_levels,
        lambda local_df, _: usd_returns_from_local(local_df),
        lambda local_df, _: compute_risk_factor_zscores(
            current_returns(local_df, AS_OF)
        ),
        lambda local_df, _: factor_timing_backtest(current_returns(local_df, AS_OF)),
    ],
    ids=["levels", "conversion", "zscores", "backtest"],
)
def test_bucketed_store_gives_same_results_without_shuffle(spark, folder, stored, work):
    unbucketed_df, bucketed_df = (
        work(*source.tables(*FEEDS)) for source in (Warehouse(spark, folder), stored)
    )
    assert "Exchange" in get_executed_plan(
        unbucketed_df
    ) and "Exchange" not in get_executed_plan(bucketed_df)
    assert_rows_equal(collect_rows(bucketed_df), collect_rows(unbucketed_df))


def test_rerun_overwrites_tables_and_failed_run_preserves_them(spark, folder, tmp_path):
    def count_rows(warehouse: Warehouse) -> list[int]:
        return [feed_df.count() for feed_df in warehouse.tables(*FEEDS)]

    small_feeds = {name: generate_edge_case_tables()[name][:5] for name in FEEDS}
    small_source = Warehouse(spark, write_tables(tmp_path / "few", **small_feeds))
    full_source = Warehouse(spark, folder)
    store = store_return_feeds(small_source, str(tmp_path))
    with expect_crash_before_write("_declaration"):
        store_return_feeds(full_source, str(tmp_path))
    assert count_rows(store) == [5, 5]
    assert count_rows(store_return_feeds(full_source, str(tmp_path))) == count_rows(
        full_source
    )
    for name in FEEDS:
        spark.sql(f"DROP TABLE series_{name}")
    assert count_rows(open_series_store(small_source, str(tmp_path))) == count_rows(
        full_source
    )


def test_does_not_overwrite_managed_table_with_same_name(spark, folder, tmp_path):
    spark.range(3).write.saveAsTable("taken_benchmark_returns")
    with pytest.raises(ValueError, match="external"):
        store_return_feeds(Warehouse(spark, folder), str(tmp_path), "taken_")
    assert spark.table("taken_benchmark_returns").count() == 3


def test_benchmark_exceeding_bucket_size_avoids_skew(spark, tmp_path):
    feeds = {
        name: generate_edge_case_tables()[name]
        + generate_edge_case_tables()[name][:1] * 40_000
        for name in FEEDS
    }
    input_dir = write_tables(tmp_path / "in", **feeds)
    stores = []

    def write_store() -> None:
        stores.append(
            store_return_feeds(
                Warehouse(spark, input_dir), str(tmp_path), "hot_", 20_000
            )
        )

    assert measure_max_task_shuffle_rows(spark, write_store, tmp_path / "log") < 20_000
    levels_df = compute_index_levels(*stores[0].tables(*FEEDS))
    assert_matches_sql(levels_df, input_dir, benchmarks_sql.BENCHMARK_INDEX_LEVELS)


def test_index_levels_match_hand_computed_values(table):
    days = [day(f"2025-01-0{n}") for n in range(1, 7)]
    local_rows = zip(
        [0, 1, 2, 2, 4, 5], [NAN, 0.5, 9.0, None, -1.5, 0.5], [None, *"aabaa"]
    )
    usd_rows = [(3, 0.25, None), (3, -0.5, utc_timestamp("2025-02-01"))]
    levels_df = compute_index_levels(
        table(
            "benchmark_returns",
            "benchmark_id trade_date total_return_local vendor_batch_id",
            *(("A", days[i], *rest) for i, *rest in local_rows),
        ),
        table(
            "benchmark_returns_fx",
            "benchmark_id trade_date total_return_usd load_timestamp",
            *(("A", days[i], *rest) for i, *rest in usd_rows),
        ),
    )
    expected = [(None, None), (150, None), (150, None), (150, 50), (0, 50), (0, 50)]
    assert sorted(collect_rows(levels_df)) == [
        ("A", trade_date, *levels) for trade_date, levels in zip(days, expected)
    ]
