"""Tests for incrementally refreshing the series store from new files."""

import os
from functools import partial

import pytest

from plumbline.operators.benchmarks.levels import compute_index_levels
from plumbline.plans.series_store import FEEDS, refresh_return_feeds
from plumbline.queries import benchmarks_sql
from plumbline.sources.warehouse import Warehouse
from tests.builders import append_table_file
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_rows
from tests.odd_tables import generate_edge_case_tables
from tests.plans import get_executed_plan, count_rows_scanned, expect_crash_before_write

LOCAL, USD = FEEDS


@pytest.fixture
def feeds(spark, tmp_path) -> Warehouse:
    """Return a source warehouse containing every other row of each feed."""
    for name in FEEDS:
        append_table_file(tmp_path, name, generate_edge_case_tables()[name][::2])
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def refresh(feeds, tmp_path):
    """Run the initial load and return a callable that refreshes the store."""
    run_refresh = partial(
        refresh_return_feeds, feeds, str(tmp_path / "store"), "fresh_"
    )
    run_refresh()
    return run_refresh


def count_loads(tmp_path) -> list[int]:
    return [len(list(tmp_path.glob(f"store/fresh_{name}/load=*"))) for name in FEEDS]


def assert_same_feeds(store: Warehouse, feeds: Warehouse) -> None:
    for name in FEEDS:
        assert_rows_equal(
            collect_rows(store.table(name)), collect_rows(feeds.table(name))
        )


def test_revisions_from_incremental_load_apply_without_shuffle(
    tmp_path, feeds, refresh
):
    for name in FEEDS:
        append_table_file(tmp_path, name, generate_edge_case_tables()[name][1::2])
    store = refresh()
    assert count_loads(tmp_path) == [2, 2]
    assert_same_feeds(store, feeds)
    levels_df = compute_index_levels(*store.tables(*FEEDS))
    assert "Exchange" not in get_executed_plan(levels_df)
    assert_matches_sql(levels_df, tmp_path, benchmarks_sql.BENCHMARK_INDEX_LEVELS)


def test_reads_only_new_files(spark, tmp_path, refresh):
    assert count_rows_scanned(spark, refresh, tmp_path / "log") == 0
    append_table_file(tmp_path, USD, generate_edge_case_tables()[USD][:3])
    # New rows are scanned twice: once to size the load and once to write it.
    assert count_rows_scanned(spark, refresh, tmp_path / "log") == 2 * 3
    assert count_loads(tmp_path) == [1, 2]


@pytest.mark.parametrize("step", ["_notes", f"{USD}/load=2"])
def test_retry_after_crash_does_not_lose_or_duplicate_rows(
    tmp_path, feeds, refresh, step
):
    for name in FEEDS:
        append_table_file(tmp_path, name, generate_edge_case_tables()[name][1::2])
    with expect_crash_before_write(step):
        refresh()
    assert_same_feeds(refresh(), feeds)
    assert count_loads(tmp_path) == [2, 2]


@pytest.mark.parametrize("limit", [{"max_loads": 1}, {"rows_per_bucket": 2}])
def test_rebuilds_store_when_limit_is_exceeded(tmp_path, feeds, refresh, limit):
    append_table_file(tmp_path, LOCAL, generate_edge_case_tables()[LOCAL][1::2])
    assert_same_feeds(refresh(**limit), feeds)
    assert count_loads(tmp_path) == [1, 1]


@pytest.mark.parametrize(
    "trouble", ["a loaded file changed", "a new file has an old one's time"]
)
def test_rebuilds_store_when_new_rows_cannot_be_identified(
    tmp_path, feeds, refresh, trouble
):
    append_table_file(tmp_path, LOCAL, generate_edge_case_tables()[LOCAL][1::2])
    old_file, new_file = sorted((tmp_path / f"{LOCAL}.parquet").iterdir())
    if trouble == "a loaded file changed":
        old_file.write_bytes(new_file.read_bytes())
    else:
        os.utime(
            new_file, ns=(old_file.stat().st_atime_ns, old_file.stat().st_mtime_ns)
        )
    assert_same_feeds(refresh(), feeds)
    assert count_loads(tmp_path) == [1, 1]


def test_dataframe_backed_feed_is_always_fully_reloaded(tmp_path, feeds, refresh):
    source = feeds.with_frames(**{USD: feeds.table(USD).filter("total_return_usd > 0")})
    assert_same_feeds(
        refresh_return_feeds(source, str(tmp_path / "store"), "fresh_"), source
    )
