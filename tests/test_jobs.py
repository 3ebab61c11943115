"""Test batch job outputs, idempotency and crash recovery."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from plumbline.cli import build_parser, run_job
from plumbline.plans import benchmark_analytics, household_loads, market_loads
from plumbline.plans.portfolio_review import run_portfolio_review
from plumbline.plans.research import (
    CADENCES,
    ResearchRun,
    backfill_research,
    run_research,
    scheduled_runs,
)
from plumbline.queries import loads_sql, research_sql
from plumbline.settings import ResearchSettings
from plumbline.sinks.dated import DatePartitionedTable
from plumbline.sinks.exports import export_table
from plumbline.sinks.journal import AppendOnlyTable
from plumbline.sinks.merged import MergedTable, read_merged_table
from plumbline.sources.formats import READ_OPTIONS
from plumbline.sources.warehouse import Warehouse
from tests.builders import (
    AS_OF,
    build_arrow_table,
    day,
    append_table_file,
    utc_timestamp,
    write_tables,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
)
from tests.odd_tables import generate_edge_case_tables
from tests.plans import expect_crash_before_write

DAY_BEFORE = AS_OF - timedelta(days=1)
EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("inputs"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def warehouse(spark, folder):
    return Warehouse(spark, folder)


def test_daily_run_overwrites_only_its_date_partition(warehouse, folder, tmp_path):
    expected_alerts = collect_rows(run_sql(folder, research_sql.COVERAGE_ALERTS))
    for as_of in (AS_OF, AS_OF, DAY_BEFORE):
        outputs = run_research(warehouse, "daily", as_of, str(tmp_path))
    dashboard_json = (tmp_path / "dashboards/daily_cross_asset_heatmap.json").read_text(
        "utf-8"
    )
    assert json.loads(dashboard_json)["meta"]["as_of"] == "2025-12-31"
    assert_rows_equal(
        collect_rows(outputs.read_alerts().filter(col("as_of") == AS_OF)),
        expected_alerts,
    )
    assert outputs.read_alerts().count() == 2 * len(expected_alerts) > 0

    summary = outputs.read_summary(ResearchRun("daily", AS_OF))
    lines = sorted(
        collect_rows(run_sql(folder, research_sql.COVERAGE_SUMMARY), "seq", "line")
    )
    coverage_text = "\n".join(line for _, line in lines)
    title = "# Daily Cross-Asset Summary – 2025-12-31"
    leading_blocks = [
        title,
        "## Data Coverage",
        coverage_text,
        "## Factor Timing Highlights",
    ]
    assert summary.startswith("\n\n".join(leading_blocks))
    assert summary.endswith("subject to data vendor revisions.\n")

    run_research(
        warehouse, "daily", AS_OF, str(tmp_path), ResearchSettings(alert_below=0)
    )
    assert set(collect_rows(outputs.read_alerts(), "as_of")) == {(DAY_BEFORE,)}


def test_cli_runs_with_models_disabled(spark, folder, tmp_path):
    settings_path = tmp_path / "settings.yaml"
    settings_path.write_text(
        "research: {timing: {enabled: false}, allocation: {enabled: false}}"
    )
    path_args = [
        "--input",
        folder,
        "--output",
        str(tmp_path),
        "--settings",
        str(settings_path),
    ]
    run_job(
        spark,
        build_parser().parse_args(["weekly", "--as-of", "2025-12-31", *path_args]),
    )

    for name in ("factor_timing_grid", "drawdown_summary"):
        feed = json.loads(
            (tmp_path / f"feeds/weekly/2025-12-31/{name}.json").read_text("utf-8")
        )
        assert feed["meta"]["description"] == ""
        assert feed["data"]["factor_timing"] == feed["data"]["saa"] == {}
        assert feed["data"]["diagnostics"]["empty"] == {
            "expected": 0,
            "actual": 0,
            "coverage": 1,
        }
    assert "disabled" in (tmp_path / "reports/weekly/summary_2025-12-31.md").read_text(
        "utf-8"
    )
    assert not (tmp_path / "alerts").exists()


def test_cli_runs_with_example_files(spark, folder, tmp_path):
    def run_cli(job: str, option: str, example_file: str) -> None:
        path_args = [
            "--input",
            folder,
            "--output",
            str(tmp_path),
            option,
            str(EXAMPLES_DIR / example_file),
        ]
        run_job(
            spark, build_parser().parse_args([job, "--as-of", "2025-12-31", *path_args])
        )

    run_cli("monthly", "--settings", "settings.yaml")
    summary = (tmp_path / "reports/monthly/summary_2025-12-31.md").read_text("utf-8")
    assert "- **Equity**: coverage 0.0% (0 of 3 benchmarks)" in summary
    run_cli("portfolio-review", "--household", "household.yaml")
    (statement_path,) = tmp_path.glob(
        "reports/portfolios/2025-12-31/portfolio_id=1/part-*"
    )
    assert "- Total value: $40,000" in statement_path.read_text("utf-8")


def test_backfill_retries_only_incomplete_runs(warehouse, tmp_path):
    schedule_args = (CADENCES, day("2025-12-01"), AS_OF)
    runs = scheduled_runs(*schedule_args)
    assert len(runs) == 28
    with expect_crash_before_write(runs[20].summary_file):
        backfill_research(warehouse, *schedule_args, str(tmp_path), runs_per_pass=15)
    completed_summary_path = tmp_path / runs[0].summary_file
    original_mtime = completed_summary_path.stat().st_mtime_ns

    assert backfill_research(warehouse, *schedule_args, str(tmp_path)) == runs[15:]
    assert backfill_research(warehouse, *schedule_args, str(tmp_path)) == []
    assert completed_summary_path.stat().st_mtime_ns == original_mtime
    assert all((tmp_path / run.summary_file).exists() for run in runs)


def test_replace_dates_clears_partitions_without_new_rows(spark, tmp_path):
    def create_df(*dates):
        return spark.createDataFrame(
            [(1, as_of) for as_of in dates], "n int, as_of date"
        )

    older_date = day("2020-01-01")
    partitioned_table = DatePartitionedTable(spark, str(tmp_path))
    partitioned_table.replace_dates(
        create_df(older_date, DAY_BEFORE, AS_OF), [older_date, DAY_BEFORE, AS_OF]
    )
    partitioned_table.replace_dates(create_df(AS_OF), [DAY_BEFORE, AS_OF])
    assert_rows_equal(
        collect_rows(spark.read.parquet(str(tmp_path))), [(1, older_date), (1, AS_OF)]
    )


def test_portfolio_review_is_idempotent_and_preserves_referential_integrity(
    spark, warehouse, tmp_path
):
    first_outputs = run_portfolio_review(warehouse, AS_OF, str(tmp_path))
    action_ids = sorted(collect_rows(first_outputs["actions"], "action_id"))
    run_portfolio_review(warehouse, DAY_BEFORE, str(tmp_path))
    outputs = run_portfolio_review(warehouse, AS_OF, str(tmp_path))

    assert (
        sorted(collect_rows(outputs["actions"], "action_id"))
        == action_ids
        == sorted(set(action_ids))
    )
    assert outputs["statements"].count() == outputs["snapshots"].count()
    assert outputs["holdings"].count() == warehouse.table("holdings").count()
    for name in ("holdings", "actions"):
        assert (
            outputs[name]
            .join(outputs["snapshots"], "snapshot_id", "left_anti")
            .isEmpty()
        )
    for name, df in outputs.items():
        assert spark.read.parquet(str(tmp_path / name)).count() == 2 * df.count()
    trade = outputs["actions"].filter("action_type = 'rebalance'").first()
    assert {"asset_class", "direction", "amount"} <= json.loads(trade.payload).keys()


def test_benchmark_analytics_publishes_catalog_and_is_idempotent(
    spark, warehouse, tmp_path
):
    def run_and_count_rows() -> dict[str, int]:
        reports = benchmark_analytics.run_benchmark_analytics(
            warehouse, AS_OF, str(tmp_path)
        )
        return {
            name: spark.read.parquet(str(tmp_path / name)).count() for name in reports
        }

    assert run_and_count_rows() == run_and_count_rows()
    catalog = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "catalog")), "table_name", "grain"
        )
    )
    assert len(catalog) == 6
    assert catalog["prices_snapshots"] == "one row per ticker per trade_date"


def test_overview_json_and_csv_exports_match(spark, warehouse, tmp_path):
    json_df = benchmark_analytics.publish_overview(warehouse, AS_OF, str(tmp_path))
    flat_df = json_df.drop("drawdown_series")
    reader = spark.read.schema(flat_df.schema).options(**READ_OPTIONS["csv"])
    assert_rows_equal(
        collect_rows(reader.csv(str(tmp_path / "benchmark_overview.csv"))),
        collect_rows(flat_df),
    )
    series = json_df.filter("benchmark_id = 'B1'").first().drawdown_series
    assert len(series) > 12 and series == sorted(series)


@pytest.mark.parametrize("max_keys", [0, 100])
def test_upsert_results_match_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, max_keys
):
    def create_df(*rows):
        return spark.createDataFrame(rows, "key int, n int")

    monkeypatch.setattr("plumbline.sinks.merged.MAX_BROADCAST_KEYS", max_keys)
    merged_table = MergedTable(
        spark, str(tmp_path), "key int, n int", ["key"], col("key") % 2
    )
    merged_table.upsert(create_df((1, 1), (1, 2), (2, 3), (3, 4), (4, 5)))
    merged_table.upsert(create_df((1, 6), (5, 7)))
    merged_table.upsert(
        create_df((2, 10)), lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    assert_rows_equal(
        collect_rows(merged_table.read()), [(1, 6), (2, 13), (3, 4), (4, 5), (5, 7)]
    )


def test_merged_table_rewrites_only_affected_partitions(spark, tmp_path):
    def create_df(*values):
        return spark.createDataFrame([(value,) for value in values], "n int")

    merged_table = MergedTable(spark, str(tmp_path), "n int", ["n"], col("n") % 3)
    merged_table.add_distinct(create_df(0, 1, 2))
    with expect_crash_before_write("commits"):
        merged_table.add_distinct(create_df(5))
    assert_rows_equal(collect_rows(merged_table.read()), [(0,), (1,), (2,)])
    assert merged_table.add_distinct(create_df(1, 4)) == {"1"}
    merged_table.replace_where(col("n") == 0, create_df(), {"0"})
    assert_rows_equal(collect_rows(merged_table.read()), [(1,), (2,), (4,)])
    assert sorted(path[-1] for path in merged_table.unused_paths()) == ["0", "1", "2"]


def test_concurrent_write_fails_on_commit_conflict(spark, tmp_path):
    merged_table = MergedTable(spark, str(tmp_path), "id bigint", ["id"])

    def inject_concurrent_write(df):
        merged_table.add_distinct(spark.range(1))
        return df

    with pytest.raises(Exception, match="already exists"):
        merged_table.upsert(spark.range(5), inject_concurrent_write)
    assert collect_rows(merged_table.read()) == [(0,)]


def create_incremental_warehouse(
    spark, folder: str, landing_dir, table_name: str
) -> Warehouse:
    return Warehouse(
        spark,
        folder,
        tables={table_name: f"parquet:{landing_dir}/{table_name}.parquet"},
    )


def test_return_file_merge_is_order_independent_and_recovers_from_crash(
    spark, folder, tmp_path
):
    files = generate_edge_case_tables()["return_files"]
    output_dir = str(tmp_path / "out")
    landing_dirs = [
        write_tables(tmp_path / str(i), return_files=files[i::2]) for i in (0, 1)
    ]
    sources = [
        create_incremental_warehouse(spark, folder, path, "return_files")
        for path in landing_dirs
    ]
    with expect_crash_before_write("return_history/commits/0000000002"):
        market_loads.merge_return_files(sources[0], output_dir)
    for source in (sources[1], sources[0], sources[1]):
        merged_df = market_loads.merge_return_files(source, output_dir)
    assert_matches_sql(merged_df, folder, loads_sql.MERGE_RETURN_FILES)


def test_incremental_price_load_recovers_from_crash(spark, folder, tmp_path):
    prices = generate_edge_case_tables()["prices_snapshots"]
    output_dir = str(tmp_path / "out")
    warehouse = create_incremental_warehouse(
        spark, folder, tmp_path, "prices_snapshots"
    )
    early_rows = [row for row in prices if (row["vendor_batch_id"] or "") < "VB202512"]
    late_rows = [row for row in prices if (row["vendor_batch_id"] or "") > "VB202512"]
    for version, rows in [(2, early_rows), (3, late_rows)]:
        append_table_file(tmp_path, "prices_snapshots", rows)
        with expect_crash_before_write(f"/prices/commits/{version:010d}"):
            market_loads.merge_price_revisions(warehouse, output_dir, ["VB202510"])
        market_loads.merge_price_revisions(warehouse, output_dir, ["VB202510"])
    merged_df = market_loads.merge_price_revisions(warehouse, output_dir)
    assert_matches_sql(merged_df, folder, loads_sql.MERGE_PRICE_REVISIONS)


def test_broker_imports_replace_entire_portfolios_after_crash(
    spark, warehouse, folder, tmp_path
):
    positions = household_loads.positions_table(spark, str(tmp_path))
    with expect_crash_before_write("positions/batch=0000000002"):
        household_loads.merge_broker_holdings(warehouse, str(tmp_path))
    assert positions.read().count() == warehouse.table("holdings").count()

    expected_sql = f"""
        WITH {loads_sql.IMPORTED_POSITIONS}
        SELECT portfolio_id, symbol FROM newest_imported
        UNION ALL SELECT portfolio_id, symbol FROM holdings ANTI JOIN imported USING (portfolio_id)
    """
    for _ in range(2):
        changes_df = household_loads.merge_broker_holdings(warehouse, str(tmp_path))
        assert_matches_sql(changes_df, folder, loads_sql.MERGE_BROKER_HOLDINGS)
        assert_matches_sql(
            positions.read().select("portfolio_id", "symbol"), folder, expected_sql
        )


def test_action_queue_deduplicates_suggestions(spark, warehouse, folder, tmp_path):
    queue = household_loads.action_queue_table(spark, str(tmp_path))
    for _ in range(2):
        matches_df = household_loads.merge_action_queue(warehouse, AS_OF, str(tmp_path))
        assert_matches_sql(matches_df, folder, loads_sql.MERGE_ACTION_QUEUE)
        inserted_df = queue.read().filter(
            "suggested_for IS NOT NULL AND status = 'suggested'"
        )
        assert (
            inserted_df.count() == matches_df.filter("outcome = 'inserted'").count() > 0
        )
    existing_df = queue.read().filter("suggested_for IS NULL").drop("suggested_for")
    assert_matches_sql(existing_df, folder, loads_sql.ACTION_STATES)

    next_day_df = household_loads.merge_action_queue(
        warehouse, day("2026-01-01"), str(tmp_path)
    )
    assert set(collect_rows(next_day_df, "outcome")) == {("already_open",)}


def test_late_split_and_null_id_price_batches_match_full_load(spark, tmp_path):
    def price_row(ticker: str, close: float, batch_id: str | None) -> dict:
        close_fields = {"close_price": close, "adjusted_close": close}
        return {
            "ticker": ticker,
            "trade_date": AS_OF,
            "vendor_batch_id": batch_id,
            **close_fields,
        }

    def load_prices(subdir: str) -> tuple[list, list]:
        merged_df = market_loads.merge_price_revisions(
            warehouse, f"{tmp_path}/{subdir}", ["VB2"]
        )
        rejected_df = read_merged_table(spark, f"{tmp_path}/{subdir}/rejected_prices")
        valid_rows = collect_rows(
            merged_df, "ticker", "close_price", "vendor_batch_id", "n_versions"
        )
        return sorted(valid_rows), collect_rows(rejected_df, "ticker", "reason")

    warehouse = Warehouse(spark, str(tmp_path))
    append_table_file(tmp_path, "prices_snapshots", [price_row("A", 3, "VB3")])
    load_prices("stepwise")
    late_rows = [
        price_row("A", 1, "VB1"),
        price_row("B", 3, "VB3"),
        price_row("C", 5, None),
        price_row("A", 4, None),
    ]
    append_table_file(
        tmp_path,
        "prices_snapshots",
        [*late_rows, price_row("A", 3, "VB3"), price_row("A", 0, "VB2")],
    )
    for commit_path in ("/prices/commits/0000000003", "/loaded_price_files/commits"):
        with expect_crash_before_write(commit_path):
            load_prices("stepwise")
    expected = [("A", 3, "VB3", 3), ("B", 3, "VB3", 1), ("C", 5, None, 1)]
    for subdir in ("stepwise", "stepwise", "full"):
        assert load_prices(subdir) == (expected, [("A", "bad_close_price")])
    assert len(list(tmp_path.glob("stepwise/prices/commits/*.json"))) == 3


def test_overwritten_price_file_is_reloaded(spark, tmp_path):
    prices = generate_edge_case_tables()["prices_snapshots"]
    for rows in (prices[::2], prices):
        input_dir = write_tables(tmp_path, prices_snapshots=rows)
        merged_df = market_loads.merge_price_revisions(
            Warehouse(spark, input_dir), f"{tmp_path}/out"
        )
    assert_matches_sql(merged_df, input_dir, loads_sql.MERGE_PRICE_REVISIONS)


def test_executed_action_can_be_suggested_again(spark, folder, tmp_path):
    def run_merge(as_of: str):
        return household_loads.merge_action_queue(warehouse, day(as_of), str(tmp_path))

    warehouse = create_incremental_warehouse(spark, folder, tmp_path, "action_events")
    queue = household_loads.action_queue_table(spark, str(tmp_path))
    append_table_file(
        tmp_path, "action_events", generate_edge_case_tables()["action_events"]
    )
    outcomes = collect_rows(run_merge("2025-12-31"), "outcome")
    assert ("already_open",) in outcomes
    initial_actions = collect_rows(
        queue.read(), "action_id", "user_id", "payload", "suggested_for"
    )

    executed_fields = {"status": "executed", "created_at": utc_timestamp("2027-01-01")}
    events = [
        {
            "event_id": 10**9 + i,
            "action_id": action_id,
            "user_id": user_id,
            **executed_fields,
        }
        for i, (action_id, user_id, _, _) in enumerate(initial_actions)
    ]
    append_table_file(tmp_path, "action_events", events)
    for _ in range(2):
        assert collect_rows(run_merge("2027-01-02"), "outcome") == [
            ("inserted",)
        ] * len(outcomes)
        assert queue.read().count() == len(initial_actions) + len(outcomes)
    executed_df = queue.read().filter("status = 'executed'")
    assert_rows_equal(
        collect_rows(executed_df, "action_id", "user_id", "payload", "suggested_for"),
        initial_actions,
    )


def test_failed_write_preserves_previous_output(spark, tmp_path):
    failing_df = spark.range(1).select(
        raise_error("stopped on cue").cast("bigint").alias("id")
    )
    writers = {
        "ids.parquet": lambda df: export_table(df, str(tmp_path), "ids", "parquet"),
        "dated": lambda df: DatePartitionedTable(spark, f"{tmp_path}/dated").replace(
            df, AS_OF
        ),
    }
    for name, write in writers.items():
        write(spark.range(5))
        write(spark.range(3))
        with pytest.raises(Exception, match="stopped on cue"):
            write(failing_df)
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == 3


def test_append_only_table_writes_atomic_batches_as_plain_parquet(spark, tmp_path):
    def create_df(*rows):
        return spark.createDataFrame(rows, "key int, n int")

    append_only_table = AppendOnlyTable(spark, str(tmp_path), "key int, n int")
    assert append_only_table.latest(["key"]).isEmpty()
    append_only_table.append(create_df((1, 1), (3, 3)))
    with expect_crash_before_write("batch="):
        append_only_table.append(create_df((3, 9)))
    assert append_only_table.append(create_df((1, None), (2, 6))) == 2
    assert_rows_equal(
        collect_rows(append_only_table.latest(["key"])), [(1, None), (2, 6), (3, 3)]
    )
    assert_rows_equal(
        collect_rows(spark.read.parquet(str(tmp_path)), "batch"),
        [(1,), (1,), (2,), (2,)],
    )


def test_return_history_picks_up_appended_and_overwritten_feed_files(spark, tmp_path):
    def merge_and_compare() -> None:
        merged_df = market_loads.merge_return_files(
            Warehouse(spark, input_dir), f"{tmp_path}/out"
        )
        assert_matches_sql(merged_df, input_dir, loads_sql.MERGE_RETURN_FILES)

    input_dir = write_tables(
        tmp_path, return_files=generate_edge_case_tables()["return_files"]
    )
    feed_rows = [
        row
        for row in generate_edge_case_tables()["benchmark_returns"]
        if row["trade_date"] >= AS_OF
    ]
    for batch in (feed_rows[::2], feed_rows[1::2]):
        append_table_file(tmp_path, "benchmark_returns", batch)
        merge_and_compare()
    for file in tmp_path.glob("benchmark_returns.parquet/*"):
        pq.write_table(build_arrow_table("benchmark_returns", feed_rows[:9]), file)
    merge_and_compare()


def test_positions_pick_up_changed_holdings_and_imports_take_precedence(
    spark, tmp_path
):
    def merge_and_collect(subdir: str) -> list[tuple]:
        household_loads.merge_broker_holdings(
            Warehouse(spark, input_dir), f"{tmp_path}/{subdir}"
        )
        output_warehouse = Warehouse(
            spark, tables={"holdings": f"positions:{tmp_path}/{subdir}/positions"}
        )
        return collect_rows(output_warehouse.table("holdings"))

    input_dir = write_tables(tmp_path, **generate_edge_case_tables())
    initial_rows = merge_and_collect("kept")
    write_tables(
        tmp_path,
        holdings=[
            row | {"price": 3} for row in generate_edge_case_tables()["holdings"][::2]
        ],
    )
    updated_rows = merge_and_collect("kept")
    assert len(updated_rows) < len(initial_rows)
    assert_rows_equal(updated_rows, merge_and_collect("fresh"))
