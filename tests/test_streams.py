"""Tests that streams match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import pytest

from plumbline.queries import streams_sql
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming import actions, portfolios, returns
from tests.builders import day, append_table_file, write_tables
from tests.comparison import assert_matches_sql, collect_rows
from tests.odd_tables import generate_edge_case_tables
from tests.plans import expect_crash_before_write

COMMIT = "commits/0000000002"
BATCH = "batch=0000000002"

# Each job's class, and the path its second micro-batch writes to update the main table.
JOBS = {
    "STREAM_USD_RETURNS_UPSERT": (returns.UsdReturnsStream, f"days/{COMMIT}"),
    "STREAM_MONTHLY_RETURNS": (returns.MonthlyReturnsStream, f"months/{COMMIT}"),
    "STREAM_EXTREME_RETURN_ALERTS": (
        returns.ExtremeReturnAlertsStream,
        f"alerts/{COMMIT}",
    ),
    "STREAM_UNIVERSE_COVERAGE": (returns.UniverseCoverageStream, f"coverage/{COMMIT}"),
    "STREAM_FEED_FRESHNESS": (returns.FeedFreshnessStream, f"freshness/{COMMIT}"),
    "STREAM_PORTFOLIO_TILES": (portfolios.PortfolioTilesStream, f"current/{BATCH}"),
    "STREAM_REBALANCE_NUDGES": (portfolios.RebalanceNudgesStream, f"current/{BATCH}"),
    "STREAM_BROKER_IMPORT_REVIEWS": (
        portfolios.BrokerImportReviewsStream,
        f"reviews/{BATCH}",
    ),
    "STREAM_ACTION_QUEUE": (actions.ActionQueueStream, f"actions/{BATCH}"),
    "STREAM_ACTION_RESPONSES": (actions.ActionResponsesStream, f"responses/{COMMIT}"),
}


@pytest.mark.parametrize("name", JOBS, ids=str.lower)
def test_stream_matches_batch_sql_after_out_of_order_batches_and_crash(
    spark, tmp_path, name
):
    (job_class, crash_path), expected_sql = JOBS[name], getattr(streams_sql, name)
    input_dir = write_tables(tmp_path / "inputs", **generate_edge_case_tables())
    location = f"parquet:{tmp_path}/{job_class.source}.parquet"
    warehouse = Warehouse(spark, input_dir, tables={job_class.source: location})
    rows = generate_edge_case_tables()[job_class.source]

    def run_stream():
        return job_class(warehouse, str(tmp_path / "out")).catch_up(files_per_batch=1)

    append_table_file(tmp_path, job_class.source, rows[3::2])
    append_table_file(tmp_path, job_class.source, rows[4::2])
    with expect_crash_before_write(f"/{crash_path}"):
        run_stream()
    append_table_file(tmp_path, job_class.source, rows[:3])
    assert_matches_sql(run_stream(), input_dir, expected_sql)


def test_retracted_close_prices_fall_back_to_earlier_prices(spark, tmp_path):
    def build_price_row(iso_date: str, price: float | None, batch_id: str) -> dict:
        return dict(
            ticker="A",
            trade_date=day(iso_date),
            close_price=price,
            vendor_batch_id=batch_id,
        )

    holding = {
        "holding_id": 1,
        "portfolio_id": 1,
        "symbol": "A",
        "quantity": 2,
        "price": 99,
    }
    warehouse = Warehouse(spark, write_tables(tmp_path, holdings=[holding]))
    job = portfolios.PortfolioTilesStream(warehouse, str(tmp_path / "out"))

    dates = ["2022-01-03", "2023-01-03", "2024-01-03", "2025-01-03"]
    append_table_file(
        tmp_path,
        job.source,
        [build_price_row(*pair, "1") for pair in zip(dates, [1, 2, 4, 8])],
    )
    assert collect_rows(job.catch_up()) == [(1, 16, 8, day(dates[3]))]
    append_table_file(
        tmp_path,
        job.source,
        [build_price_row(dates[3], None, "2"), build_price_row(dates[2], 0, "2")],
    )
    assert collect_rows(job.catch_up()) == [(1, 4, 2, day(dates[1]))]


def test_running_stream_ingests_new_files_from_initially_empty_directory(
    spark, tmp_path
):
    job = returns.UsdReturnsStream(
        Warehouse(spark, str(tmp_path)), str(tmp_path / "out")
    )
    (tmp_path / f"{job.source}.parquet").mkdir()
    query = job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().isEmpty()
        append_table_file(
            tmp_path,
            job.source,
            [{"benchmark_id": "A", "trade_date": day("2025-01-03")}],
        )
        query.processAllAvailable()
        assert collect_rows(job.result(), "benchmark_id") == [("A",)]
    finally:
        query.stop()


def test_stream_reads_date_partitioned_source(spark, table, tmp_path):
    job = returns.UsdReturnsStream(
        Warehouse(spark, str(tmp_path)), str(tmp_path / "out")
    )
    rows = [("A", day("2025-01-03")), ("A", day("2025-02-03"))]
    writer = table(job.source, "benchmark_id trade_date", *rows).write.partitionBy(
        "trade_date"
    )
    writer.parquet(str(tmp_path / f"{job.source}.parquet"))
    assert sorted(collect_rows(job.catch_up(), "benchmark_id", "trade_date")) == rows
