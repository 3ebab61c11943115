"""Tests that a small incremental batch scans and writes few rows of a large table."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plumbline.plans.household_loads import (
    action_queue_table,
    merge_action_queue,
    merge_broker_holdings,
)
from plumbline.queries import streams_sql
from plumbline.sources.warehouse import Warehouse
from plumbline.streaming import actions, portfolios
from tests.builders import day, append_table_file, utc_timestamp, write_tables
from tests.comparison import assert_matches_sql, collect_rows
from tests.plans import count_rows_scanned

N_STORED_ROWS = 48_000


def measure_row_io(
    spark, output_dir: Path, workload: Callable[[], object]
) -> tuple[int, int]:
    """Run `workload` and return the number of rows scanned and the number written to `output_dir`."""
    existing_files = set(output_dir.rglob("*.parquet"))
    scanned = count_rows_scanned(spark, workload, output_dir / "_event-logs")
    new_files = set(output_dir.rglob("*.parquet")) - existing_files
    return scanned, sum(pq.read_metadata(file).num_rows for file in new_files)


@pytest.mark.parametrize(
    "job, statement",
    [
        (actions.ActionQueueStream, streams_sql.STREAM_ACTION_QUEUE),
        (actions.ActionResponsesStream, streams_sql.STREAM_ACTION_RESPONSES),
    ],
    ids=["queue", "responses"],
)
def test_late_event_updates_only_affected_action(spark, tmp_path, job, statement):
    def make_event(event_id: int, action_key: int, status: str, month: int) -> dict:
        created_at = utc_timestamp(f"{2020 + month // 12}-{1 + month % 12:02d}-15")
        return dict(
            event_id=event_id,
            action_id=f"a{action_key}",
            status=status,
            created_at=created_at,
        )

    append_table_file(
        tmp_path,
        job.source,
        [make_event(n, n, "suggested", n % 48) for n in range(N_STORED_ROWS)],
    )
    stream = job(Warehouse(spark, str(tmp_path)), str(tmp_path / "out"))
    stream.catch_up()
    append_table_file(
        tmp_path,
        job.source,
        [make_event(-2, 7, "suggested", 3), make_event(-1, 7, "accepted", 3)],
    )
    scanned, written = measure_row_io(spark, tmp_path / "out", stream.catch_up)
    assert 0 < scanned < N_STORED_ROWS / 10 and written < 60
    assert_matches_sql(stream.result(), str(tmp_path), statement)


@pytest.mark.parametrize(
    "job, statement",
    [
        (portfolios.PortfolioTilesStream, streams_sql.STREAM_PORTFOLIO_TILES),
        (portfolios.RebalanceNudgesStream, streams_sql.STREAM_REBALANCE_NUDGES),
    ],
    ids=["tiles", "nudges"],
)
def test_price_revision_revalues_only_affected_portfolios(
    spark, tmp_path, job, statement
):
    def make_close(iso_date: str, price: float, batch_id: str) -> dict:
        return dict(
            ticker="S1",
            trade_date=day(iso_date),
            close_price=price,
            vendor_batch_id=batch_id,
        )

    def make_holding(n: int) -> dict:
        ids = {"holding_id": n, "portfolio_id": n // 4, "symbol": f"S{n % 9_600}"}
        return {**ids, "asset_class": "ab"[n % 2], "quantity": 1, "price": 5}

    targets = [{"asset_class": "a", "target_weight": 0.5}]
    input_dir = write_tables(
        tmp_path, portfolios=[{"portfolio_id": 0, "policy_targets": targets}]
    )
    append_table_file(
        tmp_path, "holdings", [make_holding(n) for n in range(N_STORED_ROWS)]
    )
    stream = job(Warehouse(spark, input_dir), str(tmp_path / "out"))

    def ingest_and_count_writes(*closes: dict) -> int:
        append_table_file(tmp_path, job.source, list(closes))
        return measure_row_io(
            spark, tmp_path / "out" / job.name / "current", stream.catch_up
        )[1]

    assert (
        ingest_and_count_writes(
            *(make_close(f"2025-01-0{n}", n, "1") for n in (1, 2, 3))
        )
        == N_STORED_ROWS // 4
    )
    append_table_file(tmp_path, job.source, [make_close("2025-01-01", 9, "2")])
    scanned, written = measure_row_io(
        spark, tmp_path / "out" / job.name / "current", stream.catch_up
    )
    assert scanned < 100 and written == 0
    append_table_file(tmp_path, "holdings", [make_holding(N_STORED_ROWS)])
    assert (
        ingest_and_count_writes(make_close("2025-01-01", 8, "3"))
        == N_STORED_ROWS // 4 + 1
    )
    assert ingest_and_count_writes(make_close("2025-01-03", 9, "4")) == 5
    assert_matches_sql(stream.result(), input_dir, statement)


def test_new_imports_write_only_affected_portfolios(spark, tmp_path):
    def make_import(import_id: int, portfolio_id: int) -> dict:
        fields = {
            "import_id": import_id,
            "portfolio_id": portfolio_id,
            "payload_format": "csv",
        }
        payload = "symbol,quantity,price\nA,1,2"
        return {
            **fields,
            "received_at": utc_timestamp("2026-01-05"),
            "payload": payload,
        }

    holdings = [
        {"holding_id": n, "portfolio_id": n // 4, "symbol": "A"}
        for n in range(N_STORED_ROWS)
    ]
    warehouse = Warehouse(
        spark, write_tables(tmp_path, holdings=holdings, portfolios=[])
    )
    reviews = portfolios.BrokerImportReviewsStream(warehouse, str(tmp_path / "out"))

    def run_merge_and_reviews() -> None:
        merge_broker_holdings(warehouse, str(tmp_path / "out"))
        reviews.catch_up()

    append_table_file(
        tmp_path, "broker_imports", [make_import(n, n) for n in range(3_000)]
    )
    run_merge_and_reviews()
    append_table_file(
        tmp_path, "broker_imports", [make_import(9_000 + n, 100 * n) for n in range(50)]
    )
    # One position, change and review row per import, plus manifest rows for the two loaded files.
    assert (
        measure_row_io(spark, tmp_path / "out", run_merge_and_reviews)[1] == 3 * 50 + 2
    )
    assert reviews.result().count() == 3_020


def test_action_queue_merge_reprocesses_only_actions_in_new_files(spark, tmp_path):
    def make_event(event_id: int, action_key: int, status: str) -> dict:
        month = action_key * 48 // N_STORED_ROWS
        created_at = utc_timestamp(f"{2020 + month // 12}-{1 + month % 12:02d}-15")
        return dict(
            event_id=event_id,
            action_id=f"{action_key:05}",
            status=status,
            created_at=created_at,
        )

    def run_merge() -> None:
        merge_action_queue(
            Warehouse(spark, str(tmp_path)), day("2025-12-31"), f"{tmp_path}/out"
        )

    write_tables(tmp_path, holdings=[], portfolios=[])
    for start in range(0, N_STORED_ROWS, 1_000):
        executed_events = [
            make_event(n, n, "executed") for n in range(start, start + 1_000)
        ]
        append_table_file(tmp_path, "action_events", executed_events)
    run_merge()
    append_table_file(
        tmp_path,
        "action_events",
        [make_event(N_STORED_ROWS, 7, "failed"), make_event(7, 7, "executed")],
    )
    scanned, written = measure_row_io(spark, tmp_path / "out", run_merge)
    rows_per_month, manifest_rows = 1_000, 49
    assert (
        0 < scanned < N_STORED_ROWS / 10 and written == rows_per_month + manifest_rows
    )
    failed = (
        action_queue_table(spark, f"{tmp_path}/out")
        .read()
        .filter("status != 'executed'")
    )
    assert collect_rows(failed, "action_id", "status", "n_events") == [
        ("00007", "failed", 2)
    ]


@pytest.mark.parametrize(
    "job",
    [
        actions.ActionQueueStream,
        actions.ActionResponsesStream,
        portfolios.BrokerImportReviewsStream,
    ],
    ids=lambda job: job.name,
)
def test_batch_with_many_scattered_keys_avoids_full_scan(spark, tmp_path, job):
    def make_row(row_id: int, key: int, status: str) -> dict:
        timestamp = utc_timestamp(f"{2020 + key % 48 // 12}-{1 + key % 12:02d}-15")
        event = dict(
            event_id=row_id, action_id=f"a{key}", status=status, created_at=timestamp
        )
        broker_import = dict(
            import_id=row_id,
            portfolio_id=key,
            received_at=timestamp,
            payload_format="csv",
        )
        return {**event, **broker_import, "payload": "symbol,quantity,price\nA,1,2"}

    append_table_file(
        tmp_path,
        job.source,
        [make_row(n, n, "suggested") for n in range(N_STORED_ROWS)],
    )
    stream = job(
        Warehouse(spark, write_tables(tmp_path, portfolios=[])), str(tmp_path / "out")
    )
    stream.catch_up()
    append_table_file(
        tmp_path,
        job.source,
        [
            make_row(N_STORED_ROWS + n, n, "accepted")
            for n in range(0, N_STORED_ROWS, 24)
        ],
    )
    scanned, written = measure_row_io(spark, tmp_path / "out", stream.catch_up)
    # The scan count also includes every read of the batch's own checkpoint.
    assert scanned < 10 * 2_000 and written < 2_100
