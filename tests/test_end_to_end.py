"""End-to-end tests for the load-to-analytics pipelines, the risk job and the dashboards."""

import json

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from plumbline.cli import build_parser, run_job
from plumbline.operators.benchmarks.dashboards import flatten_feed
from plumbline.operators.portfolio.valuation import (
    compute_portfolio_totals,
    value_holdings,
)
from plumbline.plans import benchmark_analytics
from plumbline.plans.end_to_end import review_merged_book
from plumbline.queries import (
    loads_sql,
    portfolios,
    portfolios_sql,
    research,
    streams_sql,
)
from plumbline.session import reliable_checkpoint
from plumbline.sinks.dated import publish_tables
from plumbline.sources.formats import READ_OPTIONS
from plumbline.sources.warehouse import Warehouse
from tests.builders import AS_OF, day, dates_ending_on, utc_timestamp, write_tables
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    collect_rows,
    run_sql,
)
from tests.odd_tables import generate_edge_case_tables
from tests.plans import (
    LARGE_SCALE_SETTINGS,
    measure_max_task_shuffle_rows,
    count_rows_scanned,
    override_spark_conf,
    measure_shuffle_writes,
    expect_crash_before_write,
)


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


def query_records(input_dir: str, statement: str) -> list[dict]:
    return run_sql(input_dir, statement).to_pylist()


def run_command(spark, job: str, input_dir: str, output_dir, settings: dict) -> None:
    settings_file = output_dir / "settings.json"
    settings_file.write_text(json.dumps(settings))
    path_args = [
        "--input",
        input_dir,
        "--output",
        str(output_dir),
        "--settings",
        str(settings_file),
    ]
    run_job(spark, build_parser().parse_args([job, "--as-of", str(AS_OF), *path_args]))


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_merged_book_review_matches_review_of_premerged_tables(
    spark, odd_folder, tmp_path, tables
):
    input_dir = odd_folder if tables == "odd" else data_dir("sf0.001")
    merged_positions_sql = f"""
        WITH {loads_sql.IMPORTED_POSITIONS}
        SELECT * REPLACE (row_number() OVER () AS holding_id) FROM (
            SELECT portfolio_id, import_id, symbol, quantity, price, asset_class
            FROM newest_imported
            UNION ALL BY NAME SELECT * FROM holdings ANTI JOIN imported USING (portfolio_id))
    """
    positions = query_records(input_dir, merged_positions_sql)
    merged_dir = write_tables(
        tmp_path,
        holdings=positions,
        portfolios=query_records(input_dir, "FROM portfolios"),
        prices_snapshots=query_records(input_dir, loads_sql.MERGE_PRICE_REVISIONS),
    )
    actual = reliable_checkpoint(
        portfolios.merged_book_review_run(spark, input_dir, AS_OF)
    )
    review = actual.drop("import_id", "weight_sum", "market_value")
    assert_matches_sql(review, merged_dir, portfolios_sql.PORTFOLIO_REVIEW_RUN)
    market_values_sql = (
        f"SELECT portfolio_id, market_value FROM ({streams_sql.STREAM_PORTFOLIO_TILES})"
    )
    assert_matches_sql(
        actual.select("portfolio_id", "market_value"), merged_dir, market_values_sql
    )

    expected_imports = {(row["portfolio_id"], row["import_id"]) for row in positions}
    assert set(collect_rows(actual, "portfolio_id", "import_id")) == expected_imports
    for total, weight_sum in collect_rows(actual, "total_value", "weight_sum"):
        assert weight_sum == (pytest.approx(1) if total else None)


def test_imported_position_ids_are_stable_and_rounding_error_totals_are_zero(
    spark, tmp_path
):
    payload = "symbol,quantity,price\nA,1,0.1\nA,1,0.2\nB,-1,0.3"
    import_fields = {
        "received_at": utc_timestamp("2026-01-05"),
        "payload_format": "csv",
        "payload": payload,
    }
    imports = [
        {"import_id": key, "portfolio_id": key, **import_fields}
        for key in (0, -5, 1 << 60)
    ]
    empty_tables = dict.fromkeys(["holdings", "portfolios", "prices_snapshots"], [])
    warehouse = Warehouse(
        spark, write_tables(tmp_path, broker_imports=imports, **empty_tables)
    )
    with expect_crash_before_write("positions/batch=0000000002"):
        review_merged_book(warehouse, AS_OF, f"{tmp_path}/stopped")

    runs = [
        review_merged_book(warehouse, AS_OF, f"{tmp_path}/{run}")
        for run in ("stopped", "new")
    ]
    ids = [
        sorted(collect_rows(outputs["holdings"], "holding_id", "price"))
        for outputs in runs
    ]
    assert ids[0] == ids[1] and len(dict(ids[0])) == 9
    assert (
        collect_rows(runs[0]["snapshots"], "total_value", "herfindahl_index")
        == [(0, None)] * 3
    )
    assert collect_rows(runs[0]["holdings"], "weight") == [(None,)] * 9


def test_review_resolves_positions_once_and_does_not_shuffle_merged_prices(
    spark, tmp_path
):
    n_rows = 20_000
    holding_fields = {"symbol": "T0", "quantity": 1, "price": 2, "asset_class": "x"}
    quote = {"close_price": 3, "adjusted_close": 3}
    broker_import = {
        "payload_format": "csv",
        "payload": "symbol,quantity,price\nT0,1,2",
    }
    broker_import |= {
        "import_id": 1,
        "portfolio_id": 0,
        "received_at": utc_timestamp("2026-01-05"),
    }
    input_dir = write_tables(
        tmp_path,
        holdings=[
            {"holding_id": i, "portfolio_id": i // 1000, **holding_fields}
            for i in range(n_rows)
        ],
        prices_snapshots=[
            {"ticker": f"T{i}", "trade_date": trade_date, **quote}
            for i in range(20)
            for trade_date in dates_ending_on(AS_OF, n_rows // 20)
        ],
        broker_imports=[broker_import],
        portfolios=[],
    )

    def run_and_verify() -> None:
        tiles = review_merged_book(
            Warehouse(spark, input_dir), AS_OF, f"{tmp_path}/out"
        )["tiles"]
        assert sorted(collect_rows(tiles, "market_value")) == [(3,)] + [(3000,)] * 19

    run_and_verify()
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        n_shuffled, _ = measure_shuffle_writes(spark, run_and_verify, tmp_path / "log")
    # Positions are shuffled for three joins: with imports, totals and quotes.
    assert n_shuffled < 3.5 * n_rows


def test_review_avoids_redundant_scans_of_positions_and_prices(spark, tmp_path):
    n_rows = 10_000
    holding_fields = {"symbol": "T0", "quantity": 1, "price": 2, "asset_class": "x"}
    quote = {"close_price": 3, "adjusted_close": 3}
    input_dir = write_tables(
        tmp_path,
        holdings=[
            {"holding_id": i, "portfolio_id": i // 1000, **holding_fields}
            for i in range(n_rows)
        ],
        prices_snapshots=[
            {"ticker": f"T{i}", "trade_date": trade_date, **quote}
            for i in range(100)
            for trade_date in dates_ending_on(AS_OF, n_rows // 100)
        ],
        broker_imports=[],
        portfolios=[],
    )

    def run_and_verify() -> None:
        actual = portfolios.merged_book_review_run(spark, input_dir, AS_OF)
        assert_rows_equal(
            collect_rows(actual, "weight_sum", "market_value"), [(1, 3000)] * 10
        )

    # Positions are scanned for the copy, asset class totals, largest positions, weights and tiles.
    # Prices are scanned for the quarantine, merge and closes, plus one batch for an emptiness check.
    assert count_rows_scanned(spark, run_and_verify, tmp_path / "log") < 8.9 * n_rows


def test_precomputed_totals_give_same_weights_on_edge_case_rows(table):
    rows = [
        (1, 1, 1, 2.0),
        (1, 1, 1, 2.0),
        (2, 1, None, 1.0),
        (None, 1, 1, 4.0),
        (3, None, 1, 1.0),
    ]
    rows += [(4, 2, 1, 1.0), (5, 2, -1, 1.0), (6, 3, None, None)]
    holdings = table("holdings", "holding_id portfolio_id quantity price", *rows)
    actual = value_holdings(holdings, totals=compute_portfolio_totals(holdings))
    assert_rows_equal(collect_rows(actual), collect_rows(value_holdings(holdings)))


def test_omnibus_portfolio_joins_precomputed_total_without_skew(spark, tmp_path):
    columns = (
        "id holding_id",
        "0L portfolio_id",
        "1d quantity",
        "1d price",
        "'x' asset_class",
    )
    holdings = spark.range(200_000).selectExpr(*columns)
    totals = reliable_checkpoint(compute_portfolio_totals(holdings))

    def run_and_verify() -> None:
        weights = value_holdings(holdings, totals=totals).groupBy("weight").count()
        assert collect_rows(weights) == [(1 / 200_000, 200_000)]

    with override_spark_conf(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        assert measure_max_task_shuffle_rows(spark, run_and_verify, tmp_path) < 40_000


def test_published_tables_use_zstd_unless_session_sets_codec(spark, tmp_path):
    def publish_and_get_codec(session, name: str) -> str:
        publish_tables(
            str(tmp_path), AS_OF, **{name: session.range(0, 5, numPartitions=1)}
        )
        file = next((tmp_path / name).rglob("part-*.parquet"))
        return pq.read_metadata(file).row_group(0).column(0).compression

    snappy_session = spark.newSession()
    snappy_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert (
        publish_and_get_codec(spark, "usual"),
        publish_and_get_codec(snappy_session, "chosen"),
    ) == ("ZSTD", "SNAPPY")


def test_merged_returns_research_matches_research_on_premerged_feed(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    as_of = day("2026-01-16")
    history = run_sql(input_dir, loads_sql.MERGE_RETURN_FILES)
    universe = query_records(input_dir, "FROM benchmark_universe")
    write_tables(
        tmp_path, benchmark_returns=history.to_pylist(), benchmark_universe=universe
    )
    expected = research.daily_cross_asset_run(spark, str(tmp_path), as_of)
    actual = research.merged_returns_research_run(spark, input_dir).toArrow()
    assert_rows_equal(collect_rows(actual, *expected.columns), collect_rows(expected))

    rows_to_date = history.filter(
        pc.less_equal(history["trade_date"], as_of)
    ).to_pylist()
    for asset_class, *freshness in collect_rows(
        actual, "asset_class", "latest_date", "n_from_files"
    ):
        members = {
            entry["benchmark_id"]
            for entry in universe
            if entry["asset_class"] == asset_class
        }
        class_rows = [row for row in rows_to_date if row["benchmark_id"] in members]
        latest_date = max((row["trade_date"] for row in class_rows), default=None)
        assert freshness == [
            latest_date,
            sum(row["file_id"] is not None for row in class_rows),
        ]


def test_feed_is_written_to_configured_path_without_risk_metrics(
    spark, odd_folder, tmp_path
):
    files = ["site/near.json", f"{tmp_path}/elsewhere/far.json"]
    feeds = [
        {"cadence": "daily", "name": f"f{i}", "file": file}
        for i, file in enumerate(files)
    ]
    run_command(
        spark, "merged-research", odd_folder, tmp_path, {"research": {"feeds": feeds}}
    )
    for file in files:
        data = json.loads((tmp_path / file).read_text("utf-8"))["data"]
        assert list(data) == ["diagnostics", "factor_timing", "saa"]


def test_risk_job_applies_configured_settings(spark, tmp_path):
    series = {
        "late": [None, None, 0.1, 0.2],
        "lead": [0, 0.1, 0.2, 0.3],
        "foe": [9, 0.3, 0.2, 0.1],
    }
    returns = [
        {
            "benchmark_id": name,
            "trade_date": day(f"2025-12-1{i}"),
            "total_return_local": value,
        }
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    entries = enumerate([*series, "absent"])
    universe = [
        {"entry_id": i, "asset_class": "x", "benchmark_id": name} for i, name in entries
    ]
    input_dir = write_tables(
        tmp_path, benchmark_returns=returns, benchmark_universe=universe
    )
    risk_settings = {
        "vol_lookback_days": 2,
        "corr_lookback_days": 3,
        "min_data_coverage": 1,
    }
    run_command(
        spark,
        "risk-metrics",
        input_dir,
        tmp_path,
        {"research": {"risk": risk_settings}},
    )

    table_names = "volatility", "correlations"
    outputs = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in table_names}
    assert_rows_equal(
        collect_rows(outputs["volatility"], "benchmark_id", "volatility", "as_of"),
        [
            *((name, (0.005 * 252) ** 0.5, AS_OF) for name in series),
            ("absent", None, AS_OF),
        ],
    )
    expected_metrics = {
        "lead": (3, 1.0),
        "foe": (3, -1.0),
        "late": (None, None),
        "absent": (None, None),
    }
    assert_rows_equal(
        collect_rows(
            outputs["correlations"],
            "benchmark_id",
            "lead_id",
            "n_shared",
            "correlation",
        ),
        [(name, "lead", *metrics) for name, metrics in expected_metrics.items()],
    )


@pytest.mark.parametrize("name", ["composition", "valuation", "attribution"])
def test_dashboard_json_and_csv_have_same_rows(spark, odd_folder, tmp_path, name):
    job = f"benchmark-{name}"
    feed_dir = tmp_path / "site" / "feeds"
    publish = getattr(benchmark_analytics, f"publish_{name}")
    json_df = flatten_feed(publish(Warehouse(spark, odd_folder), AS_OF, str(feed_dir)))
    expected = collect_rows(json_df)
    run_command(spark, job, odd_folder, tmp_path, {"dashboards": {job: "site/feeds"}})

    reader = spark.read.schema(json_df.schema).options(**READ_OPTIONS["csv"])
    assert_rows_equal(
        collect_rows(reader.csv(f"{feed_dir}/benchmark_{name}.csv")), expected
    )
    assert expected and len(list(feed_dir.glob("_replaced/*"))) == 2


@pytest.mark.parametrize(
    "job, tables",
    [
        ("tax-lots", ["trades", "realized_gains", "open_lots"]),
        ("orders", ["orders", "block_orders", "crossed_orders"]),
        ("feed-breaks", ["feed_segments", "break_causes", "feed_repairs"]),
        ("nearest-benchmarks", ["neighbors", "neighbor_search", "proxy_fits"]),
        ("signal-significance", ["signal_significance", "signal_step_down"]),
        ("active-management", ["target_drift", "active_returns"]),
        ("saa-proposals", ["proposed_weights"]),
    ],
)
def test_job_publishes_tables_to_as_of_partition(
    spark, odd_folder, tmp_path, job, tables
):
    run_command(spark, job, odd_folder, tmp_path, {})
    for name in tables:
        assert set(collect_rows(spark.read.parquet(f"{tmp_path}/{name}"), "as_of")) == {
            (AS_OF,)
        }


def test_quality_gate_applies_configured_thresholds(spark, odd_folder, tmp_path):
    lenient_thresholds = {
        "min_coverage": 0,
        "max_stale_percent": 100,
        "max_bad_percent": 100,
    }
    run_command(
        spark,
        "gated-returns",
        odd_folder,
        tmp_path,
        {"research": {"gate": lenient_thresholds}},
    )
    verdicts = collect_rows(spark.read.parquet(f"{tmp_path}/gate_verdicts"), "verdict")
    assert set(verdicts) == {("published",), ("empty",)}
