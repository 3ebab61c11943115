"""Tests for source location resolution, schema enforcement and input parsing."""

import json
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from plumbline.cli import build_parser, run_job
from plumbline.functions.text import format_money, format_percent
from plumbline.operators.research.coverage import compute_universe_coverage
from plumbline.operators.returns import standardize_class_feeds, standardize_returns
from plumbline.sinks.exports import export_table
from plumbline.sources import remote
from plumbline.sources.broker_imports import (
    summarize_import_statuses,
    parse_broker_imports,
)
from plumbline.sources.documents import build_universe_table
from plumbline.sources.remote import RemoteWarehouse, fetch_universe_returns
from plumbline.sources.return_files import parse_return_files
from plumbline.sources.schemas import MissingColumnError, conform_to_schema
from plumbline.sources.warehouse import TableLocation, Warehouse
from tests.builders import AS_OF, NAN, day, dates_ending_on, write_tables
from tests.comparison import assert_rows_equal, collect_rows
from tests.odd_tables import generate_edge_case_tables
from tests.plans import get_executed_plan, override_spark_conf


def test_table_location_precedence_is_environment_then_settings_then_default(spark):
    warehouse = Warehouse(
        spark,
        tables={
            "holdings": "csv:/a",
            "portfolios": "json:/b",
            "benchmark_master": "Master_V2",
        },
        database="markets",
        schema="test",
        environ={"PLUMBLINE_TABLE_HOLDINGS": "orc:s3a://c", "PLUMBLINE_SCHEMA": "live"},
    )
    assert warehouse.locate("holdings") == TableLocation("orc", "s3a://c")
    assert warehouse.locate("portfolios") == TableLocation("json", "/b")
    assert warehouse.locate("benchmark_master") == TableLocation(
        "catalog", "MARKETS.LIVE.Master_V2"
    )
    assert warehouse.locate("return_files") == TableLocation(
        "catalog", "MARKETS.LIVE.return_files"
    )
    assert Warehouse(spark, "/d").locate("holdings") == TableLocation(
        "parquet", "/d/holdings.parquet"
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
@pytest.mark.parametrize("name", ["benchmark_master", "benchmark_returns_fx"])
def test_exports_round_trip_regardless_of_column_order(
    spark, tmp_path, name, file_format
):
    source_warehouse = Warehouse(
        spark, write_tables(tmp_path, **{name: generate_edge_case_tables()[name]})
    )
    source_df = source_warehouse.table(name, keep_nan=True)
    reordered_df = source_df.select(
        lit(1).alias("extra"), *map(str.upper, reversed(source_df.columns))
    )
    export_table(reordered_df, str(tmp_path), "copy", file_format)
    export_warehouse = Warehouse(
        spark, tables={name: f"{file_format}:{tmp_path}/copy.{file_format}"}
    )
    assert export_warehouse.table(name).dtypes == source_df.dtypes
    assert_rows_equal(
        collect_rows(export_warehouse.table(name)),
        collect_rows(source_warehouse.table(name)),
        tolerance=0,
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_missing_column_raises_error(spark, table, tmp_path, file_format):
    master_df = table("benchmark_master", "benchmark_id", ("A",))
    export_table(master_df.drop("region"), str(tmp_path), "master", file_format)
    location = f"{file_format}:{tmp_path}/master.{file_format}"
    warehouse = Warehouse(spark, tables={"benchmark_master": location})
    for read in (warehouse.table, warehouse.stream):
        with pytest.raises(MissingColumnError, match="region"):
            read("benchmark_master")


def test_decimals_are_cast_to_double(table):
    holdings_df = table("holdings", "holding_id", (1,)).withColumn(
        "price", lit(Decimal("1.25"))
    )
    assert collect_rows(conform_to_schema(holdings_df, "holdings"), "price") == [
        (1.25,)
    ]


def test_feeds_with_different_column_names_are_standardized_to_one_schema(spark):
    def build_feed(column: str, *rows):
        return spark.createDataFrame(
            rows, f"AS_OF_DATE date, BENCHMARK_ID string, {column} double"
        )

    feeds = {
        "equity": build_feed("DAILY_RETURN", (AS_OF, "A", 0.5)),
        "rates": build_feed("RETURN", (AS_OF, "B", NAN)),
        "credit": build_feed("RETURN"),
    }
    expected = [("equity", AS_OF, "A", 0.5), ("rates", AS_OF, "B", None)]
    assert_rows_equal(collect_rows(standardize_class_feeds(feeds)), expected)
    assert (
        standardize_returns(build_feed("PERF"), {"return": "perf"}).columns[-1]
        == "return"
    )
    with pytest.raises(MissingColumnError):
        standardize_returns(build_feed("PERF"))


def test_configured_universe_preserves_duplicates_and_empty_asset_classes(spark, table):
    asset_classes = {
        "twice": {"universe": ["A", "A"]},
        "silent": {"universe": ["B"]},
        "empty": {},
    }
    returns_df = table(
        "benchmark_returns", "benchmark_id trade_date", ("A", day("2001-01-01"))
    )
    result_df = compute_universe_coverage(
        build_universe_table(spark, asset_classes), returns_df, [AS_OF]
    )
    expected = [("twice", 0.5), ("silent", 0), ("empty", 1)]
    assert_rows_equal(collect_rows(result_df, "asset_class", "coverage"), expected)


def test_parses_csv_with_very_long_quoted_field(table):
    remark = '"' + 'a,""' * 100_000 + '"'
    csv_text = (
        f'REMARK,RETURN,BENCHMARK_ID,AS_OF_DATE\n{remark},1e-2," A,""1"" ",2025-12-31'
    )
    parsed_df = parse_return_files(
        table("return_files", "file_id csv_text", (1, csv_text))
    )
    assert collect_rows(parsed_df, "as_of_date", "benchmark_id", "return") == [
        (AS_OF, 'A,"1"', 0.01)
    ]


def test_broker_imports_report_statuses_and_rejection_reasons(table):
    # The payloads are synthetic, and most are intentionally malformed.
    payloads = [
        ("csv", "symbol,quantity,price\na,1,2"),
        ("csv", "symbol,quantity,price\na,1,2\n\n,1,2\nb,n/a,2\nc,1,$2"),
        ("csv", "symbol,price\na,2"),
        ("json", '{"holdings": [{"symbol": "a", "quantity": 1, "price": 2}]'),
        ("json", '{"holdings": []}'),
        ("xml", "<holdings/>"),
        ("csv", None),
    ]
    rows = [(import_id, *payload) for import_id, payload in enumerate(payloads)]
    imports_df = table("broker_imports", "import_id payload_format payload", *rows)
    records_df = parse_broker_imports(imports_df)
    statuses = collect_rows(
        summarize_import_statuses(records_df),
        "import_id",
        "n_accepted",
        "n_rejected",
        "status",
    )
    expected_readable = [
        (0, 1, 0, "accepted"),
        (1, 1, 3, "partly_accepted"),
        (2, 0, 1, "rejected"),
    ]
    assert_rows_equal(
        statuses,
        expected_readable
        + [(import_id, 0, 0, "unreadable") for import_id in range(3, 7)],
    )
    assert_rows_equal(
        collect_rows(
            records_df.filter("reason IS NOT NULL"), "import_id", "record_no", "reason"
        ),
        [
            (1, 2, "missing_symbol"),
            (1, 3, "bad_quantity"),
            (1, 4, "bad_price"),
            (2, 1, "bad_quantity"),
            (3, None, "malformed_json"),
            (4, None, "no_records"),
            (5, None, "unknown_format"),
            (6, None, "empty_payload"),
        ],
    )


def test_json_payload_must_be_a_single_object(table):
    # The payloads are synthetic, and all but the first two are intentionally malformed.
    valid_json = '{"holdings": [{"symbol": "a", "quantity": 1, "price": 2}]}'
    suffixes = [
        "",
        " \n",
        ',"x":1',
        ',"complete":true} junk',
        ',"x"]',
        "]",
        "}",
        f",{valid_json}",
        valid_json,
    ]
    payloads = [*(valid_json + suffix for suffix in suffixes), f"[{valid_json}]"]
    rows = [(import_id, "json", payload) for import_id, payload in enumerate(payloads)]
    imports_df = table("broker_imports", "import_id payload_format payload", *rows)
    records_df = parse_broker_imports(imports_df)
    reasons = [
        reason for _, reason in sorted(collect_rows(records_df, "import_id", "reason"))
    ]
    assert reasons == [None, None] + ["malformed_json"] * 8


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    name = "benchmark_returns_fx"
    source_warehouse = Warehouse(
        spark, write_tables(tmp_path, **{name: generate_edge_case_tables()[name]})
    )
    export_table(source_warehouse.table(name), str(tmp_path), "copy", "csv")
    build_warehouse = partial(
        Warehouse, spark, tables={name: f"csv:{tmp_path}/copy.csv"}
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        default_partitions_df, multiline_partitions_df = (
            build_warehouse(read_options=options)
            .table(name)
            .select(spark_partition_id())
            .distinct()
            for options in ({}, {name: {"multiLine": True}})
        )
        assert default_partitions_df.count() > multiline_partitions_df.count() == 1


def test_number_formatting_matches_python(spark):
    values = [
        numerator / divisor
        for numerator in range(-2500, 2500)
        for divisor in (2, 16, 200, 2000)
    ]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    formatted_df = df.select(
        "value",
        format_money("value"),
        format_percent("value"),
        format_percent("value", 0),
    )
    assert all(
        tuple(formatted) == (f"${value:,.0f}", f"{value:.1%}", f"{value:.0%}")
        for value, *formatted in formatted_df.collect()
    )


def test_environment_overrides_preserve_jdbc_option_case():
    base_warehouse = RemoteWarehouse({"sslMode": "off", "loginTimeout": "5"})
    environ = {
        "PLUMBLINE_JDBC_SSLMODE": "on",
        "PLUMBLINE_JDBC_ROLE": "analyst",
        "HOME": "/",
    }
    expected = {"sslMode": "on", "loginTimeout": "5", "role": "analyst"}
    assert base_warehouse.with_environment(environ).options == expected


@pytest.fixture(scope="module")
def database_url(spark, tmp_path_factory):
    """Return the URL of a Derby database in Spark's JVM with ten days of returns for two benchmarks."""
    log_path = tmp_path_factory.mktemp("database") / "derby.log"
    spark.sparkContext.setSystemProperty("derby.stream.error.file", str(log_path))
    rows = [
        (as_of_date, name, 0.5)
        for as_of_date in dates_ending_on(day("2026-01-02"), 10)
        for name in ("A", "B'")
    ]
    returns_df = spark.createDataFrame(
        rows, ["AS_OF_DATE", "BENCHMARK_ID", "DAILY_RETURN"]
    )
    writer = returns_df.write.option(
        "createTableColumnTypes", "BENCHMARK_ID VARCHAR(9)"
    )
    writer.jdbc("jdbc:derby:memory:market;create=true", "BENCHMARK_RETURNS")
    return "jdbc:derby:memory:market"


@pytest.mark.parametrize("max_pushed_ids, max_lists", [(1000, 1), (1, 2), (1, 1)])
def test_remote_returns_use_partitioned_reads_and_predicate_pushdown(
    table, database_url, monkeypatch, max_pushed_ids, max_lists
):
    monkeypatch.setattr(remote, "MAX_PUSHED_LISTS", max_lists)
    monkeypatch.setattr(remote, "MAX_PUSHED_IDS", max_pushed_ids)
    base_warehouse = RemoteWarehouse({"URL": "jdbc:unused"}, max_connections=3)
    warehouse = base_warehouse.with_environment({"PLUMBLINE_JDBC_URL": database_url})
    universe_df = table(
        "benchmark_universe", "asset_class benchmark_id", ("x", "B'"), ("x", "C")
    )
    result_df = fetch_universe_returns(warehouse, universe_df, AS_OF)
    assert_rows_equal(
        collect_rows(result_df),
        [("x", as_of_date, "B'", 0.5) for as_of_date in dates_ending_on(AS_OF, 8)],
    )
    plan = get_executed_plan(result_df)
    assert "numPartitions=3" in plan and "LessThanOrEqual(AS_OF_DATE" in plan
    assert ("In(BENCHMARK_ID" in plan) == (max_pushed_ids > 1)
    assert ("Or(EqualTo(BENCHMARK_ID" in plan) == (max_lists > 1)
    returns_df = remote.fetch_returns(warehouse, universe_df, AS_OF)
    assert set(collect_rows(returns_df, "benchmark_id")) == {("B'",)}


@pytest.mark.parametrize(
    "name, ids, n_parts",
    [
        ("SPREAD", ["0", "A'", "AB", "K", "K", "Z_", "a", "é", "", None], 4),
        ("STEMMED", [f"IX{number}" for number in range(100)], 4),
        ("QUOTED", ["'1", "'2"], 1),
        ("SINGLE", ["A"], 1),
    ],
)
def test_jdbc_read_partitioned_by_string_key_returns_all_rows(
    spark, database_url, name, ids, n_parts
):
    source_df = spark.createDataFrame(
        [(key,) for key in ids if key is not None], "ID string"
    )
    source_df.write.option("createTableColumnTypes", "ID VARCHAR(9)").jdbc(
        database_url, name
    )
    null_rows_sql = (
        f"UNION ALL SELECT MAX(ID) AS ID FROM {name} WHERE 1 = 0" * ids.count(None)
    )
    warehouse = RemoteWarehouse({"URL": database_url}, max_connections=4)
    result_df = warehouse.table(
        spark, f"(SELECT ID FROM {name} {null_rows_sql}) listed", "ID"
    )
    assert_rows_equal(collect_rows(result_df), [(key,) for key in ids])
    assert f"numPartitions={n_parts}" in get_executed_plan(result_df)


def test_daily_job_runs_with_only_settings_and_remote_returns(
    spark, database_url, tmp_path
):
    universe = {"x": {"universe": ["A", "C"]}}
    settings = {"universe": universe, "remote": {"options": {"url": database_url}}}
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    path_args = [
        "--settings",
        str(tmp_path / "settings.json"),
        "--output",
        str(tmp_path),
    ]
    argv = ["daily", "--remote-returns", "--as-of", "2025-12-31", *path_args]
    run_job(spark, build_parser().parse_args(argv))
    alerts_df = spark.read.parquet(str(tmp_path / "alerts/daily"))
    assert collect_rows(alerts_df, "title") == [
        ("Data quality alert: x coverage 50.0% on 2025-12-31",)
    ]
