"""Publishing behind the quality gate."""

import pytest

from plumbline.plans.gated_publishing import read_live_returns, publish_gated_returns
from plumbline.sources.warehouse import Warehouse
from tests.builders import AS_OF, NAN, day, dates_ending_on, write_tables
from tests.comparison import assert_rows_equal, collect_rows
from tests.plans import (
    measure_max_task_shuffle_rows,
    count_rows_scanned,
    override_spark_conf,
    measure_shuffle_writes,
    expect_crash_before_write,
)

NEXT_DAY = day("2026-01-01")


def build_return_rows(name: str, values: list, lag: int = 0) -> list[dict]:
    return [
        {"benchmark_id": name, "trade_date": each, "total_return_local": value}
        for each, value in zip(dates_ending_on(AS_OF, len(values) + lag), values)
    ]


def universe(classes: dict[str, str]) -> list[dict]:
    entries = [
        (name, member)
        for name, members in classes.items()
        for member in members or [None]
    ]
    return [
        {"entry_id": at, "asset_class": name, "benchmark_id": member, "max_lag_days": 2}
        for at, (name, member) in enumerate(entries)
    ]


def test_each_check_fails_only_beyond_its_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("plumbline.plans.gated_publishing.CLASSES_PER_WRITE", 3)
    returns = [row for name in "abcd" for row in build_return_rows(name, [0.3], lag=2)]
    returns += (
        build_return_rows("s", [0.0], lag=3)
        + build_return_rows("x", [NAN] + [0.0] * 99)
        + build_return_rows("y", [-0.31])
    )
    cases = {
        "": ("abcd?", "published"),
        "a/b": ("abc?", "low_coverage"),
        "fresh": ("abcds", "published"),
        "Fresh": ("abcs", "stale"),
        "clean": ("x", "published"),
        "dirty": ("xy", "bad_values"),
        "none": ("", "empty"),
    }
    entries = universe({name: members for name, (members, _) in cases.items()})
    folder = write_tables(
        tmp_path, benchmark_returns=returns, benchmark_universe=entries
    )
    verdicts = publish_gated_returns(Warehouse(spark, folder), AS_OF, folder)
    assert dict(collect_rows(verdicts, "asset_class", "verdict")) == {
        n: cases[n][1] for n in cases
    }
    live = read_live_returns(spark, folder)
    assert live.columns == ["asset_class", "as_of_date", "benchmark_id", "return"]
    assert dict(live.groupBy("asset_class").count().collect()) == {
        "": 4,
        "fresh": 5,
        "clean": 100,
    }


def test_a_failing_or_stopped_load_leaves_the_last_good_one(spark, tmp_path):
    def run(as_of, **values) -> list[tuple]:
        write_tables(
            tmp_path,
            benchmark_returns=[build_return_rows(n, [values[n]])[0] for n in values],
        )
        verdicts = publish_gated_returns(Warehouse(spark, folder), as_of, folder)
        return sorted(collect_rows(verdicts, "asset_class", "verdict", "live_as_of"))

    def live() -> dict:
        return dict(
            collect_rows(read_live_returns(spark, folder), "benchmark_id", "return")
        )

    folder = write_tables(
        tmp_path, benchmark_universe=universe({"one": "a", "two": "b"})
    )
    run(AS_OF, a=0.1, b=0.1)
    with expect_crash_before_write("live.json"):
        run(NEXT_DAY, a=0.2, b=20.0)
    assert live() == {"a": 0.1, "b": 0.1}
    for _ in range(2):
        outcomes = [("one", "published", NEXT_DAY), ("two", "bad_values", AS_OF)]
        assert run(NEXT_DAY, a=0.2, b=20.0) == outcomes and live() == {
            "a": 0.2,
            "b": 0.1,
        }
    history = spark.read.parquet(f"{folder}/gate_verdicts")
    assert_rows_equal(collect_rows(history, "as_of"), [(AS_OF,), (NEXT_DAY,)] * 2)


def test_the_checks_need_no_scan_of_their_own(spark, tmp_path):
    returns = build_return_rows("a", [9.0] * 10_000)
    entries = universe({"one": "a"})
    folder = write_tables(
        tmp_path, benchmark_returns=returns, benchmark_universe=entries
    )

    def work() -> None:
        verdicts = publish_gated_returns(Warehouse(spark, folder), AS_OF, folder)
        assert collect_rows(verdicts, "n_bad", "live_rows") == [(10_000, 0)]

    assert 10_000 <= count_rows_scanned(spark, work, tmp_path / "log") < 10_010


def test_unlisted_benchmarks_are_not_shuffled(spark, tmp_path):
    returns = build_return_rows("a", [0.0] * 100) + build_return_rows(
        "unlisted", [0.0] * 5_000
    )
    entries = universe({"one": "a"})
    folder = write_tables(
        tmp_path, benchmark_returns=returns, benchmark_universe=entries
    )

    def work() -> None:
        verdicts = publish_gated_returns(Warehouse(spark, folder), AS_OF, folder)
        assert collect_rows(verdicts, "n_rows", "live_rows") == [(100, 100)]

    n_rows, _ = measure_shuffle_writes(spark, work, tmp_path / "log")
    assert n_rows < 250


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_copies_revisions_and_null_ids_change_no_load(spark, tmp_path, threshold):
    (row,) = build_return_rows("a", [0.1])
    revised = row | {"total_return_local": None, "vendor_batch_id": "B"}
    returns = [row, revised] * 2_000 + [
        row | {"benchmark_id": None},
        row | {"trade_date": None},
    ]
    entries = universe({"one": "aa", "two": "a", "none": ""})
    folder = write_tables(
        tmp_path, benchmark_returns=returns, benchmark_universe=entries
    )

    def work() -> None:
        verdicts = publish_gated_returns(Warehouse(spark, folder), AS_OF, folder)
        expected = [("one", 1, 1, 0.5), ("two", 1, 1, 1.0), ("none", 0, 0, 1.0)]
        assert_rows_equal(
            collect_rows(verdicts, "asset_class", "n_rows", "n_bad", "coverage"),
            expected,
        )

    with override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        assert measure_max_task_shuffle_rows(spark, work, tmp_path / "log") < 20
