"""Tests for the query plan properties that let reports scale to large and skewed inputs."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from plumbline.operators.benchmarks.composition import (
    compute_constituent_drift,
    compute_rebalance_turnover,
)
from plumbline.operators.benchmarks.membership import (
    build_member_spans,
    filter_latest_lists,
    with_benchmark_names,
)
from plumbline.operators.portfolio.exposure import estimate_symbol_reach
from plumbline.operators.portfolio.marking import mark_to_market
from plumbline.operators.portfolio.valuation import value_holdings
from plumbline.operators.portfolio.value_at_risk import partition_into_tiles
from plumbline.operators.relational import (
    lookup_join,
    salted_join,
    salted_lookup_join,
    sort_with_salt,
    with_group_totals,
)
from plumbline.operators.research.similarity import find_lsh_candidate_pairs
from plumbline.plans.household_loads import merge_broker_holdings, positions_table
from plumbline.queries import (
    benchmarks,
    benchmarks_sql,
    models,
    portfolios,
    portfolios_sql,
    quality,
    research,
)
from plumbline.session import reliable_checkpoint
from plumbline.sinks.merged import MergedTable
from plumbline.sources.warehouse import Warehouse
from tests.builders import utc_timestamp
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    collect_rows,
)
from tests.plans import (
    LARGE_SCALE_SETTINGS,
    get_executed_plan,
    measure_peak_task_memory,
    measure_max_task_shuffle_rows,
    override_spark_conf,
)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of 600,000 rows, a third of which share one hot key."""
    with override_spark_conf(spark, LARGE_SCALE_SETTINGS):
        key = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 12))
        yield spark.range(0, 600_000, numPartitions=16).withColumn("key", key)


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition.

    Hashes every column so that whole rows are shuffled, since Spark splits partitions by bytes.
    """
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


def test_lookup_join_splits_hot_key_unlike_plain_join(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(lookup_df, "key")) > 0.33
    assert largest_task_share(lookup_join(skewed, lookup_df, "key")) < 0.05


def test_salted_join_distributes_duplicates_on_either_side(skewed):
    duplicates_df = skewed.select("key").coalesce(1)
    keys_df = skewed.select("key").distinct()
    for sides in [(duplicates_df, keys_df), (keys_df, duplicates_df)]:
        assert largest_task_share(salted_join(*sides, "key", rows_per_slice=1000)) < 0.1
    assert (
        largest_task_share(salted_join(skewed, keys_df, "key", rows_per_slice=1000))
        < 0.06
    )


def test_salted_join_matches_plain_join(spark):
    left_df = spark.range(60).withColumn("key", nullif(col("id") % 4, lit(3)))
    right_df = spark.range(30).selectExpr(
        "nullif(least(id, 2), 1) AS key", "id AS other"
    )
    salted_df = salted_join(left_df, right_df, "key", rows_per_slice=4)
    assert_rows_equal(
        collect_rows(salted_df), collect_rows(left_df.join(right_df, "key"))
    )


def test_salted_join_partitioning_is_deterministic_when_retry_reorders_rows(spark):
    def get_partition_assignments(sort_expr: str) -> list[tuple]:
        left_df = spark.range(0, 200, numPartitions=2).sortWithinPartitions(
            expr(sort_expr)
        )
        left_df = reliable_checkpoint(
            left_df.selectExpr("id DIV 1000 AS key", "id % 70 AS value")
        )
        joined_df = salted_join(
            left_df, spark.range(1).toDF("key"), "key", rows_per_slice=10
        )
        return collect_rows(
            joined_df.select("value", spark_partition_id().alias("task"))
        )

    assert len({task for _, task in get_partition_assignments("id")}) > 4
    assert_rows_equal(get_partition_assignments("id"), get_partition_assignments("-id"))


def test_salted_sort_splits_hot_key(skewed):
    duplicates_df = skewed.select("key").coalesce(2)
    assert (
        largest_task_share(reliable_checkpoint(sort_with_salt(duplicates_df, "key")))
        < 0.06
    )


def test_valuation_avoids_skew_on_omnibus_portfolio(skewed):
    holdings_df = skewed.selectExpr(
        "id holding_id", "key portfolio_id", "1d quantity", "2d price"
    )
    assert largest_task_share(value_holdings(holdings_df)) < 0.06


@pytest.mark.parametrize(
    "report",
    [
        benchmarks.attribution_fact,
        benchmarks.attribution_fact_point_in_time,
        benchmarks.return_contribution,
        benchmarks.sector_country_tilts,
        benchmarks.weighted_fundamentals,
        models.risk_factor_zscores,
        models.volatility,
        portfolios.action_plan,
        portfolios.portfolio_daily_pnl,
        portfolios.stress_tests,
        quality.feed_gaps,
    ],
)
def test_reports_use_equi_joins_and_no_python_udfs(spark, report):
    plan = get_executed_plan(report(spark, data_dir("sf0.001")))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_top_positions_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(portfolios.top_positions(spark, data_dir("sf0.001")))
    assert "row_number(), 5, Partial" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    input_dir = data_dir("sf0.001")
    scan_plan = get_executed_plan(research.scan_benchmark_returns(spark, input_dir))
    assert (
        "LessThanOrEqual(trade_date,2025-12-31)" in scan_plan
        and "vendor_batch_id" not in scan_plan
    )
    fact_plan = get_executed_plan(benchmarks.attribution_fact(spark, input_dir))
    assert "GreaterThanOrEqual(trade_date,2025-06-30)" in fact_plan
    growth_plan = get_executed_plan(portfolios.project_growth(spark, input_dir))
    assert "action_templates:struct<monthly_contribution:double>" in growth_plan


@pytest.fixture
def unaided(spark, skewed):
    """Yield the skewed DataFrame with AQE skew join handling disabled."""
    with override_spark_conf(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        yield skewed


def test_group_totals_and_salted_lookup_distribute_hot_and_null_keys(unaided):
    totals_df = with_group_totals(unaided, "key", "id", count=(F.sum, lit(1)))
    counts_df = unaided.groupBy("key").count()
    assert largest_task_share(totals_df) < 0.1
    assert totals_df.select("key", "count").distinct().exceptAll(counts_df).isEmpty()
    for facts_df in (unaided, unaided.replace(-1, None, "key")):
        assert (
            largest_task_share(
                salted_lookup_join(facts_df, counts_df, "key", ["id"], "left")
            )
            < 0.06
        )


def test_mark_to_market_avoids_skew_on_hot_symbol(unaided):
    holdings_df = unaided.selectExpr("id holding_id", "string(key) symbol", "1d price")
    quote_columns = (
        "string(key) ticker",
        "DATE '2025-01-02' trade_date",
        "2d usd_close",
        "1 rank",
    )
    closes_df = unaided.selectExpr(*quote_columns).distinct()
    assert largest_task_share(mark_to_market(holdings_df, closes_df)) < 0.06


def test_owner_join_avoids_skew_on_omnibus_portfolio(spark, unaided, tmp_path):
    columns = "id holding_id", "key portfolio_id", "string(id % 7) symbol"
    holdings_df = unaided.selectExpr(*columns, "1d quantity", "2d price")
    owners_df = spark.range(-1, 50_000).selectExpr("id portfolio_id", "id user_id")
    assert (
        measure_max_task_shuffle_rows(
            spark, estimate_symbol_reach(holdings_df, owners_df).collect, tmp_path
        )
        < 40_000
    )


def test_large_upsert_avoids_skew_on_unmatched_hot_key(
    spark, unaided, tmp_path, monkeypatch
):
    monkeypatch.setattr("plumbline.sinks.merged.MAX_BROADCAST_KEYS", 0)
    target_table = MergedTable(
        spark, str(tmp_path / "table"), "key bigint, id bigint", ["key"]
    )
    target_table.replace(unaided)
    upsert = partial(
        target_table.upsert, spark.range(1_000).withColumn("key", col("id"))
    )
    assert measure_max_task_shuffle_rows(spark, upsert, tmp_path / "log") < 40_000
    assert target_table.read().count() == 600_000 - 7 * 1_000


def test_broker_merge_avoids_skew_when_replacing_omnibus_portfolio(
    spark, table, unaided, tmp_path
):
    columns = (
        "id holding_id",
        "key portfolio_id",
        "string(id % 7) symbol",
        "1d quantity",
    )
    holdings_df = unaided.selectExpr(*columns).unionByName(
        table("holdings"), allowMissingColumns=True
    )
    import_row = (
        1,
        -1,
        utc_timestamp("2026-01-05"),
        "csv",
        "symbol,quantity,price\nA,1,2",
    )
    imports_df = table(
        "broker_imports",
        "import_id portfolio_id received_at payload_format payload",
        import_row,
    )
    warehouse = Warehouse(
        spark, frames={"holdings": holdings_df, "broker_imports": imports_df}
    )
    merge = partial(merge_broker_holdings, warehouse, str(tmp_path))
    assert measure_max_task_shuffle_rows(spark, merge, tmp_path / "log") < 40_000
    assert positions_table(spark, str(tmp_path)).read().count() == 400_001


def test_membership_joins_avoid_skew_on_large_benchmark(unaided):
    date_columns = "DATE '2025-01-02' as_of_date", "date(NULL) next_rebalance_date"
    members_df = unaided.selectExpr(
        "string(key) benchmark_id", "string(id) ticker", *date_columns
    )
    master_df = members_df.selectExpr(
        "benchmark_id", "benchmark_id benchmark_name"
    ).distinct()
    assert (
        largest_task_share(with_benchmark_names(members_df, master_df, "ticker")) < 0.06
    )
    assert largest_task_share(build_member_spans(members_df)) < 0.06
    assert (
        largest_task_share(filter_latest_lists(members_df, per_benchmark=True)) < 0.06
    )


@pytest.mark.parametrize(
    "report, statement",
    [
        (benchmarks.attribution_fact, benchmarks_sql.ATTRIBUTION_FACT),
        (benchmarks.rebalance_turnover, benchmarks_sql.REBALANCE_TURNOVER),
        (portfolios.fund_look_through, portfolios_sql.FUND_LOOK_THROUGH),
        (portfolios.portfolio_daily_pnl, portfolios_sql.PORTFOLIO_DAILY_PNL),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_reports_salt_hot_keys_without_changing_results(
    spark, monkeypatch, report, statement
):
    monkeypatch.setattr("plumbline.operators.relational.ROWS_PER_SLICE", 10)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = report(spark, data_dir("sf0.001"))
        assert re.search(r"hashpartitioning\([^)]*_slice", get_executed_plan(result_df))
        assert_matches_sql(result_df, data_dir("sf0.001"), statement)


@pytest.mark.parametrize(
    "compare", [compute_rebalance_turnover, compute_constituent_drift]
)
def test_constituent_comparison_uses_bounded_task_memory(
    spark, monkeypatch, tmp_path, compare
):
    def measure_memory(n_rows: int) -> int:
        input_dir = f"{tmp_path}/{n_rows}"
        spark.range(0, n_rows, numPartitions=1).selectExpr(
            "string(id DIV 2 % 10) benchmark_id",
            "DATE '2025-01-01' + int(id % 2) as_of_date",
            "string(id DIV 20) ticker",
            "1d weight",
        ).write.parquet(input_dir)
        writer = (
            compare(spark.read.parquet(input_dir))
            .write.format("noop")
            .mode("overwrite")
        )
        return measure_peak_task_memory(spark, writer.save, tmp_path)

    monkeypatch.setattr("plumbline.operators.relational.ROWS_PER_TASK", 50_000)
    assert measure_memory(1_200_000) < 1.5 * measure_memory(200_000)


def test_fact_table_scans_each_input_once_and_joins_by_month(spark):
    plan = get_executed_plan(benchmarks.attribution_fact(spark, data_dir("sf0.001")))
    final_plan = plan.split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 4 and "_salt" not in plan
    assert re.search(r"keys \[2\]: \[benchmark_id#\d+, month#", plan)


def test_value_at_risk_tile_count_covers_parallelism_and_scales_with_input(spark):
    def get_tile_sizes(n_positions: int) -> list[int]:
        columns = (
            "id DIV 8 portfolio_id",
            "string(id % 50) symbol",
            "1d quantity",
            "1d price",
        )
        holdings_df = spark.range(n_positions).selectExpr(*columns)
        positions_df, _ = partition_into_tiles(
            holdings_df, holdings_df.select("symbol"), 1, 2_000
        )
        return [
            size
            for *_, size in positions_df.groupBy("block", "shard").count().collect()
        ]

    small_input_sizes = get_tile_sizes(2_000)
    large_input_sizes = get_tile_sizes(400_000)
    assert (
        len(small_input_sizes) >= 8
        and len(large_input_sizes) >= 200
        and max(large_input_sizes) < 2_600
    )


def test_vectors_are_not_replicated_across_lsh_bands(spark):
    columns = "string(id) benchmark_id", "array(cos(id), sin(id)) vector"
    vectors_df = spark.range(50).selectExpr(*columns)
    plan = get_executed_plan(
        find_lsh_candidate_pairs(vectors_df, 4, 20, threshold=0.95, miss_rate=1e-4)
    )
    assert "Exchange" in plan and "vector#" not in plan
