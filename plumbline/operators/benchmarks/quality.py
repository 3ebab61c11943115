"""Data quality checks on the market tables: freshness, keys, member lists and overall health."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from plumbline.functions.dates import months_before
from plumbline.functions.numeric import (
    EXTREME_RETURN_THRESHOLD,
    is_extreme_return,
    is_positive,
    total,
)
from plumbline.operators.benchmarks.membership import LIST_KEY, deduplicate_members
from plumbline.operators.relational import lookup_join, union_all
from plumbline.operators.returns import select_latest_versions
from plumbline.sources.schemas import TABLES


def compute_benchmark_freshness(returns: DataFrame, ordered: bool = True) -> DataFrame:
    """Return each benchmark's latest date and stored row count, most recent first if `ordered`."""
    freshness = returns.groupBy("benchmark_id").agg(
        F.max("trade_date").alias("latest_date"), count("*").alias("rows_loaded")
    )
    return (
        freshness.orderBy(desc("latest_date"), "benchmark_id") if ordered else freshness
    )


def run_data_quality_checks(
    constituents: DataFrame,
    usd_returns: DataFrame,
    fundamentals: DataFrame,
    as_of: date,
    extreme_return_threshold: float = EXTREME_RETURN_THRESHOLD,
    stale_months: int = 18,
) -> DataFrame:
    """Count the stored rows that fail each of three checks. A passing check reports a count of 0."""
    checks = {
        "missing_constituent_weights": constituents.filter(~is_positive("weight")),
        "extreme_returns": usd_returns.filter(
            is_extreme_return("total_return_usd", extreme_return_threshold)
        ),
        "stale_fundamentals": fundamentals.filter(
            col("period_end_date") < months_before(as_of, stale_months)
        ),
    }
    return union_all(
        failed_rows.select(
            lit(name).alias("check_name"), count("*").alias("issue_count")
        )
        for name, failed_rows in checks.items()
    )


def count_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null keys, duplicate keys and duplicates with conflicting values in each table.

    Read the tables with `keep_nan=True` to treat NaN as distinct from null.
    """

    def audit_table(table_name: str, df: DataFrame) -> DataFrame:
        key_cols = TABLES[table_name].key
        non_key_values = struct(
            *(column for column in df.columns if column not in key_cols)
        )
        key_stats = df.groupBy(*key_cols).agg(
            count("*").alias("n"),
            (F.min(non_key_values) != F.max(non_key_values)).alias("conflicts"),
        )
        row_count = col("n")
        is_key_complete = ~array_contains(array(*map(isnull, key_cols)), True)
        return key_stats.select(
            lit(table_name).alias("table_name"),
            total(row_count).alias("n_rows"),
            total(when(~is_key_complete, row_count)).alias("null_key_rows"),
            count_if(is_key_complete & (row_count > 1)).alias("duplicate_keys"),
            total(when(is_key_complete, row_count - 1)).alias("surplus_rows"),
            count_if(is_key_complete & col("conflicts")).alias("conflicting_keys"),
        )

    return union_all(audit_table(table_name, df) for table_name, df in tables.items())


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type and row, null and exact distinct counts, in one scan per table."""

    def profile_column(column: str, data_type: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("n_rows"),
            (count("*") - count(column)).alias("n_null"),
            count_distinct(column).alias("n_distinct"),
        )

    return union_all(
        df.agg(
            array(*(profile_column(*field) for field in df.dtypes)).alias("profiles")
        ).select(lit(table_name).alias("table_name"), inline("profiles"))
        for table_name, df in tables.items()
    )


def audit_constituent_lists(constituents: DataFrame, prices: DataFrame) -> DataFrame:
    """Check each list for invalid weights, unpriced members, and a gap or overlap with the next list."""
    priced_tickers = prices.select("ticker").distinct().withColumn("priced", lit(True))
    members = deduplicate_members(constituents, "weight", "next_rebalance_date")
    has_valid_weight = is_positive("weight")
    list_stats = (
        lookup_join(members, priced_tickers, "ticker", "left")
        .groupBy(*LIST_KEY)
        .agg(
            count("*").alias("n_members"),
            count_if(~has_valid_weight).alias("n_bad_weights"),
            total(when(has_valid_weight, col("weight"))).alias("weight_sum"),
            count_if(col("priced").isNull()).alias("n_unpriced"),
            F.max("next_rebalance_date").alias("declared_end"),
        )
    )
    benchmark_window = Window.partitionBy("benchmark_id").orderBy("as_of_date")
    declared_end = col("declared_end")
    next_list_date = col("next_list_date")
    status = (
        when(next_list_date.isNull(), "latest")
        .when(declared_end.isNull(), "unclosed")
        .when(declared_end < next_list_date, "gap")
        .when(declared_end > next_list_date, "overlap")
        .otherwise("ok")
    )
    with_next_date = list_stats.withColumn(
        "next_list_date", lead("as_of_date").over(benchmark_window)
    )
    return with_next_date.withColumn("status", status)


def build_data_health_dashboard(
    master: DataFrame,
    returns: DataFrame,
    usd_returns: DataFrame,
    constituents: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build one row of health metrics for each benchmark that appears in any of the four tables."""
    trade_date = col("trade_date")
    master_ids = master.select("benchmark_id", lit(True).alias("in_master"))
    freshness = returns.groupBy("benchmark_id").agg(
        F.max(when(trade_date <= as_of, trade_date)).alias("latest_date")
    )
    list_stats = (
        constituents.groupBy(*LIST_KEY)
        .agg(count_distinct(when(~is_positive("weight"), col("ticker"))).alias("bad"))
        .groupBy("benchmark_id")
        .agg(
            F.max("as_of_date").alias("list_date"),
            max_by("bad", "as_of_date").alias("bad"),
        )
    )
    extreme_stats = (
        select_latest_versions(usd_returns, "total_return_usd", "load_timestamp")
        .withColumn("extreme_date", when(is_extreme_return("return"), trade_date))
        .groupBy("benchmark_id")
        .agg(
            count("extreme_date").alias("extreme_days"),
            F.max("extreme_date").alias("last_extreme_date"),
        )
    )
    # A union followed by an aggregation acts as a four-way full outer join with a single shuffle.
    combined = union_all(
        [master_ids, freshness, list_stats, extreme_stats], fill_missing=True
    )
    return combined.groupBy("benchmark_id").agg(
        (count("in_master") > 0).alias("in_master"),
        F.max("latest_date").alias("latest_date"),
        datediff(lit(as_of), F.max("latest_date")).cast("bigint").alias("lag_days"),
        F.max("list_date").alias("list_date"),
        total("bad").alias("bad_weights"),
        total("extreme_days").alias("extreme_days"),
        F.max("last_extreme_date").alias("last_extreme_date"),
    )
