"""Point-in-time benchmark membership. A member list is a benchmark's rows for one `as_of_date`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lead, least

from plumbline.operators.relational import salted_lookup_join

LIST_KEY = ["benchmark_id", "as_of_date"]


def with_benchmark_names(
    df: DataFrame, master: DataFrame, salt_col: str | None = None
) -> DataFrame:
    """Add `benchmark_name`, dropping benchmarks that are missing from the master table.

    Pass `salt_col` to salt the join if the rows may be skewed toward one benchmark.
    """
    names = master.select("benchmark_id", "benchmark_name")
    if salt_col:
        return salted_lookup_join(df, names, "benchmark_id", [salt_col])
    return df.join(names, "benchmark_id")


def deduplicate_members(constituents: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct members of each list, with the given columns."""
    return constituents.select(*LIST_KEY, "ticker", *columns).distinct()


def filter_latest_lists(
    constituents: DataFrame, per_benchmark: bool = False
) -> DataFrame:
    """Return the rows for the latest rebalance date.

    By default this is the latest date in the whole table, so a benchmark that last rebalanced
    earlier has no rows. With `per_benchmark`, each benchmark keeps its own latest list.
    """
    latest_date = F.max("as_of_date").alias("as_of_date")
    if per_benchmark:
        benchmark_dates = constituents.groupBy("benchmark_id").agg(latest_date)
        return salted_lookup_join(constituents, benchmark_dates, LIST_KEY, ["ticker"])
    return constituents.filter(
        col("as_of_date") == constituents.agg(latest_date).scalar()
    )


def get_list_dates(constituents: DataFrame) -> DataFrame:
    """Return one row per list, with the benchmark's `previous_date` and `next_list_date`."""
    benchmark_window = Window.partitionBy("benchmark_id").orderBy("as_of_date")
    return (
        constituents.select(*LIST_KEY)
        .distinct()
        .select(
            "*",
            lag("as_of_date").over(benchmark_window).alias("previous_date"),
            lead("as_of_date").over(benchmark_window).alias("next_list_date"),
        )
    )


def build_member_spans(
    constituents: DataFrame, *columns: str, since: Column | None = None
) -> DataFrame:
    """Return members with their validity span `[as_of_date, valid_until)`.

    A span ends at the member's declared rebalance date or at the benchmark's next list,
    whichever is first, so spans never overlap. A null `valid_until` is open-ended. Spans that end
    on or before `since` are filtered out early to reduce the shuffle.
    """

    def filter_unexpired(df: DataFrame, end_col: str) -> DataFrame:
        start = col("as_of_date") if since is None else greatest("as_of_date", since)
        return df.filter(col(end_col).isNull() | (col(end_col) > start))

    unexpired = filter_unexpired(constituents, "next_rebalance_date")
    members = deduplicate_members(unexpired, "next_rebalance_date", *columns)
    list_dates = get_list_dates(constituents)
    spans = salted_lookup_join(
        members, list_dates, LIST_KEY, ["ticker"], sized_by=constituents
    ).select(
        *LIST_KEY,
        "ticker",
        *columns,
        least("next_rebalance_date", "next_list_date").alias("valid_until"),
    )
    return filter_unexpired(spans, "valid_until")
