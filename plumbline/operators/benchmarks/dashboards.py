"""Dashboard feeds: one record per benchmark, with a sorted array for each section."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from plumbline.operators.benchmarks import attribution, composition
from plumbline.operators.benchmarks.fundamentals import (
    WEIGHTED_RATIOS,
    compute_fundamental_trends,
    compute_weighted_fundamentals,
)
from plumbline.operators.benchmarks.membership import with_benchmark_names
from plumbline.operators.relational import union_all

_HEADER_COLUMNS = ["benchmark_id", "benchmark_name"]


def build_composition_feed(constituents: DataFrame, master: DataFrame) -> DataFrame:
    """Build a feed of `top` members by rank, `sector` and `country` weights, and member `drift`."""
    top_members = composition.get_top_constituents(constituents, master).withColumn(
        "section", lit("top")
    )
    drift = composition.compute_constituent_drift(constituents).withColumn(
        "section", lit("drift")
    )
    level = col("level")
    label = when(level == "sector", col("sector")).otherwise(col("country"))
    exposure = composition.compute_composition_exposure(constituents).filter(
        level != "sector_country"
    )
    section_dfs = [
        top_members.withColumnRenamed("ticker", "label"),
        exposure.select(
            "benchmark_id", level.alias("section"), label.alias("label"), "weight"
        ),
        drift.withColumnRenamed("ticker", "label"),
    ]
    sections = ["top", *composition.DIMENSIONS, "drift"]
    fields = ["label", "weight", "target_weight", "drift"]
    return _build_nested_feed(
        union_all(section_dfs, fill_missing=True), master, sections, fields, "rank"
    )


def build_valuation_feed(
    constituents: DataFrame, fundamentals: DataFrame, master: DataFrame
) -> DataFrame:
    """Build a feed of `current` weighted ratios and their `trend` over all rebalances, oldest first."""
    latest_date = constituents.agg(F.max("as_of_date")).scalar()
    current = compute_weighted_fundamentals(
        constituents, fundamentals, master, ordered=False
    )
    section_dfs = [
        current.withColumns({"section": lit("current"), "as_of_date": latest_date}),
        compute_fundamental_trends(constituents, fundamentals).withColumn(
            "section", lit("trend")
        ),
    ]
    combined = union_all(section_dfs, fill_missing=True)
    fields = ["as_of_date", *WEIGHTED_RATIOS.values()]
    return _build_nested_feed(
        combined, master, ["current", "trend"], fields, "as_of_date"
    )


def build_attribution_feed(
    constituents: DataFrame,
    prices: DataFrame,
    fundamentals: DataFrame,
    master: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build a feed of monthly return contributions and totals by `sector`, `country` and `factor_proxy`."""
    month_window = Window.partitionBy("benchmark_id", "section", "month")
    contributions = (
        attribution.compute_all_contributions(constituents, prices, fundamentals, as_of)
        .withColumnRenamed("dimension", "section")
        .repartition("benchmark_id")
        .withColumn("month_total", F.sum("contribution").over(month_window))
    )
    fields = ["month", "bucket", "n_member_days", "contribution", "month_total"]
    return _build_nested_feed(
        contributions,
        master,
        [*composition.DIMENSIONS, "factor_proxy"],
        fields,
        "month",
    )


def flatten_feed(feed: DataFrame) -> DataFrame:
    """Flatten a feed to one row per entry, with its `section` and 1-based position `seq`."""
    sections = [
        struct(lit(name).alias("section"), col(name).alias("entries"))
        for name in feed.drop(*_HEADER_COLUMNS).columns
    ]
    return (
        feed.select(*_HEADER_COLUMNS, inline(array(*sections)))
        .select(*_HEADER_COLUMNS, "section", posexplode("entries").alias("at", "entry"))
        .select(
            *_HEADER_COLUMNS,
            "section",
            (col("at") + 1).cast("bigint").alias("seq"),
            "entry.*"
        )
    )


def _build_nested_feed(
    df: DataFrame,
    master: DataFrame,
    sections: Sequence[str],
    fields: Sequence[str],
    sort_col: str,
) -> DataFrame:
    """Collect each benchmark's rows into one array per section, sorted by `sort_col`, then `fields`.

    The input is already aggregated, so a record's size is bounded by two of its benchmark's member
    lists, or by its number of months times its number of buckets.
    """
    entry = struct(col(sort_col).alias("first"), struct(*fields).alias("entry"))
    section_arrays = (
        sort_array(collect_list(when(col("section") == name, entry)))["entry"].alias(
            name
        )
        for name in sections
    )
    return with_benchmark_names(
        df.groupBy("benchmark_id").agg(*section_arrays), master
    ).select(*_HEADER_COLUMNS, *sections)
