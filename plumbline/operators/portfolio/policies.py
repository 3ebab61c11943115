"""Portfolio documents: targets, expected returns, scenarios and action settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from plumbline.functions.numeric import nan_to_null
from plumbline.operators.portfolio.valuation import (
    rank_largest_positions,
    compute_portfolio_totals,
)
from plumbline.operators.relational import disable_broadcast


def build_portfolio_book(
    holdings: DataFrame,
    portfolios: DataFrame,
    top: int | None = None,
    zero_tolerance: float = 0.0,
) -> DataFrame:
    """Left join `compute_portfolio_totals` to the documents, one row per portfolio with holdings.

    Stress tests, projections and actions are all column expressions over this row, so they need no
    additional shuffle. If `top` is set, `top_positions` lists that many of the largest positions.
    """
    book = compute_portfolio_totals(holdings, zero_tolerance)
    if top is not None:
        position_struct = struct("rank", "symbol", "asset_class", "value")
        top_positions = (
            rank_largest_positions(holdings, top)
            .groupBy("portfolio_id")
            .agg(sort_array(collect_list(position_struct)).alias("top_positions"))
        )
        weighted_positions = transform(
            "top_positions",
            lambda position: position.withField(
                "weight", try_divide(position["value"], "total_value")
            ),
        )
        book = book.join(disable_broadcast(top_positions), "portfolio_id")
        book = book.withColumn("top_positions", weighted_positions)
    return book.join(disable_broadcast(portfolios), "portfolio_id", "left")


def asset_class_field(entries: Column | str, asset_class: Column, field: str) -> Column:
    """Look up a numeric field in the array entry for an asset class; null if missing or NaN."""
    entry = get(F.filter(entries, lambda x: x["asset_class"] == asset_class), 0)
    return nan_to_null(entry[field])


def action_setting(name: str, default: float) -> Column:
    return coalesce(f"action_templates.{name}", lit(default))


def concat_arrays(*arrays: Column | str) -> Column:
    """Concatenate arrays, treating null arrays as empty."""
    return concat(*(coalesce(array, F.array()) for array in arrays))


def explode_policies(portfolios: DataFrame) -> DataFrame:
    """Explode targets, expected returns and shocks into rows, numbered in document order.

    A scenario without shocks gets a placeholder row with `ord` 0 so that it isn't dropped.
    """
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")

    def build_row(kind, scenario_ord, scenario, ordinal, asset_class, value) -> Column:
        return struct(
            lit(kind).alias("kind"),
            scenario_ord.cast("bigint").alias("scenario_ord"),
            ordinal.cast("bigint").alias("ord"),
            scenario.alias("scenario"),
            asset_class.alias("asset_class"),
            nan_to_null(value).alias("value"),
        )

    def build_rows(entries, field: str, *common_fields) -> Column:
        return transform(
            entries,
            lambda entry, index: build_row(
                *common_fields, index + 1, entry["asset_class"], entry[field]
            ),
        )

    def build_scenario_rows(scenario: Column, index: Column) -> Column:
        common_fields = ("shock", index + 1, scenario["scenario"])
        shocks = when(
            size(scenario["shocks"]) > 0,
            build_rows(scenario["shocks"], "shock", *common_fields),
        )
        return shocks.otherwise(
            F.array(build_row(*common_fields, lit(0), null_string, null_double))
        )

    entries = concat_arrays(
        build_rows("policy_targets", "target_weight", "target", lit(0), null_string),
        build_rows(
            "expected_returns", "annual_return", "expected_return", lit(0), null_string
        ),
        flatten(transform("stress_tests", build_scenario_rows)),
    )
    return portfolios.select("portfolio_id", inline(entries))
