"""Portfolio snapshots (one nested record per portfolio review) and their derived tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    col,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from plumbline.functions.dates import utc_midnight
from plumbline.functions.text import deterministic_uuid
from plumbline.operators.portfolio.actions import planned_actions
from plumbline.operators.portfolio.planning import growth_projection, with_growth_terms
from plumbline.operators.portfolio.policies import concat_arrays, build_portfolio_book
from plumbline.operators.portfolio.scenarios import stress_results
from plumbline.operators.portfolio.valuation import TOP_POSITIONS


def snapshot_id(as_of: date) -> Column:
    return deterministic_uuid(lit("snapshot"), "portfolio_id", lit(as_of)).alias(
        "snapshot_id"
    )


def build_portfolio_snapshots(
    holdings: DataFrame, portfolios: DataFrame, as_of: date, zero_tolerance: float = 0.0
) -> DataFrame:
    """Build one record per portfolio with holdings, containing all the data for its statement.

    `as_of` only labels the snapshot; it does not filter the inputs.
    """
    weights = transform(
        F.filter("classes", lambda allocation: allocation["asset_class"].isNotNull()),
        lambda allocation: allocation.withField(
            "weight", try_divide(allocation["value"], "classified_value")
        ),
    )
    book = build_portfolio_book(holdings, portfolios, TOP_POSITIONS, zero_tolerance)
    return with_growth_terms(book).select(
        lit(as_of).alias("as_of"),
        snapshot_id(as_of),
        "portfolio_id",
        "user_id",
        "user_profile",
        "n_positions",
        "total_value",
        "herfindahl_index",
        weights.alias("weights"),
        "top_positions",
        concat_arrays(stress_results()).alias("stress_tests"),
        growth_projection().alias("projection"),
        planned_actions(with_payload=True).alias("actions"),
    )


def build_snapshot_holdings(valued_holdings: DataFrame, as_of: date) -> DataFrame:
    """Return valued positions with their `snapshot_id` and, if present, their `weight`.

    The snapshot ID is deterministic, so no join is needed.
    """
    metric_cols = [
        name
        for name in ("quantity", "price", "value", "weight")
        if name in valued_holdings.columns
    ]
    return valued_holdings.select(
        "holding_id",
        snapshot_id(as_of),
        "portfolio_id",
        "symbol",
        "asset_class",
        *metric_cols,
    )


def build_snapshot_actions(snapshots: DataFrame) -> DataFrame:
    """Explode snapshot actions into rows for the app, each with status 'suggested'."""
    return snapshots.select("*", inline("actions")).select(
        deterministic_uuid("snapshot_id", "seq").alias("action_id"),
        "snapshot_id",
        "portfolio_id",
        "user_id",
        "seq",
        "action_type",
        "message",
        "payload",
        lit("suggested").alias("status"),
        utc_midnight("as_of").alias("created_at"),
    )


def summarize_snapshots(snapshots: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each snapshot's summary metrics, plus any `extra_cols`."""
    return snapshots.select(
        "as_of",
        "portfolio_id",
        "user_id",
        "n_positions",
        "total_value",
        "herfindahl_index",
        array_min("stress_tests.pnl").alias("worst_pnl"),
        try_element_at("projection.projected_value", lit(-1)).alias("projected_value"),
        size("actions.seq").cast("bigint").alias("n_actions"),
        *extra_cols,
    )


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """Flatten to `portfolio_id, section, seq, label, amount` for tools without nested types."""
    empty_labels = array().cast("array<string>")
    empty_amounts = array().cast("array<double>")
    sections = {
        "total_value": (empty_labels, array("total_value")),
        "herfindahl_index": (empty_labels, array("herfindahl_index")),
        "weights": (col("weights.asset_class"), col("weights.weight")),
        "top_positions": (col("top_positions.symbol"), col("top_positions.value")),
        "stress_tests": (col("stress_tests.scenario"), col("stress_tests.pnl")),
        "projection": (empty_labels, col("projection.projected_value")),
        "actions": (col("actions.message"), empty_amounts),
    }
    section_structs = [
        struct(
            lit(name).alias("section"),
            arrays_zip(labels.alias("label"), amounts.alias("amount")).alias("entries"),
        )
        for name, (labels, amounts) in sections.items()
    ]
    return (
        snapshots.select("portfolio_id", inline(array(*section_structs)))
        .select("portfolio_id", "section", posexplode("entries").alias("at", "entry"))
        .select(
            "portfolio_id",
            "section",
            (col("at") + 1).cast("bigint").alias("seq"),
            "entry.*",
        )
    )
