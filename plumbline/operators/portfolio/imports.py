"""Position changes and summary reviews derived from broker imports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from plumbline.functions.numeric import null_to_zero
from plumbline.functions.text import normalize_symbol
from plumbline.operators.portfolio.policies import build_portfolio_book
from plumbline.operators.portfolio.scenarios import scenario_pnls
from plumbline.operators.relational import get_latest_per_key, lookup_join, union_all

# Sort key for a portfolio's imports; the last one is current.
IMPORT_ORDER = ["received_at", "import_id"]

# Quantities and totals within this tolerance are treated as equal, to absorb floating-point error.
QUANTITY_TOLERANCE = 1e-6


def get_latest_imports(positions: DataFrame) -> DataFrame:
    """Return `portfolio_id, received_at, import_id` of each portfolio's latest non-empty import."""
    imports = positions.select("portfolio_id", *IMPORT_ORDER)
    return get_latest_per_key(imports, ["portfolio_id"], IMPORT_ORDER)


def imported_holding_id() -> Column:
    """Return a deterministic id for an imported position, negative to avoid brokers' own ids.

    The import id and record number are bit-packed, or hashed if they are too large to fit.
    """
    import_id = col("import_id")
    record_no = col("record_no")
    is_packable = import_id.between(0, (1 << 38) - 1) & (record_no < 1 << 24)
    packed = shiftleft(import_id, 24) + record_no - (1 << 62)
    hashed = shiftrightunsigned(xxhash64(import_id, record_no), 2) + lit(-(1 << 63))
    return when(is_packable, packed).otherwise(hashed)


def compute_position_changes(
    old_positions: DataFrame, new_positions: DataFrame
) -> DataFrame:
    """Return the old quantity, new quantity and change type per portfolio and normalized symbol.

    Both inputs carry the `received_at` and `import_id` of the import that makes the change.
    """
    old = col("old_quantity")
    new = col("new_quantity")
    import_key = ["portfolio_id", *IMPORT_ORDER]
    snapshots = [
        df.select(
            *import_key,
            normalize_symbol("symbol").alias("symbol"),
            null_to_zero("quantity").alias(name),
        )
        for name, df in {
            "old_quantity": old_positions,
            "new_quantity": new_positions,
        }.items()
    ]
    change_type = (
        when(old.isNull(), "opened")
        .when(new.isNull(), "closed")
        .when(F.abs(new - old) > QUANTITY_TOLERANCE, "resized")
        .otherwise("unchanged")
    )
    return (
        union_all(snapshots, fill_missing=True)
        .filter(col("symbol").isNotNull())
        .groupBy(*import_key, "symbol")
        .agg(F.sum(old).alias("old_quantity"), F.sum(new).alias("new_quantity"))
        .withColumn("change", change_type)
    )


def build_import_reviews(
    imported_positions: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Return the value, concentration and worst stress P&L of each portfolio's latest import."""
    latest_imports = get_latest_imports(imported_positions)
    imported_portfolios = portfolios.join(latest_imports, "portfolio_id", "left_semi")
    book = build_portfolio_book(
        lookup_join(imported_positions, latest_imports, "import_id", "left_semi"),
        imported_portfolios,
    )
    has_value = F.abs("total_value") >= QUANTITY_TOLERANCE
    return book.join(latest_imports, "portfolio_id").select(
        "portfolio_id",
        *IMPORT_ORDER,
        "n_positions",
        "total_value",
        when(has_value, col("herfindahl_index")).alias("herfindahl_index"),
        array_min(scenario_pnls()).alias("worst_pnl"),
    )
