"""Reports that run the load and merge jobs in an empty directory and return the results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from plumbline.operators.portfolio import average_cost, lots
from plumbline.operators.relational import union_all
from plumbline.plans import household_loads, market_loads
from plumbline.queries import DEFAULT_AS_OF
from plumbline.session import create_scratch_dir, materialize
from plumbline.sources.broker_imports import (
    get_accepted_positions,
    parse_broker_imports,
)
from plumbline.sources.return_files import STATUS_OK
from plumbline.sources.warehouse import Warehouse

PRICE_BATCH_CUTOFFS = ("VB20251201", "VB20260101")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "benchmark_returns"
) -> DataFrame:
    """Read an input table by its logical name, using its declared schema."""
    return Warehouse(spark, data_dir).table(name)


def standardize_return_files(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load the vendor files and return every line with its status and parsed values."""
    output_dir = create_scratch_dir(spark, "return-files")
    output_tables = market_loads.standardize_return_files(
        Warehouse(spark, data_dir), as_of, output_dir
    )
    status = coalesce("reason", lit(STATUS_OK)).alias("status")
    return union_all(output_tables.values(), fill_missing=True).select(
        "file_id", "line_no", status, "as_of_date", "benchmark_id", "return"
    )


def merge_return_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vendor files into the return history and return the merged table."""
    output_dir = create_scratch_dir(spark, "return-history")
    return market_loads.merge_return_files(Warehouse(spark, data_dir), output_dir)


def merge_price_revisions(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = PRICE_BATCH_CUTOFFS
) -> DataFrame:
    """Load price revisions incrementally and return the validated price table."""
    output_dir = create_scratch_dir(spark, "prices")
    return market_loads.merge_price_revisions(
        Warehouse(spark, data_dir), output_dir, cutoffs
    )


def build_usd_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the USD return table from the local-currency feed."""
    output_dir = create_scratch_dir(spark, "usd-returns")
    usd_returns_df = market_loads.build_usd_returns(
        Warehouse(spark, data_dir), output_dir
    )
    return usd_returns_df.drop("load_timestamp")


def load_broker_holdings(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load all broker imports and return the valid positions."""
    output_dir = create_scratch_dir(spark, "imports")
    output_tables = household_loads.load_broker_holdings(
        Warehouse(spark, data_dir), as_of, output_dir
    )
    return output_tables["imported_positions"].drop("as_of", "received_at")


def merge_broker_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each portfolio's holdings with its latest import and return the changes."""
    output_dir = create_scratch_dir(spark, "positions")
    return household_loads.merge_broker_holdings(Warehouse(spark, data_dir), output_dir)


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FIFO realized gain on each lot closed by a broker import."""
    return lots.realized_gains(_infer_trades(spark, data_dir))


def open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imported portfolio's open lots and unit costs after the inferred trades."""
    return lots.open_lots(_infer_trades(spark, data_dir))


def average_cost_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inferred trade with the position's post-trade average cost and realized gain."""
    return average_cost.build_average_cost_ledger(_infer_trades(spark, data_dir))


def gains_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each imported portfolio's realized gains under FIFO and average cost."""
    trades_df = materialize(_infer_trades(spark, data_dir))
    ledger_df = average_cost.build_average_cost_ledger(trades_df)
    return average_cost.gains_by_method(lots.realized_gains(trades_df), ledger_df)


def _infer_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    holdings_df, imports_df = Warehouse(spark, data_dir).tables(
        "holdings", "broker_imports"
    )
    imported_positions_df = materialize(
        get_accepted_positions(parse_broker_imports(imports_df))
    )
    return lots.infer_trades(holdings_df, imported_positions_df)


def merge_action_queue(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Queue the day's rebalancing trades and report each as inserted or already open."""
    output_dir = create_scratch_dir(spark, "action-queue")
    return household_loads.merge_action_queue(
        Warehouse(spark, data_dir), as_of, output_dir
    )
