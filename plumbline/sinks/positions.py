"""Current positions: a holdings snapshot, overridden per portfolio by broker imports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from plumbline.operators.portfolio.imports import IMPORT_ORDER, imported_holding_id
from plumbline.operators.relational import salted_lookup_join, union_all
from plumbline.session import fits_broadcast, materialize
from plumbline.sinks.files import StorageDirectory
from plumbline.sinks.journal import AppendOnlyTable

# Imported positions also carry lineage columns identifying their import and source record.
_SCHEMA = (
    "portfolio_id bigint, symbol string, quantity double, price double, asset_class string, "
    "theme string, beta double, duration double, unit_cost double, holding_id bigint, "
    "import_id bigint, record_no bigint, received_at timestamp"
)
_HOLDINGS_SNAPSHOT_FILE = "_holdings.json"


class PositionsTable:
    """An append-only table in which a portfolio's latest import supersedes all its other rows."""

    def __init__(self, spark: SparkSession, root: str):
        self._journal = AppendOnlyTable(spark, root, _SCHEMA)
        self._folder = StorageDirectory(spark, root)

    def copy_holdings(
        self, load_holdings: Callable[[], DataFrame], version: str | None
    ) -> None:
        """Snapshot the holdings, unless `version` is set and matches the last snapshot."""
        if version is None or version != self._folder.read_json(
            _HOLDINGS_SNAPSHOT_FILE
        ).get("version"):
            metadata = {
                "version": version,
                "batch": self._journal.append(load_holdings()),
            }
            self._folder.write_json(_HOLDINGS_SNAPSHOT_FILE, metadata)

    def add_imports(self, imported_df: DataFrame) -> None:
        """Append the positions of complete imports, updating all their portfolios atomically."""
        self._journal.append(
            imported_df.withColumn("holding_id", imported_holding_id())
        )

    def imported(self) -> DataFrame:
        """Return the positions from all imports, including superseded ones."""
        return self._journal.rows().filter(col("import_id").isNotNull())

    def read(self, reused: bool = False) -> DataFrame:
        """Return the current positions. Set `reused` to avoid repeating shuffles on each use."""
        import_order = struct(*IMPORT_ORDER, "batch")
        latest_df = materialize(
            self.imported()
            .groupBy("portfolio_id")
            .agg(F.max(import_order).alias("newest"))
        )
        in_snapshot = col("batch") == self._folder.read_json(
            _HOLDINGS_SNAPSHOT_FILE
        ).get("batch", 0)
        snapshot_df = self._journal.rows().filter(in_snapshot)
        join_args = ("portfolio_id", ["holding_id"])
        # The snapshot is by far the larger input. Join it to the IDs alone, which are the most
        # likely to fit in a broadcast.
        ids_df = latest_df.select("portfolio_id", lit(True).alias("newest"))
        retained_df = salted_lookup_join(
            snapshot_df, ids_df, *join_args, "left"
        ).filter(isnull("newest"))
        imports_df = salted_lookup_join(self.imported(), latest_df, *join_args)
        dfs = retained_df, imports_df.filter(col("newest") == import_order)
        current_df = union_all(df.drop("newest", "batch") for df in dfs)
        return (
            materialize(current_df)
            if reused and not fits_broadcast(latest_df)
            else current_df
        )
