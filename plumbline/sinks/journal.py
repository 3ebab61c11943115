"""Append-only Parquet tables, for changes that are spread across many keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.operators.relational import get_latest_per_key, align_to_schema
from plumbline.session import create_empty_df, parquet_writer
from plumbline.sinks.files import StorageDirectory


class AppendOnlyTable:
    """A table stored under `<root>/batch=<number>`, readable by any Parquet reader.

    Appends never read existing data, so their cost is independent of table size. Readers derive
    the current state with an aggregation, which must be unaffected by duplicate batches (such as
    a maximum or a distinct count). Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._partition_by = list(partition_by)
        self._folder = StorageDirectory(spark, root)
        self._empty = create_empty_df(spark, f"{schema}, batch bigint")

    def last_batch(self) -> int:
        """Return the latest batch number, or 0 if there is none. Batches are numbered from 1."""
        entries = (name.partition("=") for name in self._folder.names(""))
        return max(
            (int(value) for column, _, value in entries if column == "batch"), default=0
        )

    def append(self, df: DataFrame) -> int:
        """Append a batch atomically and return its number."""
        staging_dir = self._folder.new_draft()
        df = align_to_schema(self._empty.drop("batch"), df)
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        parquet_writer(df).partitionBy(self._partition_by).parquet(
            self._folder.path(staging_dir)
        )
        batch_number = self.last_batch() + 1
        self._folder.move(staging_dir, f"batch={batch_number:010d}")
        return batch_number

    def rows(self, min_batch: int = 1) -> DataFrame:
        """Return the rows from `min_batch` onward, including the `batch` column."""
        if not self.last_batch():
            return self._empty
        df = self._spark.read.schema(self._empty.schema).parquet(self._folder.root)
        return df.filter(col("batch") >= min_batch)

    def latest(self, key_cols: Sequence[str], min_batch: int = 1) -> DataFrame:
        """Return the latest row for each key, by batch number."""
        df = self.rows(min_batch)
        return get_latest_per_key(df, key_cols, ["batch"]).select(
            *df.drop("batch").columns
        )
