"""Parquet tables with one partition per as-of date."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plumbline.session import run_concurrently, parquet_writer
from plumbline.sinks.files import StorageDirectory


class DatePartitionedTable:
    """Job output stored under `<root>/as_of=<date>`. A rerun overwrites only its own partition.

    The existing partition stays in place until its replacement is fully written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = StorageDirectory(spark, root)
        self.root = root

    def replace(self, df: DataFrame, as_of: date) -> DataFrame:
        """Overwrite the `as_of` partition with `df`, even if it is empty, and read it back."""
        df = df.drop("as_of")
        staging_dir = self._folder.new_draft()
        partition = f"as_of={as_of}"
        parquet_writer(df).parquet(self._folder.path(staging_dir))
        self._folder.swap_in(staging_dir, partition)
        written_df = self._spark.read.schema(df.schema).parquet(
            self._folder.path(partition)
        )
        return written_df.select(lit(as_of).alias("as_of"), "*")

    def replace_dates(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite several date partitions in one write. `df` must have an `as_of` column."""
        if len(dates) == 1:
            self.replace(df, dates[0])
            return
        staging_dir = self._folder.new_draft()
        parquet_writer(df).partitionBy("as_of").parquet(self._folder.path(staging_dir))
        for as_of in set(dates):
            self._folder.swap_in(f"{staging_dir}/as_of={as_of}", f"as_of={as_of}")


def publish_tables(
    output_dir: str, as_of: date, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Overwrite the `as_of` partition of each named table concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(DatePartitionedTable(spark, f"{output_dir}/{name}").replace, df, as_of)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))
