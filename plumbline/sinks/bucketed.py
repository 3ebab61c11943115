"""Catalog tables bucketed by key, so that per-key operations avoid a shuffle.

Each table is partitioned by `load`, and every load uses the same bucketing. Spark reads a bucket
across all loads in one task, so rows can be appended without rewriting existing data.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.relational import sort_with_salt
from plumbline.sinks.files import StorageDirectory

# Sidecar files holding the table's DDL and the writer's metadata for each load.
# Parquet readers ignore both.
_DDL_FILE = "_declaration.sql"
_METADATA_FILE = "_notes.json"


def write_bucketed_table(
    df: DataFrame,
    table: str,
    root: str,
    sort_cols: Sequence[str],
    n_buckets: int | None,
    metadata: dict,
) -> None:
    """Overwrite the external table at `<root>/<table>` with `df`.

    Rows are bucketed by the first of `sort_cols`, with one sorted file per bucket. Without
    `n_buckets` they are only sorted, so a skewed key can span many files. The existing table stays
    in place until the new one is fully written.
    """
    spark = df.sparkSession
    _require_external_table(spark, table)
    ddl = f"({df.schema.toDDL()}, load INT) USING parquet PARTITIONED BY (load)"
    if n_buckets:
        ddl += f" CLUSTERED BY ({sort_cols[0]}) SORTED BY ({', '.join(sort_cols)})"
        ddl += f" INTO {n_buckets} BUCKETS"
    storage = StorageDirectory(spark, root)
    staging_dir = storage.new_draft()
    storage.move(
        _write_staging_load(df, table, storage, sort_cols, n_buckets, metadata),
        f"{staging_dir}/load=1",
    )
    storage.write_text(f"{staging_dir}/{_DDL_FILE}", ddl)
    storage.swap_in(staging_dir, table)
    register(spark, table, root)


def append_bucketed_table(
    df: DataFrame,
    table: str,
    root: str,
    sort_cols: Sequence[str],
    n_buckets: int | None,
    metadata: dict,
) -> None:
    """Append a load to a table that was written with the same `sort_cols` and `n_buckets`.

    The rows and their `metadata` are committed atomically. Readers see them after `register`.
    """
    storage = StorageDirectory(df.sparkSession, root)
    staging_dir = _write_staging_load(
        df, table, storage, sort_cols, n_buckets, metadata
    )
    storage.move(staging_dir, f"{table}/load={len(storage.names(table)) + 1}")


def get_latest_load(spark: SparkSession, table: str, root: str) -> tuple[int, dict]:
    """Return the latest load's number and metadata, or `(0, {})` if the table doesn't exist."""
    storage = StorageDirectory(spark, root)
    load_number = len(storage.names(table))
    return load_number, storage.read_json(
        f"{table}/load={load_number}/{_METADATA_FILE}"
    )


def register(spark: SparkSession, table: str, root: str) -> None:
    """Register a table in this session's catalog, even if another session wrote it."""
    _require_external_table(spark, table)
    storage = StorageDirectory(spark, root)
    ddl = storage.read_text(f"{table}/{_DDL_FILE}")
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [table])
    spark.sql(
        f"CREATE TABLE IDENTIFIER(?) {ddl} LOCATION ?", [table, storage.uri(table)]
    )
    spark.catalog.recoverPartitions(table)


def _write_staging_load(
    df: DataFrame,
    table: str,
    storage: StorageDirectory,
    sort_cols: Sequence[str],
    n_buckets: int | None,
    metadata: dict,
) -> str:
    staging_dir = storage.new_draft()
    if n_buckets:
        # Bucketed writes require a catalog table. Dropping an external table keeps its files.
        temp_table = f"{table}_{uuid.uuid4().hex}"
        writer = df.repartition(n_buckets, sort_cols[0]).write.bucketBy(
            n_buckets, sort_cols[0]
        )
        writer.sortBy(*sort_cols).saveAsTable(
            temp_table, "parquet", path=storage.uri(staging_dir)
        )
        df.sparkSession.sql("DROP TABLE IDENTIFIER(?)", [temp_table])
    else:
        sort_with_salt(df, *sort_cols).write.parquet(storage.path(staging_dir))
    storage.write_json(f"{staging_dir}/{_METADATA_FILE}", metadata)
    return staging_dir


def _require_external_table(spark: SparkSession, table: str) -> None:
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table} isn't an external table, so replacing it would delete its data"
        )
