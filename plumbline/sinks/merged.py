"""Upserts into partitioned Parquet, for clusters that have no transactional table format."""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, isnull, lit

from plumbline.functions.dates import month_start
from plumbline.operators.relational import salted_lookup_join, align_to_schema
from plumbline.session import reliable_checkpoint, create_empty_df, parquet_writer
from plumbline.sinks.files import StorageDirectory

MAX_BROADCAST_KEYS = 500_000

# Every this many versions, an upsert compacts its partitions so small files don't accumulate.
_COMPACTION_INTERVAL = 16
_PARTITION_COLUMN = "partition"
_WRITE_VERSION_PATTERN = r"/data/(\d{10})-\w+/[^/]+/[^/]+$"


def month_partition(date_col: Column | str) -> Column:
    """Return a monthly partition key, suited to daily facts where most changes are recent."""
    return month_start(date_col).cast("string")


def in_month_partitions(date_col: str, months: Collection[str]) -> Column:
    """Return whether a date falls in one of the given `month_partition` partitions."""
    return month_partition(date_col).isin(list(months))


def _commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def read_merged_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the merged table at `root`, using the schema recorded in its latest commit."""
    commit = MergedTable(spark, root, "unknown int").last_commit()
    if commit["version"] == 0:
        raise FileNotFoundError(f"no merged table has been written to {root}")
    return MergedTable(spark, root, commit["schema"]).read()


class MergedTable:
    """A copy-on-write table that rewrites only the partitions affected by a change.

    Spark cannot overwrite files that it is reading, and an interrupted overwrite would lose rows.
    New partitions are therefore written to a new directory, and a small commit file then maps each
    partition to its directory. Commits are atomic for readers. The table never deletes files;
    `unused_paths` lists what a retention job may remove.

    Upserts match rows on the `key` columns, which must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str] = (),
        partition: Column | None = None,
    ):
        self._spark = spark
        self._folder = StorageDirectory(spark, root)
        self._schema = schema
        self._empty = create_empty_df(spark, schema)
        self._key = list(key)
        self._is_partitioned = partition is not None
        self._partition = (lit("all") if partition is None else partition).cast(
            "string"
        )
        self._seen_version = 0

    @property
    def progress(self) -> dict:
        """Progress metadata that writers commit atomically with their data."""
        return self.last_commit()["progress"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of the whole table by default."""
        return self._read(self.last_commit(), partitions)

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows in each partition. The result has at most one entry per month."""
        return dict(df.groupBy(self._partition).count().collect())

    def seed(self, load_initial_df: Callable[[], DataFrame]) -> None:
        """Initialize the table if it has never been written."""
        base_commit = self.last_commit()
        if base_commit["version"] == 0:
            self._commit(base_commit, load_initial_df())

    def replace(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Overwrite the whole table with `df`."""
        base_commit = self.last_commit()
        base_commit["progress"].update(progress or {})
        self._commit(base_commit, df)

    def replace_where(
        self,
        condition: Column,
        df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Replace the existing rows that match `condition` with the matching rows of `df`.

        `partitions`, if given, must include every partition that the condition can match.
        """
        base_commit = self.last_commit()
        retained_df = self._read(base_commit, partitions).filter(~condition)
        self._commit(
            base_commit,
            retained_df.unionByName(self._shaped(df).filter(condition)),
            partitions,
        )

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        moved_from: Collection[str] = (),
        progress: Mapping | None = None,
    ) -> set[str]:
        """Upsert `updates_df` and return the affected partitions.

        By default, new rows replace existing rows with the same key. If given, `merge_fn` receives
        the union of existing and new rows and returns the rows to keep for each key. `moved_from`
        lists additional partitions that may contain the updated keys.
        """
        base_commit = self.last_commit()
        updates_df = self._shaped(updates_df)
        base_commit["progress"].update(progress or {})
        if not base_commit["partitions"]:
            return self._commit(
                base_commit, merge_fn(updates_df) if merge_fn else updates_df
            )

        updates_df = reliable_checkpoint(updates_df)
        row_counts = self.partitions_of(updates_df)
        affected_partitions = {*row_counts, *moved_from}
        existing_df = self._read(base_commit, affected_partitions)
        keys_df = updates_df.select(*self._key)
        if (
            sum(row_counts.values()) <= MAX_BROADCAST_KEYS
            and base_commit["version"] % _COMPACTION_INTERVAL
        ):
            # Small update: broadcast the keys so unchanged rows are copied without a shuffle.
            unchanged_df = existing_df.join(broadcast(keys_df), self._key, "left_anti")
            existing_df = existing_df.join(broadcast(keys_df), self._key, "left_semi")
            merged_df = (
                merge_fn(existing_df.unionByName(updates_df))
                if merge_fn
                else updates_df
            )
            self._commit(base_commit, merged_df, affected_partitions, unchanged_df)
        elif merge_fn:
            self._commit(
                base_commit,
                merge_fn(existing_df.unionByName(updates_df)),
                affected_partitions,
            )
        else:
            keys_df = keys_df.distinct().withColumn("_changed", lit(True))
            flagged_df = salted_lookup_join(
                existing_df, keys_df, self._key, existing_df.columns, "left"
            )
            retained_df = flagged_df.filter(isnull("_changed")).drop("_changed")
            self._commit(
                base_commit, retained_df.unionByName(updates_df), affected_partitions
            )
        return affected_partitions

    def add_distinct(self, df: DataFrame) -> set[str]:
        """Insert the rows of `df` that are not already in the table."""
        return self.upsert(df, lambda combined_df: combined_df.distinct())

    def unused_paths(self) -> list[str]:
        """List the partition directories that only readers of earlier commits could still need."""
        commit = self.last_commit()
        # Skip later versions, which may still be being written.
        next_version = f"{commit['version'] + 1:010d}"
        existing_paths = {
            self._folder.path(f"data/{write_id}/{partition}")
            for write_id in self._folder.names("data")
            if write_id < next_version
            for partition in self._folder.names(f"data/{write_id}")
        }
        return sorted(existing_paths.difference(self._paths(commit, None)))

    def _shaped(self, df: DataFrame) -> DataFrame:
        return align_to_schema(self._empty, df)

    def last_commit(self) -> dict:
        """Return the latest commit.

        Versions are contiguous, so a galloping search finds it without listing every commit.
        """
        version, step = self._seen_version, 1
        while step:
            if self._folder.exists(_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen_version = version
        if version == 0:
            return {"version": 0, "partitions": {}, "progress": {}}
        return json.loads(self._folder.read_text(_commit_path(version)))

    def _paths(self, commit: dict, partitions: Collection[str] | None) -> list[str]:
        return [
            self._folder.path(f"data/{write_id}/{_PARTITION_COLUMN}={name}")
            for name, write_id in commit["partitions"].items()
            if partitions is None or name in partitions
        ]

    def _read(self, commit: dict, partitions: Collection[str] | None) -> DataFrame:
        paths = self._paths(commit, partitions)
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def _commit(
        self,
        base_commit: dict,
        df: DataFrame,
        replaced_partitions: Collection[str] | None = None,
        unchanged_df: DataFrame | None = None,
    ) -> set[str]:
        """Overwrite `replaced_partitions` (all by default) and return the partitions written."""
        write_id, written_partitions = self._write(base_commit, df, unchanged_df)
        retained = {}
        if replaced_partitions is not None:
            if unexpected := written_partitions.difference(replaced_partitions):
                raise ValueError(
                    f"rows fall outside the replaced partitions: {sorted(unexpected)}"
                )
            retained = {
                name: prev_id
                for name, prev_id in base_commit["partitions"].items()
                if name not in replaced_partitions
            }
        version = base_commit["version"] + 1
        partitions = retained | dict.fromkeys(sorted(written_partitions), write_id)
        commit = {
            **base_commit,
            "version": version,
            "schema": self._schema,
            "partitions": partitions,
        }
        # Optimistic concurrency: if two writers start from the same version, the second fails here.
        self._folder.write_text(
            _commit_path(version), json.dumps(commit), replace=False
        )
        return written_partitions

    def _write(
        self, base_commit: dict, df: DataFrame, unchanged_df: DataFrame | None = None
    ) -> tuple[str, set[str]]:
        """Write rows to a new directory and return its name and the partitions it contains."""

        def with_partition_column(input_df: DataFrame) -> DataFrame:
            return self._shaped(input_df).withColumn(_PARTITION_COLUMN, self._partition)

        output_df = with_partition_column(df)
        if self._is_partitioned:
            # Rebalancing keeps the file count per partition low but still splits skewed partitions.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if unchanged_df is not None:
            output_df = output_df.unionByName(with_partition_column(unchanged_df))
        write_id = f"{base_commit['version'] + 1:010d}-{uuid.uuid4().hex}"
        parquet_writer(output_df).partitionBy(_PARTITION_COLUMN).parquet(
            self._folder.path(f"data/{write_id}")
        )
        return write_id, {
            name.split("=", 1)[1] for name in self._folder.names(f"data/{write_id}")
        }
