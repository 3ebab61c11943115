"""Store both return feeds bucketed by benchmark, for repeated queries over full time series.

Resolving revisions and applying window functions each require a shuffle of the feed. The store
shuffles once at write time, so operators that group by benchmark need no further shuffle. The
daily refresh is incremental and only processes new files.
"""

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from plumbline.operators.benchmarks.levels import compute_index_levels
from plumbline.operators.relational import union_all
from plumbline.operators.returns import DAY_KEY
from plumbline.session import run_concurrently
from plumbline.sinks.bucketed import (
    append_bucketed_table,
    get_latest_load,
    register,
    write_bucketed_table,
)
from plumbline.sinks.exports import export_table
from plumbline.sinks.files import FileMetadata
from plumbline.sources.warehouse import TableLocation, Warehouse

FEEDS = ("benchmark_returns", "benchmark_returns_fx")
DEFAULT_PREFIX = "series_"
ROWS_PER_BUCKET = 20_000_000
MAX_LOADS = 64

# Matches Spark's default bucket limit.
_MAX_BUCKETS = 100_000


def store_return_feeds(
    warehouse: Warehouse,
    output_dir: str,
    prefix: str = DEFAULT_PREFIX,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> Warehouse:
    """Write both feeds in full to the catalog tables `<prefix><feed>`, by benchmark and date.

    Both tables use the same bucketing, so they can also be combined without a shuffle. Each bucket
    is read by a single task, so if revisions and duplicates skew one benchmark beyond
    `rows_per_bucket`, the feeds are sorted but not bucketed, and readers shuffle as usual.

    A rerun overwrites the tables. Returns a warehouse that resolves the feed names to them.
    """
    spark = warehouse.spark
    feeds = _list_feed_files(warehouse)
    n_rows, max_benchmark_rows = _sizes(df for df, _ in feeds.values())
    target_buckets = max(
        math.ceil(n_rows / rows_per_bucket), spark.sparkContext.defaultParallelism
    )
    n_buckets = (
        min(target_buckets, _MAX_BUCKETS)
        if max_benchmark_rows <= rows_per_bucket
        else None
    )
    metadata = {"n_buckets": n_buckets, "n_rows": n_rows, "largest": max_benchmark_rows}

    def write_feed(name: str, df: DataFrame, files: list[FileMetadata] | None) -> None:
        write_bucketed_table(
            df,
            prefix + name,
            output_dir,
            DAY_KEY,
            n_buckets,
            metadata | {"files": files},
        )

    run_concurrently(
        spark, [partial(write_feed, name, *feed) for name, feed in feeds.items()]
    )
    return _with_store_locations(warehouse, prefix)


def refresh_return_feeds(
    warehouse: Warehouse,
    output_dir: str,
    prefix: str = DEFAULT_PREFIX,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_loads: int = MAX_LOADS,
) -> Warehouse:
    """Append new feed files to the store without reading previously loaded files or stored data.

    The tables end up with the same rows as after `store_return_feeds`. Each load records all files
    loaded so far, so an interrupted or repeated refresh creates no duplicates.

    Falls back to a full rebuild if the store does not exist, a loaded file was modified or deleted,
    a feed is not backed by plain files, a table would exceed `max_loads`, the average bucket would
    exceed twice `rows_per_bucket`, or a single benchmark might exceed `rows_per_bucket`.
    """
    spark = warehouse.spark
    feeds = _list_feed_files(warehouse)
    rebuild = partial(
        store_return_feeds, warehouse, output_dir, prefix, rows_per_bucket
    )
    new_rows_by_feed, latest_loads = {}, []
    for name, (df, files) in feeds.items():
        n_loads, metadata = get_latest_load(spark, prefix + name, output_dir)
        new_mtimes = _get_new_file_mtimes(files, metadata.get("files"))
        if new_mtimes is None or (new_mtimes and n_loads >= max_loads):
            return rebuild()
        if new_mtimes:
            modified_ms = unix_millis("_metadata.file_modification_time")
            new_rows_by_feed[name] = df.filter(modified_ms.isin(new_mtimes))
        latest_loads.append(metadata)

    # Bucket counts can differ if a rebuild was interrupted after writing only one table.
    n_buckets, *other_bucket_counts = {load["n_buckets"] for load in latest_loads}
    if other_bucket_counts:
        return rebuild()
    if not new_rows_by_feed:
        return open_series_store(warehouse, output_dir, prefix)

    # Summing each load's largest benchmark row count gives an upper bound on the true maximum.
    size_deltas = zip(("n_rows", "largest"), _sizes(new_rows_by_feed.values()))
    sizes = {
        name: delta + max(load[name] for load in latest_loads)
        for name, delta in size_deltas
    }
    if (
        n_buckets
        and max(sizes["n_rows"] / (2 * n_buckets), sizes["largest"]) > rows_per_bucket
    ):
        return rebuild()

    def append_feed(name: str) -> None:
        metadata = {"n_buckets": n_buckets, **sizes, "files": feeds[name][1]}
        append_bucketed_table(
            new_rows_by_feed[name],
            prefix + name,
            output_dir,
            DAY_KEY,
            n_buckets,
            metadata,
        )

    run_concurrently(spark, [partial(append_feed, name) for name in new_rows_by_feed])
    return open_series_store(warehouse, output_dir, prefix)


def open_series_store(
    warehouse: Warehouse, output_dir: str, prefix: str = DEFAULT_PREFIX
) -> Warehouse:
    """Return a warehouse backed by an existing store, such as one written by another application."""
    for name in FEEDS:
        register(warehouse.spark, prefix + name, output_dir)
    return _with_store_locations(warehouse, prefix)


def publish_index_levels(
    warehouse: Warehouse, output_dir: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Write the feeds to the store, then use it to export each benchmark's daily index levels."""
    store = store_return_feeds(warehouse, output_dir, prefix)
    return export_table(
        compute_index_levels(*store.tables(*FEEDS)),
        output_dir,
        "index_levels",
        "parquet",
    )


def _list_feed_files(
    warehouse: Warehouse,
) -> dict[str, tuple[DataFrame, list[FileMetadata] | None]]:
    tasks = [partial(warehouse.listed_table, name) for name in FEEDS]
    return dict(zip(FEEDS, run_concurrently(warehouse.spark, tasks)))


def _sizes(feeds: Iterable[DataFrame]) -> list[int]:
    """Return the total row count across the feeds and the maximum row count per benchmark."""
    row_counts = (
        union_all(feed.select("benchmark_id") for feed in feeds)
        .groupBy("benchmark_id")
        .count()
    )
    return [
        size or 0 for size in row_counts.agg(F.sum("count"), F.max("count")).first()
    ]


def _get_new_file_mtimes(
    files: list[FileMetadata] | None, recorded_files: list[list] | None
) -> set[int] | None:
    """Return the modification times that match only new files, or None if a rebuild is required."""
    if files is None or recorded_files is None:
        return None
    loaded_files = {FileMetadata(*entry) for entry in recorded_files}
    new_mtimes = {file.modified_ms for file in files if file not in loaded_files}
    can_append = loaded_files.issubset(files) and new_mtimes.isdisjoint(
        file.modified_ms for file in loaded_files
    )
    return new_mtimes if can_append else None


def _with_store_locations(warehouse: Warehouse, prefix: str) -> Warehouse:
    return warehouse.with_locations(
        **{name: TableLocation("catalog", prefix + name) for name in FEEDS}
    )
