"""Jobs that load and maintain return and price tables. All are safe to interrupt and rerun."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    current_timestamp,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    year,
)

from plumbline.functions.dates import utc_date
from plumbline.operators.prices import PRICE_KEY, price_rejection_reason
from plumbline.operators.returns import DAY_KEY, usd_returns_from_local
from plumbline.session import reliable_checkpoint, run_concurrently
from plumbline.sinks.dated import publish_tables
from plumbline.sinks.exports import export_table
from plumbline.sinks.merged import MergedTable, month_partition
from plumbline.sources.deliveries import IncrementalFileBatch
from plumbline.sources.return_files import (
    STATUS_OK,
    parse_return_files,
    get_rejected_lines,
)
from plumbline.sources.warehouse import Warehouse

_HISTORY_SCHEMA = (
    "benchmark_id string, trade_date date, total_return_local double, fx_rate_to_usd double, "
    "vendor_batch_id string, was_stored boolean, "
    "received_at timestamp, file_id bigint, line_no bigint"
)
# Preserved when a return is corrected. The column order determines how versions sort.
_FEED_SOURCED_COLUMNS = ("was_stored", "vendor_batch_id", "fx_rate_to_usd")
_REJECTED_LINES_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp, line_no bigint, raw_text string, "
    "reason string"
)
_PRICE_COLUMNS = (
    "ticker string, trade_date date, close_price double, adjusted_close double, volume double, "
    "fx_rate_to_usd double, vendor_batch_id string"
)
# `vendor_batch_id` comes first so that version structs sort by batch.
_VERSION_FIELDS = (
    "vendor_batch_id string, close_price double, adjusted_close double, volume double, "
    "fx_rate_to_usd double"
)


def standardize_return_files(
    warehouse: Warehouse, as_of: date, output_dir: str
) -> dict[str, DataFrame]:
    """Parse the vendor files into `standardized_returns` and `quarantined_lines` for a date."""
    lines = reliable_checkpoint(parse_return_files(warehouse.table("return_files")))
    valid_df = lines.filter(col("status") == STATUS_OK).drop(
        "file_name", "raw_text", "status"
    )
    return publish_tables(
        output_dir,
        as_of,
        standardized_returns=valid_df,
        quarantined_lines=get_rejected_lines(lines),
    )


def merge_return_files(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Upsert the vendor files into `return_history`, which otherwise mirrors the return feed.

    Each row records its source line, and the latest line takes precedence, even over a later feed
    revision. Applying files is therefore idempotent and order-independent. The feed is read
    incrementally unless a previously loaded file has changed. Returns the table with each row's
    change type.
    """
    spark = warehouse.spark
    history = MergedTable(
        spark,
        f"{output_dir}/return_history",
        _HISTORY_SCHEMA,
        DAY_KEY,
        month_partition("trade_date"),
    )
    quarantine = MergedTable(
        spark,
        f"{output_dir}/rejected_return_lines",
        _REJECTED_LINES_SCHEMA,
        ["file_id", "line_no"],
        month_partition(utc_date("received_at")),
    )

    def sync_feed() -> None:
        file_batch = IncrementalFileBatch(
            warehouse, "benchmark_returns", f"{output_dir}/loaded_feed_files"
        )
        feed_df = file_batch.rows.withColumn("was_stored", lit(True))
        if file_batch.only_adds:
            history.upsert(feed_df, _resolve_latest_returns)
        else:
            corrections = (
                history.read()
                .filter(col("file_id").isNotNull())
                .drop(*_FEED_SOURCED_COLUMNS)
            )
            history.replace(
                _resolve_latest_returns(
                    feed_df.unionByName(corrections, allowMissingColumns=True)
                )
            )
        file_batch.mark_loaded()

    def parse_and_quarantine() -> DataFrame:
        parsed = reliable_checkpoint(
            parse_return_files(warehouse.table("return_files"))
        )
        quarantine.add_distinct(get_rejected_lines(parsed))
        return parsed

    lines, _ = run_concurrently(spark, [parse_and_quarantine, sync_feed])
    updates = lines.filter(col("return").isNotNull()).withColumnsRenamed(
        {"as_of_date": "trade_date", "return": "total_return_local"}
    )
    history.upsert(updates, _resolve_latest_returns)

    change_type = when(col("file_id").isNull(), "kept").when(
        col("was_stored"), "updated"
    )
    return history.read().select(
        *DAY_KEY,
        "total_return_local",
        "file_id",
        change_type.otherwise("inserted").alias("change"),
    )


def _resolve_latest_returns(rows: DataFrame) -> DataFrame:
    lineage_cols = ["received_at", "file_id", "line_no"]
    latest_line = max_by(
        struct("total_return_local", *lineage_cols),
        struct(*lineage_cols, "vendor_batch_id"),
    )
    latest_feed = F.max(struct(*_FEED_SOURCED_COLUMNS))
    resolved = rows.groupBy(*DAY_KEY).agg(
        latest_line.alias("line"), latest_feed.alias("feed")
    )
    return resolved.select(*DAY_KEY, "line.*", "feed.*")


def merge_price_revisions(
    warehouse: Warehouse, output_dir: str, cutoffs: Sequence[str] = ()
) -> DataFrame:
    """Load the price files that are new or changed since the last load into `prices`.

    All distinct valid versions of a key are retained, so the result matches a full load even if
    batches are late, split, duplicated or missing an id. Sources that are not file-based are read
    in full. Invalid rows go to `rejected_prices` and never overwrite a valid row.

    `cutoffs` splits the load into increments: the batches below each cutoff in turn, then the rest.
    Progress is committed atomically with each increment's rows, so a restart skips completed ones.
    """
    spark = warehouse.spark
    batch_id = col("vendor_batch_id")
    prices = MergedTable(
        spark,
        f"{output_dir}/prices",
        f"{_PRICE_COLUMNS}, superseded array<struct<{_VERSION_FIELDS}>>",
        PRICE_KEY,
        month_partition("trade_date"),
    )
    quarantine = MergedTable(
        spark,
        f"{output_dir}/rejected_prices",
        f"{_PRICE_COLUMNS}, reason string",
        PRICE_KEY,
        year("trade_date"),
    )
    file_batch = IncrementalFileBatch(
        warehouse, "prices_snapshots", f"{output_dir}/loaded_price_files"
    )
    pending = file_batch.rows.withColumn("reason", price_rejection_reason())

    increment_col = sum(
        (when(batch_id >= cutoff, 1).otherwise(0) for cutoff in cutoffs), lit(0)
    )
    quarantine_invalid = partial(
        quarantine.add_distinct, pending.filter("reason IS NOT NULL")
    )
    # Without cutoffs there is at most one increment, so one row is enough to detect it.
    increments_df = (
        pending.select(increment_col).distinct()
        if cutoffs
        else pending.select(increment_col).limit(1)
    )
    increments, _ = run_concurrently(spark, [increments_df.collect, quarantine_invalid])

    load_id = [file_batch.identity, *cutoffs]
    saved_progress = prices.progress
    last_completed = (
        saved_progress["increment"] if saved_progress.get("load") == load_id else -1
    )
    for (increment_no,) in sorted(increments):
        if increment_no > last_completed:
            valid_df = pending.filter(
                isnull("reason") & (increment_col == increment_no)
            )
            prices.upsert(
                valid_df,
                _resolve_latest_prices,
                progress={"load": load_id, "increment": increment_no},
            )
    prices.seed(prices.read)
    file_batch.mark_loaded()
    n_versions = (size("superseded") + 1).cast("bigint")
    return prices.read().withColumn("n_versions", n_versions).drop("superseded")


def _resolve_latest_prices(rows: DataFrame) -> DataFrame:
    """Keep each key's row with the highest batch id, with other distinct versions in `superseded`."""
    row_version = struct(*(field.split()[0] for field in _VERSION_FIELDS.split(",")))
    version = explode(concat(array(row_version), coalesce("superseded", array())))
    versions_desc = sort_array(collect_set("version"), asc=False).alias("versions")
    return (
        rows.select(*PRICE_KEY, version.alias("version"))
        .groupBy(*PRICE_KEY)
        .agg(versions_desc)
        .withColumn("latest", col("versions")[0])
        .select(
            *PRICE_KEY,
            "latest.*",
            expr("slice(versions, 2, size(versions)) AS superseded"),
        )
    )


def build_usd_returns(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Rebuild `usd_returns` from the local-currency feed.

    This is a full refresh, because a revised FX rate also changes the next day's conversion.
    """
    usd_returns = usd_returns_from_local(warehouse.table("benchmark_returns"))
    output_df = usd_returns.withColumn("load_timestamp", current_timestamp())
    return export_table(output_df, output_dir, "usd_returns", "parquet")
