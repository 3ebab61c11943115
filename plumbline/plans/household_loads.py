"""Jobs that load broker imports and maintain positions and the action queue."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, least, lit, struct

from plumbline.functions.dates import utc_date
from plumbline.operators.portfolio.action_log import (
    ACTION_SCHEMA,
    STATE_FIELDS,
    compute_action_states,
    match_suggestions,
    build_suggested_actions,
)
from plumbline.operators.portfolio.imports import (
    IMPORT_ORDER,
    get_latest_imports,
    compute_position_changes,
)
from plumbline.operators.relational import (
    lookup_join,
    salted_lookup_join,
    filter_by_keys,
)
from plumbline.session import reliable_checkpoint, run_concurrently, materialize
from plumbline.sinks.dated import publish_tables
from plumbline.sinks.journal import AppendOnlyTable
from plumbline.sinks.merged import MergedTable, month_partition
from plumbline.sinks.positions import PositionsTable
from plumbline.sources.broker_imports import (
    get_accepted_positions,
    summarize_import_statuses,
    parse_broker_imports,
    get_rejected_records,
)
from plumbline.sources.deliveries import IncrementalFileBatch
from plumbline.sources.warehouse import Warehouse

_CHANGES_SCHEMA = (
    "portfolio_id bigint, symbol string, import_id bigint, old_quantity double, "
    "new_quantity double, change string, received_at timestamp"
)
_REJECTED_SCHEMA = (
    "import_id bigint, record_no bigint, portfolio_id bigint, received_at timestamp, "
    "raw_text string, reason string"
)


def load_broker_holdings(
    warehouse: Warehouse, as_of: date, output_dir: str
) -> dict[str, DataFrame]:
    """Parse the imports into `imported_positions`, `quarantined_records` and `import_statuses`."""
    records = reliable_checkpoint(
        parse_broker_imports(warehouse.table("broker_imports"))
    )
    return publish_tables(
        output_dir,
        as_of,
        imported_positions=get_accepted_positions(records),
        quarantined_records=get_rejected_records(records),
        import_statuses=summarize_import_statuses(records),
    )


def positions_table(spark: SparkSession, output_dir: str) -> PositionsTable:
    return PositionsTable(spark, f"{output_dir}/positions")


def merge_broker_holdings(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Replace each portfolio in `positions` with its latest valid import.

    Portfolios without one mirror the holdings table, which is copied whenever it changes. Only new
    import files are parsed, and their invalid records go to `rejected_records`. An import never
    overwrites a newer one, so the job is idempotent. Returns the position changes made by the
    imports currently in effect.
    """
    spark = warehouse.spark
    positions = positions_table(warehouse.spark, output_dir)
    change_log = AppendOnlyTable(
        spark, f"{output_dir}/position_changes", _CHANGES_SCHEMA
    )
    quarantine = AppendOnlyTable(
        spark, f"{output_dir}/rejected_records", _REJECTED_SCHEMA
    )
    file_batch = IncrementalFileBatch(
        warehouse, "broker_imports", f"{output_dir}/loaded_import_files"
    )

    read_holdings = partial(warehouse.table, "holdings")
    copy_holdings = partial(
        positions.copy_holdings, read_holdings, warehouse.version("holdings")
    )
    records, _ = run_concurrently(
        spark,
        [partial(materialize, parse_broker_imports(file_batch.rows)), copy_holdings],
    )
    imported = get_accepted_positions(records)
    newer_imports = materialize(_filter_newer_imports(imported, positions.imported()))
    new_positions = lookup_join(imported, newer_imports, "import_id", "left_semi")

    # Write the change log and quarantine before the positions, so that if the job fails in between,
    # a rerun detects the same changes.
    existing = filter_by_keys(positions.read(), newer_imports, "portfolio_id").drop(
        *IMPORT_ORDER
    )
    old_positions = salted_lookup_join(
        existing, newer_imports, "portfolio_id", ["holding_id"]
    )
    audit_writes = [
        partial(
            change_log.append, compute_position_changes(old_positions, new_positions)
        ),
        partial(quarantine.append, get_rejected_records(records)),
    ]
    run_concurrently(spark, audit_writes)
    positions.add_imports(new_positions)
    file_batch.mark_loaded()

    changes = change_log.latest(["import_id", "symbol"])
    applied_imports = positions.imported()
    return lookup_join(
        changes, get_latest_imports(applied_imports), "import_id", "left_semi"
    ).select(
        "portfolio_id", "symbol", "import_id", "old_quantity", "new_quantity", "change"
    )


def _filter_newer_imports(imported: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each portfolio's latest import if it is newer than any import already loaded."""
    sort_key = struct(*IMPORT_ORDER)
    last_loaded = get_latest_imports(existing).select(
        "portfolio_id", sort_key.alias("loaded")
    )
    return (
        get_latest_imports(imported)
        .join(last_loaded, "portfolio_id", "left")
        .filter(col("loaded").isNull() | (sort_key > col("loaded")))
        .drop("loaded")
    )


def action_queue_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the action queue table.

    `suggested_for` is the as-of date of the run that suggested the action, or null if none did.
    """
    schema = f"{ACTION_SCHEMA}, suggested_for date"
    partition = month_partition(utc_date("created_at"))
    return MergedTable(
        spark, f"{output_dir}/action_queue", schema, ["action_id"], partition
    )


def merge_action_queue(warehouse: Warehouse, as_of: date, output_dir: str) -> DataFrame:
    """Add the day's rebalancing trades to `action_queue`, skipping any the user already has open.

    New change log events are applied first, so an executed action no longer blocks a matching
    trade. Returns every trade with its outcome. Existing actions are only updated by events, and a
    rerun for the same date inserts no duplicates.
    """
    queue = action_queue_table(warehouse.spark, output_dir)
    file_batch = IncrementalFileBatch(
        warehouse, "action_events", f"{output_dir}/loaded_event_files"
    )
    _apply_action_events(queue, warehouse.table("action_events"), file_batch.rows)
    file_batch.mark_loaded()
    is_current_run = col("suggested_for").eqNullSafe(lit(as_of))
    existing = queue.read()

    holdings, portfolios = warehouse.tables("holdings", "portfolios")
    matches = reliable_checkpoint(
        match_suggestions(holdings, portfolios, existing.filter(~is_current_run))
    )
    inserts = build_suggested_actions(matches, as_of).join(
        existing.filter(is_current_run), "action_id", "left_anti"
    )
    queue.upsert(inserts.withColumn("suggested_for", lit(as_of)))
    return matches


def _apply_action_events(
    queue: MergedTable, events: DataFrame, new_events: DataFrame
) -> None:
    """Recompute the state of each action in `new_events` from its full event history.

    Fields that no event sets keep their originally suggested values.
    """
    if not queue.last_commit()["partitions"]:
        queue.replace(compute_action_states(events))
        return
    affected_ids = materialize(new_events.select("action_id").distinct())
    states = compute_action_states(filter_by_keys(events, affected_ids, "action_id"))
    existing = filter_by_keys(queue.read(), affected_ids, "action_id")
    previous_states = existing.select("action_id", struct("*").alias("before"))
    changed = reliable_checkpoint(
        states.join(previous_states, "action_id", "left").filter(
            ~col("n_events").eqNullSafe(col("before.n_events"))
        )
    )
    merged_cols = {name: coalesce(name, f"before.{name}") for name in STATE_FIELDS}
    merged_cols["created_at"] = least("created_at", "before.created_at")
    merged_cols["suggested_for"] = col("before.suggested_for")
    previous_partitions = queue.partitions_of(
        changed.filter("before IS NOT NULL").select("before.*")
    )
    queue.upsert(changed.withColumns(merged_cols), moved_from=previous_partitions)
