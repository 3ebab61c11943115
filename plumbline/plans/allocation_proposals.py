"""Batch job that builds and publishes allocation proposals from stored base allocations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from plumbline.operators.research.proposals import build_saa_proposals
from plumbline.operators.returns import class_returns
from plumbline.settings import AllocationSettings
from plumbline.sinks.dated import publish_tables
from plumbline.sinks.files import StorageDirectory
from plumbline.sources.warehouse import Warehouse

FEED_DESCRIPTION = "Proposed strategic weights for each risk profile."


def feed_file(as_of: date) -> str:
    """Return the path of the JSON feed for `as_of`, relative to the output directory."""
    return f"dashboards/proposed_weights/{as_of}.json"


def run_saa_proposals(
    warehouse: Warehouse,
    as_of: date,
    output_dir: str,
    settings: AllocationSettings = AllocationSettings(),
) -> DataFrame:
    """Tilt every base allocation within its limits, for each risk profile.

    Writes all proposals to the `proposed_weights` table for `as_of` and returns it. Proposals for
    `settings.base_saa_id` are also exported as a JSON feed. If that base allocation is not in
    effect on `as_of`, the feed's profile list is empty.
    """
    table_names = "saa_base_weights", "benchmark_returns", "benchmark_universe"
    base_weights, returns, universe = warehouse.tables(*table_names)
    proposals = build_saa_proposals(
        class_returns(returns, universe, as_of), base_weights, as_of, settings
    )
    published = publish_tables(output_dir, as_of, proposed_weights=proposals)[
        "proposed_weights"
    ]

    weights = struct("asset_class", "base_weight", "tilt", "proposed_weight")
    profiles = (
        published.filter(col("base_saa_id") == settings.base_saa_id)
        .groupBy("risk_aversion", "profile")
        .agg(sort_array(collect_list(weights)).alias("weights"))
    )
    meta = {"description": FEED_DESCRIPTION, "as_of": str(as_of)}
    profile_records = [
        profile.asDict(recursive=True) for profile in sorted(profiles.collect())
    ]
    feed = {
        "meta": meta,
        "data": {"base_saa_id": settings.base_saa_id, "profiles": profile_records},
    }
    StorageDirectory(warehouse.spark, output_dir).write_json(feed_file(as_of), feed)
    return published
