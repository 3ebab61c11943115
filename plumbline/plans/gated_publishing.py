"""Publish each asset class's returns through a write-audit-publish quality gate.

Each run writes its loads to a new directory and collects the validation metrics during the write,
so the data is only read once. The `live.json` manifest points to each class's last valid load.
Replacing the manifest is the only step visible to readers, so a failed or interrupted load does not
affect them. Failed loads are left in their directories for inspection.
"""

import uuid
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_position, col, count, count_if, lit

from plumbline.operators.research.gate import (
    COUNT_COLUMNS,
    PUBLISHED,
    build_class_loads,
    validate_loads,
)
from plumbline.session import create_empty_df
from plumbline.settings import QualityGateSettings
from plumbline.sinks.dated import publish_tables
from plumbline.sinks.files import StorageDirectory
from plumbline.sources.warehouse import Warehouse

# Each row is evaluated against every class in its write, so classes are written in batches.
CLASSES_PER_WRITE = 32

_LIVE_MANIFEST_FILE = "live.json"
_STANDARD_SCHEMA = (
    "asset_class string, as_of_date date, benchmark_id string, `return` double"
)


def publish_gated_returns(
    warehouse: Warehouse,
    as_of: date,
    output_dir: str,
    settings: QualityGateSettings = QualityGateSettings(),
) -> DataFrame:
    """Publish the returns of each asset class that passes the coverage, recency and value checks.

    A passing load fully replaces its class's output. Returns this date's rows of `gate_verdicts`:
    each class's metrics and verdict, and what is live after the run. A rerun overwrites those rows.
    """
    spark = warehouse.spark
    directory = _returns_folder(warehouse.spark, output_dir)
    returns, universe = warehouse.tables("benchmark_returns", "benchmark_universe")
    # Safe to collect: asset classes are configuration, and each has its own directory.
    expected_counts = dict(
        universe.groupBy("asset_class").agg(count("benchmark_id")).collect()
    )
    loads, classes, write_stats = (
        build_class_loads(returns, universe, as_of),
        sorted(expected_counts),
        {},
    )
    for offset in range(0, len(classes), CLASSES_PER_WRITE):
        write_stats |= _write_with_counts(
            loads, classes[offset : offset + CLASSES_PER_WRITE], directory, as_of
        )

    counts = {
        name: [write_stats[asset_class][name] for asset_class in classes]
        for name in COUNT_COLUMNS
    }
    metrics = _create_per_class_df(
        spark, classes, pa.int64(), expected=map(expected_counts.get, classes), **counts
    )
    verdicts = validate_loads(metrics, settings)
    manifest = directory.read_json(_LIVE_MANIFEST_FILE)
    for row in verdicts.filter(col("verdict") == PUBLISHED).collect():
        manifest[row.asset_class] = {
            "as_of": str(as_of),
            "folder": write_stats[row.asset_class]["folder"],
        }
    directory.write_json(_LIVE_MANIFEST_FILE, manifest)

    results = verdicts.join(
        _read_live_output_stats(spark, output_dir), "asset_class", "left"
    )
    published = publish_tables(
        output_dir, as_of, gate_verdicts=results.fillna({"live_rows": 0})
    )
    return published["gate_verdicts"]


def read_live_returns(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest published returns of every asset class, using the standard schema."""
    directory = _returns_folder(spark, output_dir)
    paths = [
        directory.path(load["folder"])
        for load in directory.read_json(_LIVE_MANIFEST_FILE).values()
    ]
    if not paths:
        return create_empty_df(spark, _STANDARD_SCHEMA)
    return spark.read.schema(_STANDARD_SCHEMA).parquet(*paths)


def _returns_folder(spark: SparkSession, output_dir: str) -> StorageDirectory:
    return StorageDirectory(spark, f"{output_dir}/gated_returns")


def _read_live_output_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return `asset_class, live_as_of, live_rows` for the output currently visible to readers."""
    manifest = _returns_folder(spark, output_dir).read_json(_LIVE_MANIFEST_FILE)
    dates = [date.fromisoformat(load["as_of"]) for load in manifest.values()]
    by_class = read_live_returns(spark, output_dir).groupBy("asset_class")
    row_counts = by_class.agg(count("*").alias("live_rows"))
    return _create_per_class_df(
        spark, list(manifest), pa.date32(), live_as_of=dates
    ).join(row_counts, "asset_class")


def _create_per_class_df(
    spark: SparkSession, classes: list[str], kind: pa.DataType, **columns
) -> DataFrame:
    arrays = {name: pa.array(values, kind) for name, values in columns.items()}
    return spark.createDataFrame(
        pa.table({"asset_class": pa.array(classes, pa.string()), **arrays})
    )


def _write_with_counts(
    loads: DataFrame, classes: list[str], directory: StorageDirectory, as_of: date
) -> dict:
    """Write the given classes' loads and return each class's `COUNT_COLUMNS` values and `folder`.

    The counts are observed in the final stage, where Spark accumulates only one attempt per task.
    """
    load_path = f"loads/{as_of}-{uuid.uuid4().hex}"
    observation = Observation()
    # Partition by class number, because class names may be empty or differ only in case.
    numbered_df = loads.filter(col("asset_class").isin(classes)).withColumn(
        "class_no", array_position(lit(classes), col("asset_class"))
    )
    count_exprs = [
        count_if((col("class_no") == class_no) & col(name)).alias(f"{name}_{class_no}")
        for class_no in range(1, len(classes) + 1)
        for name in COUNT_COLUMNS
    ]
    observed_df = numbered_df.observe(observation, *count_exprs).drop(*COUNT_COLUMNS)
    observed_df.write.partitionBy("class_no").parquet(directory.path(load_path))
    # If there are no rows, Spark may optimize the observation out of the plan.
    metrics = observation.get if directory.names(load_path) else {}
    return {
        asset_class: {
            name: metrics.get(f"{name}_{class_no}", 0) for name in COUNT_COLUMNS
        }
        | {"folder": f"{load_path}/class_no={class_no}"}
        for class_no, asset_class in enumerate(classes, 1)
    }
