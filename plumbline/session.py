"""Spark session configuration, shared scratch storage and execution helpers."""

import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, inline

from plumbline.sinks.files import StorageDirectory

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Market data is highly compressible, so even 1 MB of shuffle data justifies several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming jobs and backfills rerun the same plans, so they benefit from a large codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4096",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def session_builder(app_name: str = "plumbline") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which do not affect results."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder within `spark.checkpoint.dir`, which all executors can reach.

    A local session may leave that unset. It then uses `PLUMBLINE_SCRATCH_DIR` or its warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        fallback_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/plumbline-scratch"
        sc.setCheckpointDir(
            shared_dir or os.environ.get("PLUMBLINE_SCRATCH_DIR", fallback_dir)
        )
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that lasts for the application's lifetime."""
    return StorageDirectory(spark, get_checkpoint_dir(spark)).make_temporary(purpose)


def reliable_checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it can be reused and survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Unlike `reliable_checkpoint`, this gives the planner accurate size statistics. Use it for
    computed lookup tables: Spark can then plan a broadcast join if the table is small enough,
    instead of shuffling the much larger side of the join before the size is known.
    """
    path = f"{create_scratch_dir(frame.sparkSession, 'table')}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_and_clean_shuffle(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files as soon as the table is written.

    This limits a multi-step job's peak disk usage to that of its largest step, rather than the
    sum of all steps.
    """
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(frame)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def parquet_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer for persistent tables, using zstd unless the session sets a codec.

    With Spark's default codec, Snappy, tables of IDs and free text are about 50% larger.
    """
    codec = frame.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return frame.write.option("compression", codec)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks in a shuffle stage at full parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the auto-broadcast join threshold."""
    threshold = frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions in a thread pool to make use of idle executor cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune downstream plans."""
    return (
        spark.range(1).select(inline(array().cast(f"array<struct<{schema}>>"))).limit(0)
    )


def create_config_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a small DataFrame of configuration rows without starting Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))
