"""Test helpers for inspecting query plans, collecting task metrics and injecting failures."""

import io
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from plumbline.sinks.files import StorageDirectory

# Make Spark plan and partition small test datasets as it would large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final plan, including adaptive execution changes."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def expect_crash_before_write(path_part: str) -> Iterator[None]:
    """Inject a failure before a text write or move whose target path contains `path_part`.

    Asserts that the enclosed job raises the injected error.
    """

    def inject_failure(method: Callable, target_arg_index: int) -> Callable:
        def wrapper(directory: StorageDirectory, *args, **kwargs) -> None:
            if path_part in directory.path(args[target_arg_index]):
                raise OSError("stopped on cue")
            method(directory, *args, **kwargs)

        return wrapper

    patches = {
        "write_text": inject_failure(StorageDirectory.write_text, 0),
        "move": inject_failure(StorageDirectory.move, 1),
    }
    with mock.patch.multiple(StorageDirectory, **patches):
        with pytest.raises(Exception, match="stopped on cue"):
            yield


def count_rows_scanned(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    """Run `job` and return the number of rows it reads from storage."""
    task_metrics = _collect_task_metrics(spark, job, log_dir)
    return sum(task["Input Metrics"]["Records Read"] for task in task_metrics)


def measure_max_task_shuffle_rows(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    """Run `job` and return the maximum number of shuffle rows read by a single task."""
    task_metrics = _collect_task_metrics(spark, job, log_dir)
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    )


def measure_shuffle_writes(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> tuple[int, int]:
    """Run `job` and return the total shuffle rows and bytes written."""
    write_metrics = [
        task["Shuffle Write Metrics"]
        for task in _collect_task_metrics(spark, job, log_dir)
    ]
    n_rows = sum(metrics["Shuffle Records Written"] for metrics in write_metrics)
    return n_rows, sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)


def measure_peak_task_memory(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    """Run `job` and return the peak bytes any task uses for sorts, aggregations and joins."""
    return max(
        task["Peak Execution Memory"]
        for task in _collect_task_metrics(spark, job, log_dir)
    )


def _collect_task_metrics(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run `job` and return the metrics of every task, read from a dedicated event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = context.getConf()
    log_name = uuid.uuid4().hex
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    log_dir.mkdir(parents=True, exist_ok=True)
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / log_name).read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
