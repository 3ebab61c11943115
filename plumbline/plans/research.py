"""Daily, weekly and monthly research runs, and backfills of missed runs.

Output directory layout::

    reports/<cadence>/summary_<date>.md
    feeds/<cadence>/<date>/<feed>.json
    dashboards/<cadence>_<feed>.json      latest copy of each feed, unless it sets a custom path
    alerts/daily/as_of=<date>/            Parquet
    finished/<cadence>/<date>             completion marker, written last
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from plumbline.operators.research.allocation import compute_saa_tilts
from plumbline.operators.research.coverage import (
    build_coverage_alerts,
    compute_universe_coverage,
)
from plumbline.operators.research.reports import (
    FEED_SCHEMA,
    feed_json,
    build_report_data,
    summary_markdown,
)
from plumbline.operators.research.timing import factor_timing_grid
from plumbline.operators.returns import class_returns
from plumbline.session import reliable_checkpoint, run_concurrently, create_config_df
from plumbline.settings import ResearchSettings
from plumbline.sinks.dated import DatePartitionedTable
from plumbline.sinks.files import StorageDirectory, resolve_path
from plumbline.sources.warehouse import Warehouse

# The days on which each cadence is due: Monday to Friday, Fridays, and the first of the month.
IS_DUE_BY_CADENCE = {
    "daily": lambda day: day.isoweekday() <= 5,
    "weekly": lambda day: day.isoweekday() == 5,
    "monthly": lambda day: day.day == 1,
}
CADENCES = tuple(IS_DUE_BY_CADENCE)
ALERTING_CADENCE = "daily"

_ALERT_SCHEMA = (
    "asset_class string, coverage double, title string, body string, as_of date"
)


class ResearchRun(NamedTuple):
    cadence: str
    as_of: date

    @property
    def summary_file(self) -> str:
        return f"reports/{self.cadence}/summary_{self.as_of}.md"

    @property
    def finished_file(self) -> str:
        return f"finished/{self.cadence}/{self.as_of}"

    def feed_file(self, feed_name: str) -> str:
        return f"feeds/{self.cadence}/{self.as_of}/{feed_name}.json"


class ResearchBatch:
    """Computes coverage and model results for a batch of runs.

    All results are keyed by as-of date, so the runs share a single pass over the returns.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        runs: Sequence[ResearchRun],
        settings: ResearchSettings = ResearchSettings(),
    ):
        if unknown := {run.cadence for run in runs}.difference(CADENCES):
            raise ValueError(f"unknown cadence: {', '.join(sorted(unknown))}")
        self.runs = list(runs)
        self.settings = settings
        self._dates = sorted({run.as_of for run in runs})
        self._universe, self._returns = warehouse.tables(
            "benchmark_universe", "benchmark_returns"
        )

    @cached_property
    def coverage(self) -> DataFrame:
        return compute_universe_coverage(self._universe, self._returns, self._dates)

    @cached_property
    def findings(self) -> DataFrame:
        """The checkpointed output of `build_report_data` for the enabled models."""
        daily_returns = class_returns(self._returns, self._universe, self._dates[-1])
        timing = self.settings.timing
        allocation = self.settings.allocation
        report_data = build_report_data(
            create_config_df(
                daily_returns.sparkSession, [{"as_of": day} for day in self._dates]
            ),
            self.coverage,
            (
                factor_timing_grid(daily_returns, self._dates, timing)
                if timing.enabled
                else None
            ),
            (
                compute_saa_tilts(daily_returns, self._dates, allocation)
                if allocation.enabled
                else None
            ),
        )
        return reliable_checkpoint(report_data)

    def found(self, section: str) -> DataFrame:
        """Explode the 'coverage', 'timing' or 'tilts' section of `findings` into rows."""
        return self.findings.select("as_of", inline(section))


class ResearchOutputs:
    """Writes and reads research outputs. Each write only affects the runs in its batch."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = StorageDirectory(spark, output_dir)
        self._alerts = DatePartitionedTable(
            spark, self._folder.path(f"alerts/{ALERTING_CADENCE}")
        )

    def publish(self, batch: ResearchBatch) -> None:
        """Write all outputs for the batch, and only then mark its runs as finished."""
        coverage = batch.found("coverage")
        tasks = [
            partial(self.write_summaries, batch),
            partial(self.write_feeds, batch),
            partial(self.write_alerts, batch, coverage),
        ]
        run_concurrently(self._spark, tasks)
        self._write_files((run.finished_file, "") for run in batch.runs)

    def write_summaries(self, batch: ResearchBatch) -> None:
        file_specs = [{**run._asdict(), "file": run.summary_file} for run in batch.runs]
        self._write_documents(
            batch, file_specs, summary_markdown(batch.settings.timing.enabled)
        )

    def write_feeds(self, batch: ResearchBatch) -> None:
        """Write each run's feeds. A cadence's latest run also overwrites the dashboard copies."""
        file_specs = []
        for feed in batch.settings.feeds:
            runs = [run for run in batch.runs if run.cadence == feed.cadence]
            targets = [(run, run.feed_file(feed.name)) for run in runs]
            if runs and not self._is_superseded(max(runs)):
                targets.append((max(runs), feed.target))
            metadata = {"feed": feed.name, "description": feed.description}
            file_specs += [
                {**run._asdict(), **metadata, "file": path} for run, path in targets
            ]
        self._write_documents(batch, file_specs, feed_json(batch.settings))

    def write_alerts(self, batch: ResearchBatch, coverage: DataFrame) -> None:
        dates = [run.as_of for run in batch.runs if run.cadence == ALERTING_CADENCE]
        if dates:
            alerts = build_coverage_alerts(coverage, batch.settings.alert_below)
            self._alerts.replace_dates(alerts.filter(col("as_of").isin(dates)), dates)

    def is_finished(self, run: ResearchRun) -> bool:
        return self._folder.exists(run.finished_file)

    def read_summary(self, run: ResearchRun) -> str:
        return self._folder.read_text(run.summary_file)

    def read_feeds(self, *feed_names: str) -> DataFrame:
        """Read the published documents of the given feeds (default: all) across all runs."""
        pattern = "{" + ",".join(feed_names or ["*"]) + "}.json"
        reader = self._spark.read.schema(FEED_SCHEMA)
        reader = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern)
        return reader.json(self._folder.path("feeds"), mode="FAILFAST")

    def read_alerts(self) -> DataFrame:
        alerts = self._spark.read.schema(_ALERT_SCHEMA).parquet(self._alerts.root)
        return alerts.select("as_of", "asset_class", "coverage", "title", "body")

    def _is_superseded(self, run: ResearchRun) -> bool:
        return any(
            day > str(run.as_of) for day in self._folder.names(f"feeds/{run.cadence}")
        )

    def _write_documents(
        self, batch: ResearchBatch, file_specs: list[dict], content_col: Column
    ) -> None:
        if file_specs:
            documents = create_config_df(self._spark, file_specs).join(
                batch.findings, "as_of"
            )
            self._write_files(documents.select("file", content_col).collect())

    def _write_files(self, files: Iterable[tuple[str, str]]) -> None:
        run_concurrently(
            self._spark, (partial(self._write_file, *file) for file in files)
        )

    def _write_file(self, path: str, text: str) -> None:
        parent, _, name = resolve_path(self._folder.root, path).rpartition("/")
        StorageDirectory(self._spark, parent).write_text(name, text)


def run_research(
    warehouse: Warehouse,
    cadence: str,
    as_of: date,
    output_dir: str,
    settings: ResearchSettings = ResearchSettings(),
) -> ResearchOutputs:
    """Compute coverage and the enabled models for one run; publish its summary, feeds and alerts."""
    outputs = ResearchOutputs(warehouse.spark, output_dir)
    outputs.publish(ResearchBatch(warehouse, [ResearchRun(cadence, as_of)], settings))
    return outputs


def scheduled_runs(
    cadences: Sequence[str], start: date, end: date
) -> list[ResearchRun]:
    """List the runs due from `start` to `end` inclusive, oldest first. Holidays are not skipped."""
    days = (start + timedelta(days=offset) for offset in range((end - start).days + 1))
    return [
        ResearchRun(cadence, day)
        for day in days
        for cadence in cadences
        if IS_DUE_BY_CADENCE[cadence](day)
    ]


def backfill_research(
    warehouse: Warehouse,
    cadences: Sequence[str],
    start: date,
    end: date,
    output_dir: str,
    settings: ResearchSettings = ResearchSettings(),
    max_runs: int | None = None,
    runs_per_pass: int = 64,
) -> list[ResearchRun]:
    """Execute up to `max_runs` unfinished scheduled runs and return the ones executed.

    An interruption loses at most the `runs_per_pass` runs in progress, which a restart retries.
    """
    outputs = ResearchOutputs(warehouse.spark, output_dir)
    scheduled = scheduled_runs(cadences, start, end)
    pending = [run for run in scheduled if not outputs.is_finished(run)][:max_runs]
    for offset in range(0, len(pending), runs_per_pass):
        outputs.publish(
            ResearchBatch(warehouse, pending[offset : offset + runs_per_pass], settings)
        )
    return pending
