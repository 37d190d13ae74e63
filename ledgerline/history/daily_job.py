"""The daily job: validate the feeds, merge the day's states, validate the history.

The three tasks are separate methods that persist their progress in the output directory. This lets
an orchestrator run each in its own process, via the `validate` and `merge` commands, and safely
retry any of them.
"""

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerline.history.table import HistoryTable
from ledgerline.quality.results import ResultStore, ValidationError
from ledgerline.quality.rules import read_job_suites
from ledgerline.schemas import HISTORY, Table
from ledgerline.sources.tables import Feeds, has_table, get_table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed task and the delay between attempts."""

    retries: int = 2
    delay: timedelta = timedelta(minutes=5)

    def run[T](self, task: Callable[[], T]) -> T:
        for attempt in range(1, self.retries + 1):
            try:
                return task()
            except Exception as error:
                log.warning(
                    "attempt %d failed, next in %s: %s", attempt, self.delay, error
                )
                time.sleep(self.delay.total_seconds())
        return task()


@dataclass
class RunReport:
    """The merged dates and validation failures of a job run."""

    merged: list[date] = field(default_factory=list)
    failures: list[ValidationError] = field(default_factory=list)

    def raise_on_failure(self) -> None:
        if self.failures:
            raise self.failures[-1]


class DailyJob:
    """Reads feeds and rules from `data_dir`; writes history and validation results to `out_dir`.

    The feeds include events loaded into either directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self.spark = spark
        self.data_dir, self.out_dir = data_dir, out_dir
        self.history = HistoryTable(spark, out_dir)
        self.results = ResultStore(spark, out_dir)
        self.suites = read_job_suites(spark, data_dir)

    def adopt_stored_history(self, last_run: date | None = None) -> None:
        """Bootstrap the first run from the data directory's Parquet history, if present."""
        if has_table(self.spark, self.data_dir, HISTORY):
            self.history.adopt(get_table_path(self.data_dir, HISTORY), last_run)

    def read_feeds(self) -> Feeds:
        return Feeds.read(self.spark, self.data_dir, self.out_dir)

    def validate_feeds(self) -> Feeds:
        """Validate and return the feeds, or raise an error listing every feed that failed.

        The result is pinned to the validated files and excludes any that arrive later.
        """
        feeds = self.read_feeds()
        self._require_valid(feeds)
        return feeds

    def merge(self, feeds: Feeds, run_date: date) -> None:
        self.history.merge_feeds(feeds, run_date)
        log.info("merged %s into %s", run_date, self.history.root)

    def validate_history(self) -> None:
        """Raise an error if the history fails its validation suite.

        The merge is not rolled back, because the feeds were valid.
        """
        self._require_valid([(HISTORY, self.history.read())])

    def run(self, run_dates: Iterable[date]) -> RunReport:
        """Process the dates in order. Feed validation covers all dates, so it runs only once."""
        try:
            feeds = self.validate_feeds()
        except ValidationError as failure:
            return RunReport(failures=[failure])
        report = RunReport()
        for run_date in run_dates:
            self.merge(feeds, run_date)
            report.merged.append(run_date)
            try:
                self.validate_history()
            except ValidationError as failure:
                report.failures.append(failure)
        return report

    def run_scheduled(
        self, schedule_dates: Iterable[date], retry_policy: RetryPolicy
    ) -> RunReport:
        """Process the day before each schedule date, retrying failed tasks.

        To resume after an interruption, call again with the same dates. Dates before the last
        merged date are skipped, and that date is completed without creating duplicate versions.
        """
        report = RunReport()
        last_run = self.history.last_run() or date.min
        for schedule_date in sorted(schedule_dates):
            run_date = schedule_date - timedelta(days=1)
            if run_date < last_run:
                log.warning(
                    "skipping %s: the history is already at %s", run_date, last_run
                )
                continue
            try:
                feeds = retry_policy.run(self.validate_feeds)
                retry_policy.run(partial(self.merge, feeds, run_date))
                report.merged.append(run_date)
                retry_policy.run(self.validate_history)
            except ValidationError as failure:
                report.failures.append(failure)
        return report

    def _require_valid(self, tables: Iterable[tuple[Table, DataFrame]]) -> None:
        checks = [(self.suites[table.name], df) for table, df in tables]
        self.results.validate(checks).raise_on_failure()
