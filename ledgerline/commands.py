"""CLI commands for managing a data directory. They raise on failures that queries only report.

Unless `out_dir` is set, the history and validation results are written to the data directory
alongside the input tables, where all reports read them.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ledgerline.history.daily_job import DailyJob, RetryPolicy
from ledgerline.history.table import HistoryTable, has_history, read_history
from ledgerline.ingest.intake import load_landed_files
from ledgerline.ingest.landing import land_files
from ledgerline.plans.history_jobs import gmv_history_full_rebuild, history_rollback
from ledgerline.plans.time_travel import purchase_version_trail
from ledgerline.quality.checks import read_checks
from ledgerline.quality.results import ResultStore
from ledgerline.quality.rules import read_job_suites
from ledgerline.quality.standard_suites import (
    STANDARD_SUITES,
    build_standard_rule_table,
)
from ledgerline.reports.gmv import CURRENT_VIEW, get_current_paid_purchases
from ledgerline.reports.stored_sql import run_stored_report
from ledgerline.schemas import (
    FEEDS,
    HISTORY,
    PRODUCT_ITEM,
    PRODUCT_ITEM_LINES,
    PURCHASE_LINES,
    QUALITY_RULE,
)
from ledgerline.sources.csv_format import PRODUCT_ITEM_CSV, PURCHASE_CSV, write_csv
from ledgerline.sources.tables import (
    Feeds,
    resolve_feed_dir,
    read_table,
    get_table_path,
)
from ledgerline.streaming.alerts import MissingSubsidiaryAlerts
from ledgerline.streaming.daily_gmv import LiveDailyGmv
from ledgerline.streaming.history import StreamedHistory
from ledgerline.streaming.quality import SubsidiaryQuality
from ledgerline.streaming.states import (
    DistinctPurchaseEvents,
    ItemStatesFromCsv,
    PurchaseStates,
)
from ledgerline.synthetic.generators import generate_feeds

log = logging.getLogger(__name__)

_Tables = Literal[
    "all", "feeds", "purchase", "product_item", "purchase_extra_info", "gmv_hist"
]
_LANDING_TABLES = {"purchase": PURCHASE_LINES, "product_item": PRODUCT_ITEM_LINES}
_STREAM_JOBS = {
    "purchases": PurchaseStates,
    "items": ItemStatesFromCsv,
    "events": DistinctPurchaseEvents,
    "gmv": LiveDailyGmv,
    "alerts": MissingSubsidiaryAlerts,
    "quality": SubsidiaryQuality,
}


def run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    last_stored_run: date | None = None,
    out_dir: str | None = None,
) -> None:
    """Run the daily job for one date (default: yesterday): validate, merge, validate again.

    The first run continues from the history in `gmv_hist.parquet`, if present. Specify the date of
    that history's last run if its latest `valid_from` is unreliable.
    """
    job = _create_daily_job(spark, data_dir, out_dir, last_stored_run)
    job.run([run_date or _yesterday()]).raise_on_failure()


def merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    last_stored_run: date | None = None,
    out_dir: str | None = None,
) -> None:
    """Run only the merge step of `run`, for orchestrators that call `validate` before and after."""
    job = _create_daily_job(spark, data_dir, out_dir, last_stored_run)
    job.merge(job.read_feeds(), run_date or _yesterday())


def scheduled(
    spark: SparkSession,
    data_dir: str,
    schedule_dates: Sequence[date],
    *,
    retries: int = 2,
    retry_minutes: float = 5,
    last_stored_run: date | None = None,
    out_dir: str | None = None,
) -> None:
    """Run the daily job for the day before each schedule date, retrying failed tasks."""
    job = _create_daily_job(spark, data_dir, out_dir, last_stored_run)
    retry_policy = RetryPolicy(retries, timedelta(minutes=retry_minutes))
    job.run_scheduled(schedule_dates, retry_policy).raise_on_failure()


def rebuild(
    spark: SparkSession, data_dir: str, last_run: date, *, out_dir: str | None = None
) -> None:
    """Rebuild and overwrite the history as if the job had run every day through `last_run`."""
    gmv_history_full_rebuild(
        spark, data_dir, last_run=last_run, out_dir=out_dir or data_dir
    )


def rollback(
    spark: SparkSession,
    data_dir: str,
    last_kept_run: date,
    *,
    out_dir: str | None = None,
) -> None:
    """Roll back all runs after `last_kept_run` so that they can be rerun."""
    history_rollback(
        spark, data_dir, last_kept_run=last_kept_run, out_dir=out_dir or data_dir
    )


def validate(
    spark: SparkSession,
    data_dir: str,
    *,
    table: _Tables = "all",
    standard: bool = False,
    out_dir: str | None = None,
) -> None:
    """Validate the selected tables against the rule table or standard suites and save results."""
    out_dir = out_dir or data_dir
    suites = STANDARD_SUITES if standard else read_job_suites(spark, data_dir)
    checks = [
        (
            suites[feed.name],
            read_table(spark, resolve_feed_dir(spark, feed, data_dir, out_dir), feed),
        )
        for feed in FEEDS
        if table in (feed.name, "feeds", "all")
    ]
    history_dir = out_dir if has_history(spark, out_dir) else data_dir
    # No history exists before the first run, which is an error only if it was explicitly requested.
    if table == HISTORY.name or (table == "all" and has_history(spark, history_dir)):
        checks += read_checks(spark, history_dir, [suites[HISTORY.name]])
    ResultStore(spark, out_dir).validate(checks).raise_on_failure()


def stale(spark: SparkSession, data_dir: str) -> None:
    """Print stale history directories from earlier runs that are safe to delete."""
    for folder in HistoryTable(spark, data_dir).stale_folders():
        print(folder)


def trail(spark: SparkSession, data_dir: str, purchase_id: int) -> DataFrame:
    """Show all stored versions of a purchase."""
    return purchase_version_trail(spark, data_dir, purchase_id=purchase_id)


def sql(spark: SparkSession, data_dir: str, text: str, *, ref_date: date) -> DataFrame:
    """Run a SQL report on the feeds, the history and `v_gmv_current`, with `:ref_date` bound."""
    views = {feed.name: events for feed, events in Feeds.read(spark, data_dir)}
    if has_history(spark, data_dir):
        history = read_history(spark, data_dir)
        views |= {
            HISTORY.name: history,
            CURRENT_VIEW: get_current_paid_purchases(history),
        }
    return run_stored_report(spark, text, ref_date, **views)


def land(
    spark: SparkSession,
    data_dir: str,
    feed: Literal["purchase", "product_item"],
    files: str,
) -> None:
    """Append raw CSV lines to the feed's landing table, skipping files already ingested."""
    land_files(spark, files, data_dir, _LANDING_TABLES[feed])


def load(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load events from valid landed files into the feeds and show the rejected files."""
    return load_landed_files(spark, data_dir, out_dir or data_dir).filter(
        "NOT accepted"
    )


def stream(
    spark: SparkSession,
    job: Literal["purchases", "items", "events", "gmv", "alerts", "quality", "history"],
    landing_dir: str,
    out_dir: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
    run_dates: Sequence[date] = (),
    complete_through: date | None = None,
    start_from: str | None = None,
) -> DataFrame:
    """Run a streaming job on available data and show its output, or run it on a trigger interval.

    Specify the interval as, for example, "5 minutes". The history job requires the run dates to
    merge. It waits until every feed has advanced past a date, unless the feeds are declared
    complete through that date. The items job can be bootstrapped from a data directory's item feed.
    """
    if job == "history":
        stream_job = StreamedHistory(spark, landing_dir, out_dir, run_dates)
    else:
        stream_job = _STREAM_JOBS[job](spark, landing_dir, out_dir)
    if job == "items" and start_from:
        stream_job.start_from(read_table(spark, start_from, PRODUCT_ITEM))
    if job == "history" and complete_through:
        stream_job.catch_up(files_per_batch)
        stream_job.close(complete_through)
    stream_job.start(every, files_per_batch).awaitTermination()
    return stream_job.result()


def generate(
    spark: SparkSession,
    data_dir: str,
    *,
    purchases: int = 1000,
    items: int = 100,
    producers: int = 100,
    seed: int = 0,
    csv: bool = False,
) -> None:
    """Write synthetic feeds and standard rules to a new data directory, with optional CSV export."""
    for feed, events in generate_feeds(spark, purchases, items, producers, seed):
        events.write.parquet(get_table_path(data_dir, feed))
    build_standard_rule_table(spark).coalesce(1).write.parquet(
        get_table_path(data_dir, QUALITY_RULE)
    )
    if csv:
        feeds = Feeds.read(spark, data_dir)
        write_csv(feeds.purchases, PURCHASE_CSV, f"{data_dir}/purchases.csv")
        write_csv(feeds.items, PRODUCT_ITEM_CSV, f"{data_dir}/product_items.csv")
    log.info("generated %d purchases in %s", purchases, data_dir)


def _create_daily_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    last_stored_run: date | None,
) -> DailyJob:
    job = DailyJob(spark, data_dir, out_dir or data_dir)
    job.adopt_stored_history(last_stored_run)
    return job


def _yesterday() -> date:
    return date.today() - timedelta(days=1)


COMMANDS = (
    run,
    merge,
    scheduled,
    rebuild,
    rollback,
    validate,
    stale,
    trail,
    sql,
    land,
    load,
    stream,
    generate,
)
