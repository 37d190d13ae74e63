"""Jobs that write SCD Type 2 history tables. Returned versions omit the `row_hash` column."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerline.history.daily_job import DailyJob, RetryPolicy
from ledgerline.history.rebuild import (
    build_entity_history,
    rebuild_history,
    find_rewritten_versions,
)
from ledgerline.history.repair import repair_history
from ledgerline.history.requests import RUN, classify_run_requests
from ledgerline.history.table import BrokenHistoryError, HistoryTable, read_history
from ledgerline.ingest.intake import load_landed_files
from ledgerline.plans import defaults
from ledgerline.reports.gmv import compute_daily_gmv, publish_current_view
from ledgerline.reports.time_travel import compare_gmv_across_builds
from ledgerline.schemas import HISTORY, PRODUCT_ITEM, RUN_REQUEST
from ledgerline.sources.scratch import new_scratch_dir
from ledgerline.sources.store import open_output_store, publish
from ledgerline.sources.tables import Feeds, read_table, get_table_path


def gmv_history_daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    last_stored_run: date = defaults.LAST_STORED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate the feeds, merge one day into a copy of the stored history, and validate the result.

    If a feed fails validation, the merge is skipped and the history is returned unchanged.
    """
    job = DailyJob(spark, data_dir, out_dir or new_scratch_dir(spark, "daily-run"))
    job.adopt_stored_history(last_stored_run)
    job.run([run_date])
    return job.history.read().drop("row_hash")


def gmv_history_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule_dates: Sequence[date] = defaults.SCHEDULE_DATES,
    last_stored_run: date = defaults.LAST_STORED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Catch up by processing the day before each schedule date. Failed tasks retry immediately."""
    job = DailyJob(spark, data_dir, out_dir or new_scratch_dir(spark, "scheduled-runs"))
    job.adopt_stored_history(last_stored_run)
    job.run_scheduled(schedule_dates, RetryPolicy(delay=timedelta()))
    return job.history.read().drop("row_hash")


def landed_files_to_history(
    spark: SparkSession,
    data_dir: str,
    *,
    run_before: date = defaults.RUN_DATE,
    run_after: date = defaults.RUN_DATE_AFTER_LOAD,
    last_stored_run: date = defaults.LAST_STORED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily job before and after loading valid landed files into copies of the feeds.

    Progress is checkpointed so that loaded events never leak into the first run after a restart.
    """
    job = DailyJob(spark, data_dir, out_dir or new_scratch_dir(spark, "landed-files"))
    job.adopt_stored_history(last_stored_run)
    progress = open_output_store(spark, job.out_dir, "progress")
    if progress.properties.get("finished_run") != str(run_before):
        job.run([run_before])
        progress.commit(finished_run=str(run_before))
    load_landed_files(spark, data_dir, job.out_dir)
    job.run([run_after])
    return job.history.read().drop("row_hash")


def history_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    last_kept_run: date = defaults.ROLLBACK_TARGET_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Roll back a copy of the stored history to `last_kept_run`, retaining the reverted data."""
    history = HistoryTable(spark, out_dir or new_scratch_dir(spark, "rollback"))
    history.adopt(get_table_path(data_dir, HISTORY), last_kept_run)
    history.roll_back(last_kept_run)
    return history.read().drop("row_hash")


def gmv_history_first_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = defaults.MANUAL_RUN_DATES,
    out_dir: str | None = None,
) -> DataFrame:
    """Build a new history incrementally over `run_dates`. States between runs are not recorded."""
    job = DailyJob(spark, data_dir, out_dir or new_scratch_dir(spark, "first-runs"))
    job.run(run_dates)
    return job.history.read().drop("row_hash")


def events_to_daily_gmv(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Run end to end: validate the feeds, build a new history and view, and compute daily GMV."""
    history = gmv_history_first_runs(
        spark, data_dir, run_dates=[run_date], out_dir=out_dir
    )
    return compute_daily_gmv(publish_current_view(history))


def gmv_history_full_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    last_run: date = defaults.RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the history with a full rebuild equivalent to daily runs through `last_run`."""
    history = HistoryTable(spark, out_dir or new_scratch_dir(spark, "rebuild"))
    history.replace(
        rebuild_history(Feeds.read(spark, data_dir).booked_by(last_run)), last_run
    )
    return history.read().drop("row_hash")


def gmv_history_run_log_replay(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the history by replaying the run request log, and record each request's outcome."""
    out_dir = out_dir or new_scratch_dir(spark, "replay")
    requests = read_table(spark, data_dir, RUN_REQUEST)
    outcomes = publish(classify_run_requests(requests), out_dir, "run_outcomes")
    # No date is run twice, so this collects at most one row per calendar day.
    accepted = outcomes.filter(outcomes.outcome == RUN).select("run_date").collect()
    run_dates = [row.run_date for row in accepted]
    history = HistoryTable(spark, out_dir)
    versions = rebuild_history(Feeds.read(spark, data_dir), run_dates)
    history.replace(versions, max(run_dates, default=None))
    return history.read().drop("row_hash")


def reprocessing_keeps_the_past(
    spark: SparkSession,
    data_dir: str,
    *,
    then: date = defaults.QUARTER_CLOSE,
    now: date = defaults.RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare GMV per order month in an old rebuild and in a new one as of `then` and `now`.

    Both rebuilds should agree as of `then`. Raises `BrokenHistoryError` if the new rebuild alters
    a version that was closed in the old one.
    """
    out_dir = out_dir or new_scratch_dir(spark, "reprocessing")
    old_history = gmv_history_full_rebuild(
        spark, data_dir, last_run=then, out_dir=f"{out_dir}/old"
    )
    new_history = gmv_history_full_rebuild(
        spark, data_dir, last_run=now, out_dir=f"{out_dir}/new"
    )
    if rewritten_version := find_rewritten_versions(old_history, new_history).first():
        raise BrokenHistoryError(
            f"reprocessing altered a closed version: {rewritten_version}"
        )
    return compare_gmv_across_builds(old_history, new_history, then, now)


def history_repair(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a repaired copy of the history: no duplicates or gaps, one current version per key."""
    repaired = HistoryTable(spark, out_dir or new_scratch_dir(spark, "repair"))
    repaired.replace(repair_history(read_history(spark, data_dir)))
    return repaired.read().drop("row_hash")


def product_item_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each item's product, quantity and price."""
    versions = build_entity_history(
        read_table(spark, data_dir, PRODUCT_ITEM), PRODUCT_ITEM
    )
    return publish(versions, out_dir, "product_item_history")
