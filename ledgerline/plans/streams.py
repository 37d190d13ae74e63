"""Streaming jobs, backfilled from the stored tables.

The tables are replayed in several batches, and each job stops and resumes from its checkpoint
between batches. After the backfill, it can process new files under `<out_dir>/landing`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.defaults import BACKFILL_BATCHES, CLOSING_DATES
from ledgerline.schemas import PRODUCT_ITEM
from ledgerline.sources.scratch import new_scratch_dir
from ledgerline.sources.tables import read_table
from ledgerline.streaming.alerts import MissingSubsidiaryAlerts
from ledgerline.streaming.backfill import backfill
from ledgerline.streaming.daily_gmv import LiveDailyGmv
from ledgerline.streaming.history import StreamedHistory
from ledgerline.streaming.job import StreamJob
from ledgerline.streaming.quality import SubsidiaryQuality
from ledgerline.streaming.states import (
    DistinctPurchaseEvents,
    ItemStatesFromCsv,
    PurchaseStates,
)


def stream_purchase_state(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each purchase from the purchase stream."""
    return _run_backfill(PurchaseStates(spark, *_folders(spark, out_dir)), data_dir)


def stream_dedup_purchase_events(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once purchase stream into a log of unique events."""
    return _run_backfill(
        DistinctPurchaseEvents(spark, *_folders(spark, out_dir)), data_dir
    )


def stream_daily_gmv(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain live daily GMV per subsidiary, adjusting totals when purchases are corrected."""
    return _run_backfill(LiveDailyGmv(spark, *_folders(spark, out_dir)), data_dir)


def stream_missing_subsidiary_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Emit alerts for started purchases whose subsidiary does not arrive within seven days."""
    return _run_backfill(
        MissingSubsidiaryAlerts(spark, *_folders(spark, out_dir)), data_dir
    )


def stream_subsidiary_quality(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Continuously evaluate the subsidiary quality rules over sliding seven-day windows."""
    return _run_backfill(SubsidiaryQuality(spark, *_folders(spark, out_dir)), data_dir)


def stream_item_csv_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Initialize the current item state from the item feed and upsert CSV rows as they land."""
    job = ItemStatesFromCsv(spark, *_folders(spark, out_dir))
    job.start_from(read_table(spark, data_dir, PRODUCT_ITEM))
    return _run_backfill(job, data_dir)


def stream_gmv_history(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = CLOSING_DATES,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the SCD Type 2 history from the three feed streams, merging at each closing date."""
    job = StreamedHistory(spark, *_folders(spark, out_dir), run_dates)
    backfill(job, data_dir, BACKFILL_BATCHES)
    job.close()
    return job.result().drop("row_hash")


def _folders(spark: SparkSession, out_dir: str | None) -> tuple[str, str]:
    out_dir = out_dir or new_scratch_dir(spark, "stream")
    return f"{out_dir}/landing", out_dir


def _run_backfill(job: StreamJob, data_dir: str) -> DataFrame:
    backfill(job, data_dir, BACKFILL_BATCHES)
    return job.result()
