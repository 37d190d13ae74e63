"""Point-in-time snapshots and previews of merging them into the history table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions import fingerprint
from ledgerline.history.state import purchase_states
from ledgerline.history.table import read_history
from ledgerline.operators import scd2
from ledgerline.operators.ranking import get_latest_events
from ledgerline.plans.defaults import RUN_DATE
from ledgerline.reports.time_travel import as_of
from ledgerline.schemas import (
    BUSINESS_COLUMNS,
    EXTRA_INFO,
    PRODUCT_ITEM,
    PURCHASE,
    Table,
)
from ledgerline.sources.tables import Feeds, booked_by, read_table


def purchase_snapshot(
    spark: SparkSession, data_dir: str, *, day: date = RUN_DATE
) -> DataFrame:
    """Return the latest event per purchase booked on or before `day`."""
    return _read_snapshot(spark, data_dir, PURCHASE, day)


def product_item_snapshot(
    spark: SparkSession, data_dir: str, *, day: date = RUN_DATE
) -> DataFrame:
    """Return the latest event per item booked on or before `day`."""
    return _read_snapshot(spark, data_dir, PRODUCT_ITEM, day)


def extra_info_snapshot(
    spark: SparkSession, data_dir: str, *, day: date = RUN_DATE
) -> DataFrame:
    """Return the latest subsidiary event per purchase and partition booked on or before `day`."""
    return _read_snapshot(spark, data_dir, EXTRA_INFO, day)


def enriched_purchase_state(
    spark: SparkSession, data_dir: str, *, day: date = RUN_DATE
) -> DataFrame:
    """Return each purchase as of `day`, with any item and subsidiary data available by then."""
    return purchase_states(Feeds.read(spark, data_dir).booked_by(day))


def change_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored version with a hash of its business columns for change detection."""
    versions = read_history(spark, data_dir).select(
        "purchase_id", "valid_from", *BUSINESS_COLUMNS
    )
    return versions.withColumn("fingerprint", fingerprint(BUSINESS_COLUMNS))


def change_classification(
    spark: SparkSession, data_dir: str, *, day: date = RUN_DATE
) -> DataFrame:
    """Classify each purchase as NEW, CHANGED or UNCHANGED against the history as of `day`."""
    return _classify_changes(spark, data_dir, day).select("purchase_id", "change_type")


def merge_actions(
    spark: SparkSession, data_dir: str, *, day: date = RUN_DATE
) -> DataFrame:
    """Dry-run the merge and return its CLOSE and OPEN actions with the new values."""
    return scd2.with_merge_actions(_classify_changes(spark, data_dir, day))


def _read_snapshot(
    spark: SparkSession, data_dir: str, feed: Table, day: date
) -> DataFrame:
    return get_latest_events(booked_by(read_table(spark, data_dir, feed), day), feed)


def _classify_changes(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    states = enriched_purchase_state(spark, data_dir, day=day)
    active_versions = as_of(read_history(spark, data_dir), day)
    return scd2.classify_changes(
        states, active_versions, PURCHASE.key, BUSINESS_COLUMNS
    )
