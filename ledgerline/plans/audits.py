"""Data quality audits for the stored history and the source feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerline.audits import feeds, history, purchases
from ledgerline.history.state import purchase_states
from ledgerline.history.table import read_history
from ledgerline.operators.frames import union_all
from ledgerline.plans.defaults import RUN_DATE
from ledgerline.schemas import PRODUCT_ITEM, PURCHASE
from ledgerline.sources.tables import Feeds, read_latest, read_table


def history_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored versions with the same purchase and start date. A valid history has none."""
    return history.find_duplicate_keys(read_history(spark, data_dir))


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases whose stored versions violate SCD Type 2 invariants, with the violations."""
    return history.find_integrity_violations(read_history(spark, data_dir))


def history_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column-level changes between stored versions, with old and new values."""
    return history.build_change_log(read_history(spark, data_dir))


def history_feed_reconciliation(
    spark: SparkSession, data_dir: str, *, day: date = RUN_DATE
) -> DataFrame:
    """Count current versions that match the feeds as of `day`, and report mismatched columns."""
    states = purchase_states(Feeds.read(spark, data_dir).booked_by(day))
    return history.reconcile(states, read_history(spark, data_dir))


def conflicting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys and timestamps that have conflicting events in each feed."""
    return union_all(
        feeds.find_conflicting_events(events, feed)
        for feed, events in Feeds.read(spark, data_dir)
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and already superseded events per feed and booking date."""
    return union_all(
        feeds.count_late_events(events, feed)
        for feed, events in Feeds.read(spark, data_dir)
    )


def enrichment_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of item and subsidiary data, and count purchases never enriched."""
    return feeds.compute_arrival_lags(Feeds.read(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with no matching record in the related feed."""
    return feeds.find_orphan_keys(Feeds.read(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchase status transitions, their mean duration and whether they are allowed."""
    return purchases.summarize_status_transitions(read_table(spark, data_dir, PURCHASE))


def status_payment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the latest status and the payment date, and the value affected."""
    columns = ["purchase_status", "release_date", "purchase_total_value"]
    return purchases.check_status_consistency(
        read_latest(spark, data_dir, PURCHASE, columns)
    )


def release_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days from order to payment, per order month."""
    columns = ["order_date", "release_date"]
    return purchases.compute_release_delays(
        read_latest(spark, data_dir, PURCHASE, columns)
    )


def purchase_value_vs_item_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each purchase's initial value with its item's price and quantity as of that time."""
    return purchases.check_initial_values(
        read_table(spark, data_dir, PURCHASE), read_table(spark, data_dir, PRODUCT_ITEM)
    )


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyer ids linked by corrections, so that each customer is counted once."""
    return purchases.group_linked_buyers(read_table(spark, data_dir, PURCHASE))
