"""Revenue reports built from the history table and the feeds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from ledgerline.history.state import read_latest_with_subsidiary
from ledgerline.history.table import read_history
from ledgerline.operators.ranking import get_latest_events
from ledgerline.operators.skew import find_hot_keys
from ledgerline.plans import defaults
from ledgerline.reports import gmv, rankings
from ledgerline.reports.refresh import DailyGmvTable
from ledgerline.reports.stored_sql import GMV_AS_OF_DATE_SQL, run_stored_report
from ledgerline.reports.top_products import get_top_products
from ledgerline.schemas import PAYMENT_COLUMNS, PRODUCT_ITEM, PURCHASE
from ledgerline.sources.scratch import new_scratch_dir
from ledgerline.sources.tables import read_latest, read_table


def current_gmv_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the view `v_gmv_current` of current, paid purchases and return its rows."""
    return gmv.publish_current_view(read_history(spark, data_dir))


def daily_gmv_by_subsidiary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: GMV and purchases per payment date and subsidiary, newest first."""
    report = gmv.compute_daily_gmv(current_gmv_view(spark, data_dir))
    return report.orderBy(desc("gmv_date"), asc_nulls_last("subsidiary"))


def daily_gmv_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] = defaults.REFRESH_DATES,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored daily report for `days`, rewriting only changed groups."""
    history = read_history(spark, data_dir)
    report = DailyGmvTable(spark, out_dir or new_scratch_dir(spark, "refresh"))
    for day in days:
        report.refresh(history, day)
    return report.read()


def gmv_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current GMV by year, month and subsidiary, with subtotals and a grand total."""
    return gmv.compute_subtotals(
        gmv.get_current_paid_purchases(read_history(spark, data_dir))
    )


def gmv_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current daily GMV per subsidiary, with rolling seven-day and month-to-date sums."""
    return gmv.compute_daily_trend(
        gmv.get_current_paid_purchases(read_history(spark, data_dir))
    )


def net_gmv_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly GMV net of refunds, since standard GMV includes refunded purchases."""
    columns = ["purchase_status", *PAYMENT_COLUMNS]
    return gmv.compute_net_gmv(read_latest_with_subsidiary(spark, data_dir, columns))


def gmv_for_reference_date(
    spark: SparkSession,
    data_dir: str,
    *,
    ref_date: date = defaults.QUARTER_CLOSE,
    sql: str = GMV_AS_OF_DATE_SQL,
) -> DataFrame:
    """Run a SQL report on `purchase` for `ref_date`. Defaults to total GMV as of that date."""
    return run_stored_report(
        spark, sql, ref_date, purchase=read_table(spark, data_dir, PURCHASE)
    )


def top_producers_by_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.RANKING_YEAR,
    n: int = 50,
) -> DataFrame:
    """Return the top `n` producers for an order year, counting every paid event in the raw feed."""
    ranked = rankings.get_top_producers(read_table(spark, data_dir, PURCHASE), year, n)
    return ranked.select("producer_id", "total_value")


def top_producers_latest_state(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = defaults.RANKING_YEAR,
    n: int = 50,
) -> DataFrame:
    """Return the top `n` producers for an order year, using only each purchase's latest state."""
    columns = ["producer_id", "order_date", *PAYMENT_COLUMNS]
    return rankings.get_top_producers(
        read_latest(spark, data_dir, PURCHASE, columns), year, n
    )


def top_products_per_producer(
    spark: SparkSession, data_dir: str, *, n: int = 2
) -> DataFrame:
    """Return the top `n` products per producer, counting every joined pair of raw feed events."""
    purchases = read_table(spark, data_dir, PURCHASE)
    items = read_table(spark, data_dir, PRODUCT_ITEM)
    hot_keys = find_hot_keys(purchases, PRODUCT_ITEM.key)
    ranked = get_top_products(purchases, items, n, hot_keys)
    return ranked.orderBy(asc_nulls_last("producer_id"), "rank_no").drop("rank_no")


def top_products_latest_state(
    spark: SparkSession, data_dir: str, *, n: int = 2
) -> DataFrame:
    """Return the top `n` products per producer, using only the latest purchase and item states."""
    events = read_table(spark, data_dir, PURCHASE)
    columns = ["producer_id", *PRODUCT_ITEM.key, *PAYMENT_COLUMNS]
    purchases = get_latest_events(events, PURCHASE, columns)
    items = read_latest(spark, data_dir, PRODUCT_ITEM, ["product_id"])
    return get_top_products(
        purchases, items, n, find_hot_keys(events, PRODUCT_ITEM.key)
    )


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products across all events in the item feed."""
    return rankings.count_distinct_products(read_table(spark, data_dir, PRODUCT_ITEM))
