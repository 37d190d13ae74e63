"""Point-in-time queries and restatement reports on the stored history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerline.history.table import read_history
from ledgerline.plans import defaults
from ledgerline.reports import time_travel
from ledgerline.reports.gmv import compute_daily_gmv


def history_as_of(
    spark: SparkSession, data_dir: str, *, day: date = defaults.QUARTER_CLOSE
) -> DataFrame:
    """Return the stored versions that were active on `day`."""
    return time_travel.as_of(read_history(spark, data_dir), day).drop("row_hash")


def daily_gmv_as_known_on(
    spark: SparkSession, data_dir: str, *, day: date = defaults.QUARTER_CLOSE
) -> DataFrame:
    """Compute the daily GMV report as of `day`."""
    return compute_daily_gmv(history_as_of(spark, data_dir, day=day))


def purchase_version_trail(
    spark: SparkSession,
    data_dir: str,
    *,
    purchase_id: int = defaults.TRACED_PURCHASE_ID,
) -> DataFrame:
    """Return all stored versions of a purchase."""
    return time_travel.get_purchase_versions(read_history(spark, data_dir), purchase_id)


def gmv_two_moments(
    spark: SparkSession,
    data_dir: str,
    *,
    first_order_day: date = defaults.FIRST_COMPARED_ORDER_DAY,
    last_order_day: date = defaults.LAST_COMPARED_ORDER_DAY,
    day: date = defaults.QUARTER_CLOSE,
) -> DataFrame:
    """Compute GMV for an order date range as of `day` (labeled "em <date>") and today ("hoje")."""
    return time_travel.compute_gmv_as_of_dates(
        read_history(spark, data_dir),
        ordered=(first_order_day, last_order_day),
        moments={f"em {day:%d/%m/%Y}": day, "hoje": None},
    )


def gmv_restated_days(
    spark: SparkSession, data_dir: str, *, reported_on: date = defaults.QUARTER_CLOSE
) -> DataFrame:
    """Return previously reported dates whose GMV has since been restated, with the difference."""
    return time_travel.find_restated_days(read_history(spark, data_dir), reported_on)


def gmv_restatement_causes(
    spark: SparkSession, data_dir: str, *, reported_on: date = defaults.QUARTER_CLOSE
) -> DataFrame:
    """Summarize GMV restatements by cause: late, withdrawn or moved payments, and corrections."""
    return time_travel.summarize_restatement_causes(
        read_history(spark, data_dir), reported_on
    )


def gmv_month_end_vintages(
    spark: SparkSession,
    data_dir: str,
    *,
    first_close: date = defaults.FIRST_MONTH_CLOSE,
    last_close: date = defaults.LAST_STORED_RUN,
) -> DataFrame:
    """Compute GMV per order month as of each month-end close."""
    return time_travel.compute_month_end_vintages(
        read_history(spark, data_dir), first_close, last_close
    )


def gmv_settling_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    ages: Sequence[int] = defaults.SETTLING_AGE_DAYS,
    last_run: date = defaults.LAST_STORED_RUN,
) -> DataFrame:
    """Measure daily GMV completeness by age in days, to show when a figure becomes reliable."""
    return time_travel.compute_settling_curve(
        read_history(spark, data_dir), ages, last_run
    )


def history_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the versions opened and closed by each run and the change in total GMV."""
    return time_travel.summarize_runs(read_history(spark, data_dir))
