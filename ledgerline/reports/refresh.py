"""Incremental refresh of the materialized daily GMV report."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, broadcast, col, count_distinct, when

from ledgerline.functions import in_force_on, is_paid, total
from ledgerline.reports.gmv import DAILY_GMV, compute_daily_gmv
from ledgerline.reports.time_travel import as_of
from ledgerline.sources.store import Store
from ledgerline.sources.upserts import KeyedTable

_STORED_REPORT = KeyedTable.last_write_wins(DAILY_GMV, alive="qty_purchases > 0")


class DailyGmvTable:
    """The materialized report under `<out_dir>/daily_gmv`, stored with its last refresh date."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.root = f"{out_dir}/{DAILY_GMV.name}"

    def read(self) -> DataFrame:
        return _STORED_REPORT.read(Store(self.spark, self.root))

    def refresh(self, history: DataFrame, as_of_date: date) -> None:
        """Refresh the report from `history` up to `as_of_date`. A no-op if already that recent."""
        store = Store(self.spark, self.root)
        if store.version == 0:
            updates_df = compute_daily_gmv(as_of(history, as_of_date))
        else:
            refreshed_to = date.fromisoformat(store.properties["refreshed_to"])
            if as_of_date <= refreshed_to:
                return
            updates_df = recompute_affected_groups(history, refreshed_to, as_of_date)
        _STORED_REPORT.upsert(store, updates_df)
        store.commit(refreshed_to=as_of_date.isoformat())


def recompute_affected_groups(
    history: DataFrame, since: date, as_of_date: date
) -> DataFrame:
    """Recompute, as of `as_of_date`, the groups in which a version opened or closed after `since`.

    A group that has become empty is returned with a purchase count of 0, so the upsert deletes it.
    """
    start_date = since + timedelta(days=1)
    is_changed = col("valid_from").between(start_date, as_of_date) | col(
        "valid_to"
    ).between(start_date, as_of_date)
    is_effective = in_force_on(as_of_date)
    paid_df = history.filter(is_paid())
    # Safe to broadcast: at most one row per calendar day.
    affected_dates_df = broadcast(
        paid_df.filter(is_changed).select("release_date").distinct()
    )
    return (
        paid_df.filter(is_effective | is_changed)
        .join(affected_dates_df, "release_date", "left_semi")
        .groupBy(col("release_date").alias("gmv_date"), "subsidiary")
        .agg(
            total(where=is_effective).alias("gmv"),
            count_distinct(when(is_effective, col("purchase_id"))).alias(
                "qty_purchases"
            ),
            bool_or(is_changed).alias("touched"),
        )
        .filter("touched")
        .drop("touched")
    )
