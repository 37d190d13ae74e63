"""Streaming aggregation of daily GMV per subsidiary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, when

from ledgerline.functions import is_paid, total
from ledgerline.operators.frames import union_all
from ledgerline.operators.key_set import KeySet
from ledgerline.operators.ranking import latest, get_latest_events
from ledgerline.reports.gmv import DAILY_GMV
from ledgerline.schemas import EXTRA_INFO, LONG, PAYMENT_COLUMNS, PURCHASE, Table
from ledgerline.sources.store import Store
from ledgerline.sources.upserts import KeyedTable
from ledgerline.streaming.job import StreamJob, get_table_rows

# `valued` counts purchases with a non-null value, to distinguish zero GMV from null GMV.
_LIVE_REPORT = KeyedTable.last_write_wins(
    DAILY_GMV.extended(valued=LONG), "qty_purchases > 0"
)

_REQUIRED_COLUMNS = {PURCHASE: PAYMENT_COLUMNS, EXTRA_INFO: ("subsidiary",)}
_BEFORE, _AFTER = -1, 1


class LiveDailyGmv(StreamJob):
    """Update GMV by retracting each affected purchase's old contribution and adding its new one.

    This applies corrections to the value, payment date or subsidiary, and writes only the groups
    that the purchase leaves or enters.
    """

    inputs = (PURCHASE, EXTRA_INFO)

    def apply(self, store: Store, batch: DataFrame) -> None:
        stored, updates = {}, {}
        for feed in self.inputs:
            stored[feed] = store.read(feed)
            latest_events = get_latest_events(get_table_rows(batch, feed), feed)
            updates[feed] = KeyedTable.latest_event_wins(feed).upsert(
                store, latest_events
            )
        affected_keys = KeySet(
            union_all(df.select("purchase_id") for df in updates.values())
        )

        purchases, subsidiaries = (
            _build_signed_states(feed, stored[feed], updates[feed], affected_keys)
            for feed in self.inputs
        )
        signed_purchases = purchases.filter(is_paid()).join(
            subsidiaries, [*EXTRA_INFO.key, "sign"], "left"
        )
        _LIVE_REPORT.upsert(
            store, _compute_updated_totals(_LIVE_REPORT.read(store), signed_purchases)
        )

    def result(self) -> DataFrame:
        return _LIVE_REPORT.read(self.open_store()).drop("valued")


def _build_signed_states(
    feed: Table, stored: DataFrame, updates: DataFrame, affected_keys: KeySet
) -> DataFrame:
    """Return each affected purchase's latest event before (`sign` -1) and after (+1) `updates`."""
    signed_stored = affected_keys.pick(stored).withColumn(
        "sign", explode(lit([_BEFORE, _AFTER]))
    )
    signed_events = signed_stored.unionByName(updates.withColumn("sign", lit(_AFTER)))
    return latest(
        signed_events, [*feed.key, "sign"], feed.order_deciding(_REQUIRED_COLUMNS[feed])
    )


def _compute_updated_totals(
    report: DataFrame, signed_purchases: DataFrame
) -> DataFrame:
    """Return updated totals for the groups affected by `signed_purchases`."""
    sign = col("sign")
    value = col("purchase_total_value")
    deltas = signed_purchases.select(
        col("release_date").alias("gmv_date"),
        "subsidiary",
        (sign * value).alias("gmv"),
        sign.alias("qty_purchases"),
        when(value.isNull(), 0).otherwise(sign).alias("valued"),
        lit(True).alias("changed"),
    )
    return (
        union_all([report, deltas])
        .groupBy(*DAILY_GMV.key)
        .agg(
            when(F.sum("valued") > 0, total("gmv")).alias("gmv"),
            F.sum("qty_purchases").alias("qty_purchases"),
            F.sum("valued").alias("valued"),
            bool_or("changed").alias("changed"),
        )
        .filter("changed")
    )
