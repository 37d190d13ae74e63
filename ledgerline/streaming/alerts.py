"""Alerts for purchases with an overdue subsidiary, the field with the longest arrival delay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from ledgerline.functions import hours
from ledgerline.operators.key_set import KeySet
from ledgerline.operators.ranking import earliest
from ledgerline.operators.skew import HotKeys, find_hot_keys, salted_join
from ledgerline.schemas import (
    EXTRA_INFO,
    BOOLEAN,
    LONG,
    PURCHASE,
    STARTED,
    TIMESTAMP,
    Table,
    build_schema,
)
from ledgerline.sources.store import Store
from ledgerline.sources.upserts import KeyedTable
from ledgerline.streaming.job import StreamJob, get_table_rows

GRACE_HOURS = 168

# Start events with no on-time assignment at arrival. Setting `served` is a permanent tombstone.
_PENDING_STARTS = KeyedTable(
    Table(
        "waiting_starts",
        build_schema(
            purchase_id=LONG,
            purchase_partition=LONG,
            started_at=TIMESTAMP,
            served=BOOLEAN,
        ),
        key=(*EXTRA_INFO.key, "started_at"),
    ),
    order=["served"],
    alive="NOT served",
)
_FIRST_ASSIGNMENTS = KeyedTable(
    Table(
        "first_named",
        build_schema(purchase_id=LONG, purchase_partition=LONG, named_at=TIMESTAMP),
        key=EXTRA_INFO.key,
    ),
    order=["named_at"],
    winner=earliest,
)


class MissingSubsidiaryAlerts(StreamJob):
    """Alert on purchases that were not assigned a subsidiary within seven days of starting.

    The job tracks pending start events. Each becomes an alert once the purchase feed's event time
    is more than seven days past it, and is retracted if late data shows an on-time assignment.
    """

    inputs = (PURCHASE, EXTRA_INFO)

    def apply(self, store: Store, batch: DataFrame) -> None:
        purchases = get_table_rows(batch, PURCHASE)
        starts = purchases.filter(col("purchase_status") == STARTED).select(
            *EXTRA_INFO.key, col("transaction_datetime").alias("started_at")
        )
        new_assignments = _FIRST_ASSIGNMENTS.upsert(
            store, _get_first_assignments(get_table_rows(batch, EXTRA_INFO))
        )
        known_assignments = _FIRST_ASSIGNMENTS.read(
            store, KeySet(starts.select("purchase_id").distinct())
        )

        pending = KeySet(new_assignments.select("purchase_id")).pick(
            store.read(_PENDING_STARTS.table)
        )
        new_starts = _flag_assigned_in_time(
            starts.distinct(), known_assignments, find_hot_keys(starts, EXTRA_INFO.key)
        )
        stored_starts = _flag_assigned_in_time(
            pending, new_assignments, find_hot_keys(pending, EXTRA_INFO.key)
        )
        unresolved = new_starts.filter("NOT served")
        resolved = stored_starts.filter("served").distinct()
        _PENDING_STARTS.upsert(store, unresolved.unionByName(resolved))

        max_event_time = greatest(
            F.max("transaction_datetime"), _get_max_event_time(store)
        )
        (store.properties["clock"],) = purchases.agg(
            max_event_time.cast("string")
        ).first()

    def result(self) -> DataFrame:
        store = self.open_store()
        return (
            _PENDING_STARTS.read(store)
            .filter(_deadline() < _get_max_event_time(store))
            .drop("served")
        )


def _get_first_assignments(extra_info: DataFrame) -> DataFrame:
    assignments = extra_info.filter(col("subsidiary").isNotNull())
    return assignments.groupBy(*EXTRA_INFO.key).agg(
        F.min("transaction_datetime").alias("named_at")
    )


def _flag_assigned_in_time(
    starts: DataFrame, assignments: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add a `served` flag indicating whether a subsidiary was assigned by the deadline."""
    is_on_time = col("named_at").isNotNull() & (col("named_at") <= _deadline())
    joined_df = salted_join(starts, assignments, hot, "left", spread_by=["started_at"])
    return joined_df.withColumn("served", is_on_time).drop("named_at")


def _deadline() -> Column:
    return col("started_at") + hours(GRACE_HOURS)


def _get_max_event_time(store: Store) -> Column:
    """Return the latest purchase event time seen so far, or null if no events have arrived."""
    return lit(store.properties.get("clock")).cast(TIMESTAMP)
