"""Streaming jobs that maintain the latest state per entity or a deduplicated event log."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerline.ingest.loads import route_lines
from ledgerline.operators.dedup import filter_new_events
from ledgerline.operators.frames import cluster_by_range
from ledgerline.operators.ranking import get_latest_events
from ledgerline.schemas import PRODUCT_ITEM, PRODUCT_ITEM_LINES, PURCHASE, Table
from ledgerline.sources.csv_format import PRODUCT_ITEM_CSV
from ledgerline.sources.store import Store
from ledgerline.sources.upserts import KeyedTable
from ledgerline.streaming.job import StreamJob

PURCHASE_STATES = KeyedTable.latest_event_wins(PURCHASE)
ITEM_STATES = KeyedTable.latest_event_wins(PRODUCT_ITEM)

# Exclude the booking date, because duplicates of an event can be booked on different dates.
EVENT_LOG = Table(
    "event_log",
    StructType(
        [PURCHASE.schema[name] for name in PURCHASE.columns_except("transaction_date")]
    ),
)
# Each batch checks only its own dates for duplicates, so this sort order enables data skipping.
_LOG_ORDER = ("transaction_datetime", "purchase_id")


class PurchaseStates(StreamJob):
    """Maintain the latest event per purchase. Cost scales with batch size, not table size."""

    inputs = (PURCHASE,)

    def apply(self, store: Store, batch: DataFrame) -> None:
        PURCHASE_STATES.upsert(store, get_latest_events(batch, PURCHASE))

    def result(self) -> DataFrame:
        return PURCHASE_STATES.read(self.open_store())


class ItemStatesFromCsv(StreamJob):
    """Maintain the latest event per item from raw CSV lines, quarantining invalid lines."""

    inputs = (PRODUCT_ITEM_LINES,)

    def start_from(self, item_events: DataFrame) -> None:
        """Bootstrap the table from historical events if the store has no commits yet."""
        store = self.open_store()
        if store.version == 0:
            ITEM_STATES.upsert(store, get_latest_events(item_events, PRODUCT_ITEM))
            store.commit()

    def apply(self, store: Store, batch: DataFrame) -> None:
        events = route_lines(store, batch, PRODUCT_ITEM_CSV)
        ITEM_STATES.upsert(store, get_latest_events(events, PRODUCT_ITEM))

    def result(self) -> DataFrame:
        return ITEM_STATES.read(self.open_store())


class DistinctPurchaseEvents(StreamJob):
    """Maintain a deduplicated purchase event log, regardless of how late duplicates arrive.

    Batches are deduplicated against the log itself. Spark's streaming deduplication would copy
    every event into its state store and shuffle all duplicates of an event to a single task.
    """

    inputs = (PURCHASE,)

    def apply(self, store: Store, batch: DataFrame) -> None:
        new_events = filter_new_events(
            EVENT_LOG.conform(batch), store.read(EVENT_LOG), "purchase_id"
        )
        store.append(EVENT_LOG, new_events.sortWithinPartitions(*_LOG_ORDER))
        store.compact(EVENT_LOG, lambda df, _: cluster_by_range(df, _LOG_ORDER))

    def result(self) -> DataFrame:
        return self.open_store().read(EVENT_LOG)
