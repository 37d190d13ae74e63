"""Maintain the SCD Type 2 history from streaming feeds."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ledgerline.history.table import HistoryTable
from ledgerline.schemas import FEEDS, Table
from ledgerline.sources.store import Store
from ledgerline.sources.tables import Feeds
from ledgerline.streaming.job import StreamJob

log = logging.getLogger(__name__)

_FEED_NAMES = [feed.name for feed in FEEDS]


class StreamedHistory(StreamJob):
    """Ingest the feeds and merge each run date as soon as all its rows have arrived.

    Feeds arrive in booking date order, so a date is complete once every feed has delivered a later
    one, or once `close` marks it complete for an idle feed. Late-arriving rows trigger a rerun of
    the last merged date. The history table tracks its last run, so replaying a batch adds no
    versions.
    """

    inputs = FEEDS

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        out_dir: str,
        run_dates: Iterable[date],
    ):
        super().__init__(spark, landing_dir, out_dir)
        self.run_dates = sorted(set(run_dates))
        self.history = HistoryTable(spark, out_dir)

    def apply(self, store: Store, batch: DataFrame) -> None:
        max_dates = store.properties.setdefault(
            "reached", dict.fromkeys(_FEED_NAMES, str(date.min))
        )
        # Filters on a micro-batch are not pushed down, so each action would rescan all the feeds.
        observation = Observation()
        observed_df = batch.observe(observation, *map(_booking_date_range, FEEDS))
        date_ranges = {
            feed: observation.get[feed.name]
            for feed in store.distribute(observed_df, "feed", FEEDS)
        }
        for feed, (_, max_date) in date_ranges.items():
            store.compact(feed)
            max_dates[feed.name] = max(max_dates[feed.name], str(max_date))

        last_run = self.history.last_run()
        if last_run and any(
            min_date <= last_run for min_date, _ in date_ranges.values()
        ):
            self._merge(store, last_run)
        slowest_feed = min(max_dates, key=max_dates.get)
        for run_date in self._open_dates():
            if str(run_date) < max_dates[slowest_feed]:
                self._merge(store, run_date)
            else:
                log.warning(
                    "%s is waiting for %s to deliver a later day",
                    run_date,
                    slowest_feed,
                )

    def close(self, end_date: date = date.max) -> None:
        """Treat run dates through `end_date` as complete and merge them. Stop the job first."""
        for run_date in self._open_dates():
            if run_date <= end_date:
                self._merge(self.open_store(), run_date)

    def result(self) -> DataFrame:
        return self.history.read()

    def _open_dates(self) -> list[date]:
        last_run = self.history.last_run() or date.min
        return [run_date for run_date in self.run_dates if run_date > last_run]

    def _merge(self, store: Store, run_date: date) -> None:
        self.history.merge_feeds(Feeds(*(store.read(feed) for feed in FEEDS)), run_date)


def _booking_date_range(feed: Table) -> Column:
    """Build an aggregate expression for a feed's minimum and maximum booking dates in a batch."""
    booking_date = when(col("feed") == feed.name, col("transaction_date"))
    return struct(
        F.min(booking_date).alias("first"), F.max(booking_date).alias("last")
    ).alias(feed.name)
