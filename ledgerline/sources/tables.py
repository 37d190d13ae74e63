"""Readers for the input tables in a data folder. All reads use the declared schemas."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerline.functions import parse_day
from ledgerline.operators.ranking import get_latest_events
from ledgerline.schemas import FEEDS, Table
from ledgerline.sources.files import Folder
from ledgerline.sources.store import Store


def get_table_path(data_dir: str, table: Table) -> str:
    """Return a table's `<name>.parquet` path: a file or an optionally partitioned folder."""
    return f"{data_dir}/{table.name}.parquet"


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return Folder(spark, get_table_path(data_dir, table)).exists()


def open_feed_store(spark: SparkSession, base_dir: str, feed: Table) -> Store:
    """Open the store that holds a feed's original data and the events appended by loads."""
    return Store(spark, f"{base_dir}/{feed.name}")


def resolve_feed_dir(
    spark: SparkSession, feed: Table, data_dir: str, out_dir: str | None
) -> str:
    """Return `out_dir` if it has a committed store for the feed, otherwise `data_dir`."""
    return (
        out_dir
        if out_dir and open_feed_store(spark, out_dir, feed).version
        else data_dir
    )


def list_feed_paths(spark: SparkSession, data_dir: str, feed: Table) -> list[str]:
    """Return a feed's Parquet paths, or an empty list if the feed is missing from `data_dir`."""
    source_paths = (
        [get_table_path(data_dir, feed)] if has_table(spark, data_dir, feed) else []
    )
    return open_feed_store(spark, data_dir, feed).paths(feed.name) or source_paths


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table. For a feed, include any events that were loaded into `data_dir`."""
    if (
        table in FEEDS
        and (feed_store := open_feed_store(spark, data_dir, table)).version
    ):
        return feed_store.read(table)
    return table.conform(
        spark.read.schema(table.schema).parquet(get_table_path(data_dir, table))
    )


def read_latest(
    spark: SparkSession,
    data_dir: str,
    feed: Table,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the latest event per entity, optionally selecting only the key and `columns`."""
    return get_latest_events(read_table(spark, data_dir, feed), feed, columns)


def booked_by(events: DataFrame, as_of_date: date) -> DataFrame:
    """Return events booked on or before `as_of_date`. The filter is pushed down to the scan."""
    return events.filter(col("transaction_date") <= parse_day(as_of_date))


@dataclass(frozen=True)
class Feeds:
    """The three append-only change feeds that together describe a purchase."""

    purchases: DataFrame
    items: DataFrame
    extra_info: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> "Feeds":
        feed_dirs = {
            feed: resolve_feed_dir(spark, feed, data_dir, out_dir) for feed in FEEDS
        }
        return cls(
            *(read_table(spark, feed_dir, feed) for feed, feed_dir in feed_dirs.items())
        )

    def __iter__(self) -> Iterator[tuple[Table, DataFrame]]:
        return zip(FEEDS, (self.purchases, self.items, self.extra_info), strict=True)

    def booked_by(self, as_of_date: date) -> "Feeds":
        return Feeds(*(booked_by(events, as_of_date) for _, events in self))
