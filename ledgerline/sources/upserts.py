"""Merge-on-read tables with one row per key. Upsert cost scales with the change, not the table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerline.operators.frames import cluster_by_range
from ledgerline.operators.key_set import KeySet
from ledgerline.operators.ranking import latest
from ledgerline.schemas import LONG, Table
from ledgerline.sources.store import Store

_REVISION = "revision"


@dataclass(frozen=True)
class KeyedTable:
    """A table that appends upserts and deduplicates by key on read, using `winner` and `order`.

    A selected row that fails the SQL predicate `alive` is a tombstone for its key. Files are sorted
    by key and compacted into key ranges, so looking up a few keys skips most of a large table.
    """

    table: Table
    order: Sequence[str]
    alive: str = "true"
    winner: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame] = latest

    @classmethod
    def latest_event_wins(cls, feed: Table) -> "KeyedTable":
        """Create an entity state table where late-arriving events never overwrite newer ones."""
        return cls(feed, feed.event_order)

    @classmethod
    def last_write_wins(cls, table: Table, alive: str = "true") -> "KeyedTable":
        """Create a report table where each commit overwrites the keys it upserts."""
        return cls(table.extended(**{_REVISION: LONG}), [_REVISION], alive)

    def read(self, store: Store, key_filter: KeySet | None = None) -> DataFrame:
        """Read the current rows, optionally applying `key_filter` to the first key column."""
        df = store.read(self.table)
        return self.live(store, df if key_filter is None else key_filter.pick(df))

    def live(self, store: Store, df: DataFrame) -> DataFrame:
        """Deduplicate by key and drop tombstones. `df` must hold all stored rows for its keys."""
        if len(store.paths(self.table.name)) > 1:
            df = self.winner(df, self.table.key, self.order)
        return df.filter(self.alive).drop(_REVISION)

    def upsert(self, store: Store, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have unique keys, and return the written rows."""
        if _REVISION in self.order:
            df = df.withColumn(_REVISION, lit(store.version + 1).cast("bigint"))
        written_df = store.append(self.table, df.sortWithinPartitions(*self.table.key))
        self.compact(store)
        return written_df.drop(_REVISION)

    def compact(self, store: Store) -> None:
        """Compact and deduplicate the newest folders if the table has too many."""
        store.compact(self.table, self._fold)

    def _fold(self, df: DataFrame, is_whole_table: bool) -> DataFrame:
        """Deduplicate and cluster by key, keeping tombstones if older folders may hold the key."""
        deduped = self.winner(df, self.table.key, self.order)
        return cluster_by_range(
            deduped.filter(self.alive) if is_whole_table else deduped, self.table.key
        )
