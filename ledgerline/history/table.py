"""The persisted SCD Type 2 history table that runs merge into.

A run writes only the versions it opens and closes. Opened versions go to a table of recent
versions, which supersede the same purchases' older current versions (merge-on-read). The current
table is rewritten only when the recent table grows large or one run opens a large share of versions.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, size

from ledgerline.functions import fingerprint
from ledgerline.history.news import FEED_FILES, list_feed_files, find_affected_purchases
from ledgerline.history.state import HotJoinKeys, purchase_states
from ledgerline.operators import scd2
from ledgerline.operators.frames import cluster_by_range
from ledgerline.operators.key_set import KeySet
from ledgerline.schemas import BUSINESS_COLUMNS, DATE, HISTORY, PURCHASE, Table
from ledgerline.sources.scratch import materialize
from ledgerline.sources.store import Store
from ledgerline.sources.tables import Feeds, has_table, read_table
from ledgerline.sources.upserts import KeyedTable

_CURRENT = Table("current", HISTORY.schema)
_RECENT = KeyedTable(
    Table("recent", HISTORY.schema, PURCHASE.key), order=["valid_from"]
)
# Staging table for newly opened versions, which move to _CURRENT or _RECENT depending on size.
_OPENED = Table("opened", HISTORY.schema)
# Runs only append to the closed versions, so they cannot modify past history.
_CLOSED = Table("closed", HISTORY.schema)
_UNDONE = HISTORY.extended("undone", last_kept_run=DATE)

# Compact _RECENT into _CURRENT once it spans this many runs and exceeds this share of _CURRENT's size.
MIN_RUNS_PER_FOLD = 8
_MAX_RECENT_SHARE = 0.25
# A single run that exceeds that share is compacted immediately if large enough to slow down reads.
MIN_BULK_BYTES = 1024 * 1024


class BackdatedRunError(ValueError):
    """Raised when a run predates the last run and would rewrite already reported history."""


class BrokenHistoryError(RuntimeError):
    """Raised when a history violates the SCD Type 2 invariants."""


class HistoryTable:
    """The history table stored in `<out_dir>/gmv_hist`. Every change is atomic."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.root = f"{out_dir}/{HISTORY.name}"

    def exists(self) -> bool:
        return self._open().version > 0

    def last_run(self) -> date | None:
        return _get_last_run_date(self._open())

    def read(self) -> DataFrame:
        """Read all versions. Filtering for current versions prunes the closed versions' files."""
        return _read_all_versions(self._open())

    def adopt(self, path: str, last_run: date | None = None) -> None:
        """Create the table as a shallow clone of the Parquet history at `path`, unless it exists.

        The clone references the files at `path`, which are never modified and must stay in place.
        `last_run` defaults to the latest `valid_from`. It can be corrected by calling `adopt`
        again, as long as nothing else has changed the table.
        """
        store = self._open()
        if store.version == 0:
            store.link(_CLOSED.name, path)
            store.link(_CURRENT.name, path)
        elif not last_run or store.properties.get("adopted_in") != store.version:
            return
        store.properties["adopted_in"] = store.version + 1
        _commit_full_refresh(store, last_run)

    def replace(self, versions: DataFrame, last_run: date | None = None) -> None:
        """Overwrite the entire history using write-audit-publish."""
        store = self._open()
        _replace_versions(
            store, versions.withColumn("row_hash", fingerprint(BUSINESS_COLUMNS))
        )
        _validate_version_keys(_read_all_versions(store))
        _commit_full_refresh(store, last_run)

    def merge(self, states: DataFrame, run_date: date) -> None:
        """Open a version for every new or changed state and close the versions they supersede.

        Only current versions are read, so the cost does not grow with the length of the history.
        Rerunning the last date starts from the history as it was before that date, so late events
        create no duplicate or zero-length versions, and a rerun without new events is idempotent.
        """
        with self._run(run_date, states) as store:
            store.clear(FEED_FILES.name)
            _merge_states(store, states, run_date)

    def merge_feeds(self, feeds: Feeds, run_date: date) -> None:
        """`merge` the states as of `run_date`, recomputing only those affected since the last run.

        Each feed must be an unfiltered scan of Parquet files, as returned by `Feeds.read`.
        """
        booked_feeds = feeds.booked_by(run_date)
        with self._run(run_date, booked_feeds.purchases) as store:
            seen_files = (
                store.read(FEED_FILES) if store.paths(FEED_FILES.name) else None
            )
            current_files, increment = (
                store.replace(FEED_FILES, list_feed_files(feeds)),
                None,
            )
            if seen_files is not None:
                increment = find_affected_purchases(
                    booked_feeds, current_files, seen_files, _get_last_run_date(store)
                )
            if increment:
                events, affected = increment
                hot_keys = HotJoinKeys.find(affected.item_keys, events.extra_info)
                _merge_states(
                    store,
                    purchase_states(events, hot_keys),
                    run_date,
                    affected.purchases,
                )
            else:
                _merge_states(store, purchase_states(booked_feeds), run_date)

    def roll_back(self, last_kept_run: date) -> None:
        """Roll back the runs after `last_kept_run` so they can be rerun. Repairs nothing else."""
        store = self._open()
        restored, rolled_back = scd2.roll_back(_read_all_versions(store), last_kept_run)
        store.append(
            _UNDONE, rolled_back.withColumn("last_kept_run", lit(last_kept_run))
        )
        _replace_versions(store, restored)
        _commit_full_refresh(
            store, min(last_kept_run, _get_last_run_date(store) or last_kept_run)
        )

    def undone(self) -> DataFrame:
        """Return the original rows that rollbacks removed or reopened, with `last_kept_run`."""
        return self._open().read(_UNDONE)

    def stale_folders(self) -> list[str]:
        """List the folders no longer needed by readers or by a rerun of the last date."""
        store = self._open()
        return store.stale_folders(keep=[store.properties.get("starting_point") or 0])

    def _open(self) -> Store:
        return Store(self.spark, self.root)

    @contextmanager
    def _run(self, run_date: date, purchases: DataFrame) -> Iterator[Store]:
        """Yield the store as it was before `run_date`, and commit it if the block succeeds."""
        store = self._open()
        last_run = _get_last_run_date(store)
        if last_run and run_date < last_run:
            raise BackdatedRunError(
                f"cannot run {run_date}: the history is at {last_run}"
            )
        is_rerun = run_date == last_run
        base_version = (
            _roll_back_last_run(store, purchases) if is_rerun else store.version
        )
        yield store
        store.commit(last_run=run_date.isoformat(), starting_point=base_version)


def has_history(spark: SparkSession, data_dir: str) -> bool:
    return HistoryTable(spark, data_dir).exists() or has_table(spark, data_dir, HISTORY)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `HistoryTable` in `data_dir`, falling back to the plain Parquet table."""
    history_table = HistoryTable(spark, data_dir)
    return (
        history_table.read()
        if history_table.exists()
        else read_table(spark, data_dir, HISTORY)
    )


def _get_last_run_date(store: Store) -> date | None:
    iso_date = store.properties.get("last_run")
    return date.fromisoformat(iso_date) if iso_date else None


def _merge_states(
    store: Store, states: DataFrame, run_date: date, key_filter: KeySet | None = None
) -> None:
    if not store.paths(_CURRENT.name):
        new_states = states.withColumn("change_type", lit(scd2.NEW))
        store.append(
            _CURRENT, scd2.open_versions(new_states, BUSINESS_COLUMNS, run_date)
        )
        return
    current_versions = _read_current_versions(store, key_filter)
    changes = scd2.classify_changes(
        states, current_versions, PURCHASE.key, BUSINESS_COLUMNS
    )
    new_versions = scd2.open_versions(changes, BUSINESS_COLUMNS, run_date)
    staged_versions = store.append(
        _OPENED, new_versions.sortWithinPartitions(*PURCHASE.key)
    )
    opened_keys = KeySet(
        staged_versions.select(*PURCHASE.key), keep_as="opened-purchases"
    )
    store.append(
        _CLOSED,
        scd2.close_versions(current_versions, opened_keys, run_date).hint("rebalance"),
    )

    recent_name = _RECENT.table.name
    staged_bytes = store.size(_OPENED.name)
    if (
        staged_bytes >= MIN_BULK_BYTES
        and staged_bytes > _MAX_RECENT_SHARE * store.size(_CURRENT.name)
    ):
        store.replace(_CURRENT, opened_keys.drop(_read_current_versions(store)))
        store.move(_OPENED.name, _CURRENT.name)
        store.clear(recent_name)
        return
    store.move(_OPENED.name, recent_name)
    _RECENT.compact(store)
    has_enough_runs = len(store.paths(recent_name)) >= MIN_RUNS_PER_FOLD
    if has_enough_runs and store.size(recent_name) > _MAX_RECENT_SHARE * store.size(
        _CURRENT.name
    ):
        store.replace(
            _CURRENT, cluster_by_range(_read_current_versions(store), HISTORY.key)
        )
        store.clear(recent_name)


def _read_current_versions(store: Store, key_filter: KeySet | None = None) -> DataFrame:
    def apply_key_filter(df: DataFrame) -> DataFrame:
        return key_filter.narrow(df) if key_filter else df

    versions = apply_key_filter(store.read(_CURRENT))
    if store.paths(_RECENT.table.name):
        recent = store.read(_RECENT.table)
        unchanged = KeySet(recent.select(*PURCHASE.key)).drop(versions)
        versions = unchanged.unionByName(_RECENT.live(store, apply_key_filter(recent)))
    return versions.filter("is_current = true")


def _read_all_versions(store: Store) -> DataFrame:
    return (
        store.read(_CLOSED)
        .filter("is_current = false")
        .unionByName(_read_current_versions(store))
    )


def _replace_versions(store: Store, versions: DataFrame) -> None:
    store.clear(_CURRENT.name, _RECENT.table.name, _CLOSED.name, FEED_FILES.name)
    store.split(HISTORY.conform(versions), col("is_current"), _CURRENT, _CLOSED)


def _commit_full_refresh(store: Store, last_run: date | None) -> None:
    """Commit a history not produced by a merge, which has no snapshot from before its last run."""
    last_run = last_run or _read_all_versions(store).agg(F.max("valid_from")).first()[0]
    store.commit(last_run=last_run and last_run.isoformat(), starting_point=None)


def _roll_back_last_run(store: Store, purchases: DataFrame) -> int | None:
    """Roll back the last run; return the restored store version, or None if there is no snapshot."""
    base_version = store.properties["starting_point"]
    if base_version is not None:
        store.restore(base_version)
        return base_version

    # The history came from a full refresh, possibly of other feeds. Keep the last run's changes to
    # purchases that have no incoming state, since the rerun could not reproduce them.
    purchase_ids = materialize(purchases.select(*PURCHASE.key).distinct(), "rerun-ids")
    restored = scd2.roll_back_run(
        _read_all_versions(store), purchase_ids, _get_last_run_date(store)
    )
    _replace_versions(store, restored)
    return None


def _validate_version_keys(versions: DataFrame) -> None:
    # Each set holds at most one entry per calendar day. A distinct count would shuffle twice.
    version_counts = versions.groupBy("purchase_id").agg(
        (count("*") - size(collect_set("valid_from"))).alias("repeated"),
        count_if("is_current").alias("current"),
    )
    violation = version_counts.filter("repeated > 0 OR current != 1").first()
    if violation:
        raise BrokenHistoryError(
            f"purchase {violation.purchase_id} has {violation.repeated} repeated start dates "
            f"and {violation.current} current versions"
        )
