"""Incremental change detection: find purchases whose state may have changed since the last run.

A row is new if it was booked after that run or is in a file that the run did not process, so
late-arriving events are picked up regardless of their booking date.
"""

import re
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from ledgerline.operators.frames import create_local_dataframe, union_all
from ledgerline.operators.key_set import KeySet
from ledgerline.schemas import LONG, PRODUCT_ITEM, STRING, Table, build_schema
from ledgerline.sources.scratch import materialize
from ledgerline.sources.tables import Feeds

FEED_FILES = Table("feed_files", build_schema(path=STRING, length=LONG, modified=LONG))


@dataclass(frozen=True)
class AffectedKeys:
    """The affected purchase IDs and a scratch table of the item keys their events reference."""

    purchases: KeySet
    item_keys: DataFrame


def list_feed_files(feeds: Feeds) -> DataFrame:
    """List the feeds' input files without reading their contents."""
    spark = feeds.purchases.sparkSession
    paths = [
        _escape_glob(path) for _, events in feeds for path in _get_input_paths(events)
    ]
    if not paths:
        return create_local_dataframe(spark, [], FEED_FILES.schema)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.select(
        "path", "length", unix_micros("modificationTime").alias("modified")
    )


def find_affected_purchases(
    feeds: Feeds, files: DataFrame, seen_files: DataFrame, last_run: date
) -> tuple[Feeds, AffectedKeys] | None:
    """Return all events needed to recompute the affected purchases, along with their keys.

    The result may include some unaffected purchases, each with all its events; the key set's
    `narrow` keeps the same false positives. Return None to request a full recompute if a file from
    the last run was modified or deleted.
    """
    tagged = files.withColumn("side", lit(1)).union(
        seen_files.withColumn("side", lit(-1))
    )
    net_counts = tagged.groupBy(*FEED_FILES.columns).agg(F.sum("side").alias("side"))
    # Safe to collect: at most two rows per file, comparable to what scan planning holds in memory.
    changed_files = net_counts.filter("side != 0").collect()
    if any(file.side < 0 for file in changed_files):
        return None
    new_paths = {file.path for file in changed_files}
    booking_date = col("transaction_date")
    # If a feed is partitioned by booking date, its files omit that column, so it reads as null.
    not_booked_since = booking_date.isNull() | (booking_date <= last_run)

    def get_changed_ids(feed: Table, events: DataFrame) -> DataFrame:
        ids = events.filter(booking_date > last_run).select(feed.key[0])
        if paths := [
            _escape_glob(path) for path in _get_input_paths(events) if path in new_paths
        ]:
            reader = events.sparkSession.read.schema(feed.schema)
            new_events = reader.option("recursiveFileLookup", True).parquet(*paths)
            ids = ids.union(new_events.filter(not_booked_since).select(feed.key[0]))
        return ids

    purchase_ids, item_ids, extra_info_ids = (get_changed_ids(*pair) for pair in feeds)
    changed_items = KeySet(item_ids, keep_as="changed-items")
    # Purchases with later events are already included, whether or not their items changed.
    earlier_events = feeds.purchases.filter(not_booked_since)
    changed_item_purchase_ids = changed_items.narrow(earlier_events).select(
        "purchase_id"
    )
    ids = union_all([purchase_ids, extra_info_ids, changed_item_purchase_ids])
    affected = KeySet(ids, keep_as="touched-purchases")

    purchases = affected.narrow(feeds.purchases)
    item_keys = materialize(purchases.select(*PRODUCT_ITEM.key), "item-keys")
    purchased_items = KeySet(item_keys.select("prod_item_id"), keep_as="bought-items")
    events = Feeds(
        purchases,
        purchased_items.narrow(feeds.items),
        affected.narrow(feeds.extra_info),
    )
    return events, AffectedKeys(affected, item_keys)


def _get_input_paths(events: DataFrame) -> list[str]:
    """Return a scan's input files in file system listing format rather than as encoded URIs."""
    return [unquote(uri).replace(":///", ":/", 1) for uri in events.inputFiles()]


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
