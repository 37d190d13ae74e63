"""Rebuild the SCD Type 2 history for any number of runs in a single pass over the feeds.

Each feed is converted to validity periods, during which one event is the latest for its entity.
Temporally joining the subsidiary and item periods to the purchase periods yields every historical
state of a purchase. The cost scales with the number of changes, not with purchases times runs.

The wide purchase rows are shuffled once, by id. Only the narrow purchase-to-item link periods are
shuffled by item key; they are enriched with the item attributes and then joined back.
"""

from collections.abc import Collection
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
)

from ledgerline.functions import rows_signature
from ledgerline.history.state import join_extra_info, join_items
from ledgerline.operators.frames import join_on, create_local_dataframe, union_all
from ledgerline.operators.periods import (
    build_scd2_versions,
    temporal_left_join,
    compute_validity_periods,
)
from ledgerline.operators.skew import find_hot_keys
from ledgerline.schemas import (
    BUSINESS_COLUMNS,
    DATE,
    EXTRA_INFO,
    PRODUCT_ITEM,
    PURCHASE,
    VERSION_COLUMNS,
    Table,
    build_schema,
)
from ledgerline.sources.tables import Feeds, booked_by

# The dates on which the job runs; None means daily.
RunDates = Collection[date] | None

_RUN_INTERVAL_SCHEMA = build_schema(previous=DATE, valid_from=DATE)


def rebuild_history(feeds: Feeds, run_dates: RunDates = None) -> DataFrame:
    """Return all versions of all purchases, as if the job had run on each of `run_dates`."""
    purchases = _build_validity_periods(feeds.purchases, PURCHASE, run_dates)
    extra_info = _build_validity_periods(feeds.extra_info, EXTRA_INFO, run_dates)
    items = build_entity_history(feeds.items, PRODUCT_ITEM, run_dates)
    extra_info_join = partial(
        join_extra_info, hot=find_hot_keys(feeds.extra_info, PURCHASE.key)
    )
    item_join = partial(
        join_items, hot=find_hot_keys(feeds.purchases, PRODUCT_ITEM.key)
    )

    def enrich_with_items(periods: DataFrame) -> DataFrame:
        return temporal_left_join(
            periods, items, PRODUCT_ITEM.key, PRODUCT_ITEM.attributes, item_join
        )

    states = temporal_left_join(
        purchases, extra_info, EXTRA_INFO.key, EXTRA_INFO.attributes, extra_info_join
    )
    has_id = isnotnull("purchase_id")
    item_links = purchases.filter(has_id).select(
        *PURCHASE.key, *PRODUCT_ITEM.key, "valid_from"
    )
    enriched_links = enrich_with_items(
        build_scd2_versions(item_links, PURCHASE.key, PRODUCT_ITEM.key)
    )
    state_dfs = [
        temporal_left_join(
            states.filter(has_id),
            enriched_links,
            PURCHASE.key,
            PRODUCT_ITEM.attributes,
            _join_on_purchase_id,
        )
    ]
    # Events with a null id cannot be joined back by id, so join their full rows to the items.
    if not feeds.purchases.filter(~has_id).isEmpty():
        state_dfs.append(enrich_with_items(states.filter(~has_id)))
    versions = union_all(
        build_scd2_versions(df, PURCHASE.key, BUSINESS_COLUMNS) for df in state_dfs
    )
    return versions.select(*VERSION_COLUMNS)


def build_entity_history(
    events: DataFrame, feed: Table, run_dates: RunDates = None
) -> DataFrame:
    """Build the SCD Type 2 history of the entities in a single feed."""
    versions = build_scd2_versions(
        _build_validity_periods(events, feed, run_dates), feed.key, feed.attributes
    )
    return versions.drop("transaction_datetime", "transaction_date")


def find_rewritten_versions(
    old_history: DataFrame, new_history: DataFrame
) -> DataFrame:
    """Return the closed versions in `old_history` that are missing or modified in `new_history`.

    Closed versions are aggregated into one signature per `valid_to` date during the scan. Only
    versions on dates with mismatched signatures are shuffled for a row-level comparison.
    """
    old_closed, new_closed = (
        history.filter("is_current = false") for history in (old_history, new_history)
    )
    signature = rows_signature(VERSION_COLUMNS).alias("signature")
    old_signatures, new_signatures = (
        closed.groupBy("valid_to").agg(signature) for closed in (old_closed, new_closed)
    )
    # At most one row per calendar day.
    mismatched_dates = old_signatures.subtract(new_signatures).select("valid_to")
    broadcast_dates = broadcast(
        create_local_dataframe(
            old_history.sparkSession,
            mismatched_dates.collect(),
            mismatched_dates.schema,
        )
    )
    old_candidates, new_candidates = (
        join_on(closed, broadcast_dates, ["valid_to"], "left_semi", null_safe=True)
        for closed in (old_closed, new_closed)
    )
    return join_on(
        old_candidates, new_candidates, VERSION_COLUMNS, "left_anti", null_safe=True
    )


def _join_on_purchase_id(
    periods: DataFrame, lookup: DataFrame, condition: Column
) -> DataFrame:
    return join_on(periods, lookup, PURCHASE.key, "left", condition=condition)


def _build_validity_periods(
    events: DataFrame, feed: Table, run_dates: RunDates
) -> DataFrame:
    hot_keys = find_hot_keys(events, feed.key)
    return compute_validity_periods(
        _with_first_run(events, run_dates), hot_keys, feed.event_order
    )


def _with_first_run(events: DataFrame, run_dates: RunDates) -> DataFrame:
    """Add `valid_from`, the first run date to include the event; drop events no run includes."""
    if not run_dates:
        daily_events = events.withColumn("valid_from", col("transaction_date"))
        return daily_events if run_dates is None else daily_events.limit(0)
    sorted_dates = sorted(set(run_dates))
    run_intervals = create_local_dataframe(
        events.sparkSession,
        pairwise([sorted_dates[0], *sorted_dates]),
        _RUN_INTERVAL_SCHEMA,
    )
    interval_days = sequence(least(col("previous") + 1, "valid_from"), "valid_from")
    # One row per calendar day between the first and the last run.
    calendar = run_intervals.select(explode(interval_days).alias("day"), "valid_from")
    join_condition = greatest("transaction_date", lit(sorted_dates[0])) == col("day")
    return (
        booked_by(events, sorted_dates[-1])
        .join(broadcast(calendar), join_condition)
        .drop("day")
    )
