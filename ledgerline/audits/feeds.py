"""Change feed audits for conflicting events, late arrivals and referential integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    least,
    lit,
    struct,
    when,
)

from ledgerline.functions import booking_delay
from ledgerline.history.state import join_extra_info, join_items
from ledgerline.operators.frames import union_all
from ledgerline.operators.sequence import with_running_max
from ledgerline.operators.skew import find_hot_keys
from ledgerline.schemas import EXTRA_INFO, PRODUCT_ITEM, PURCHASE, Table
from ledgerline.sources.tables import Feeds


def find_conflicting_events(events: DataFrame, feed: Table) -> DataFrame:
    """Find keys and timestamps with differing events, where only the tiebreaker picks the latest."""
    event_key = [*feed.key, "transaction_datetime"]
    partition = col(feed.key[1]) if len(feed.key) > 1 else lit(None).cast("bigint")
    return (
        events.groupBy(*event_key, *feed.attributes)
        .agg(count("*").alias("copies"))
        .groupBy(*event_key)
        .agg(count("*").alias("variant_count"), F.sum("copies").alias("row_count"))
        .filter("variant_count > 1")
        .select(
            lit(feed.name).alias("table_name"),
            col(feed.key[0]).alias("entity_id"),
            partition.alias("entity_partition"),
            "transaction_datetime",
            "variant_count",
            "row_count",
        )
    )


def count_late_events(events: DataFrame, feed: Table) -> DataFrame:
    """Count late and superseded events per booking date.

    An event is late if it was booked after the day it occurred. It is superseded if a newer event
    for the same entity was booked on an earlier day. When sorted by booking date and event time,
    superseded events are exactly those preceded by a later timestamp.
    """

    def count_events_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    event_time = col("transaction_datetime")
    delay = booking_delay()
    arrival_order = ["transaction_date", "transaction_datetime"]
    hot_keys = find_hot_keys(events, feed.key)
    arrivals = with_running_max(
        events, hot_keys, arrival_order, event_time, "newest_known"
    )
    return arrivals.groupBy(lit(feed.name).alias("table_name"), "transaction_date").agg(
        F.sum("copies").alias("row_count"),
        count_events_where(delay > 0).alias("late_count"),
        count_events_where(col("newest_known") > event_time).alias("superseded_count"),
        F.max(delay).alias("max_delay_days"),
    )


def compute_arrival_lags(feeds: Feeds) -> DataFrame:
    """Count purchases by the arrival lag, in days, of their item and subsidiary records.

    The lag is null if the record never arrived, and zero if it arrived before the purchase.
    """
    first_booking = F.min("transaction_date")
    latest_join_keys = F.max(struct(*PURCHASE.order_deciding(PRODUCT_ITEM.key)))
    purchases = (
        feeds.purchases.groupBy("purchase_id")
        .agg(first_booking.alias("started"), latest_join_keys.alias("links"))
        .select("purchase_id", "started", "links.*")
    )
    # Alias each arrival date with its feed name, which the unpivot turns into `source_table`.
    with_subsidiary = feeds.extra_info.filter(col("subsidiary").isNotNull())
    subsidiaries = with_subsidiary.groupBy(*EXTRA_INFO.key).agg(
        first_booking.alias(EXTRA_INFO.name)
    )
    items = feeds.items.groupBy(*PRODUCT_ITEM.key).agg(
        first_booking.alias(PRODUCT_ITEM.name)
    )
    hot_purchases = find_hot_keys(feeds.extra_info, PURCHASE.key)
    hot_items = find_hot_keys(feeds.purchases, PRODUCT_ITEM.key)

    lag_days = datediff("arrived", "started")
    return (
        join_items(
            join_extra_info(purchases, subsidiaries, hot=hot_purchases),
            items,
            hot=hot_items,
        )
        .unpivot(
            "started", [PRODUCT_ITEM.name, EXTRA_INFO.name], "source_table", "arrived"
        )
        .groupBy(
            "source_table", when(lag_days < 0, 0).otherwise(lag_days).alias("lag_days")
        )
        .agg(count("*").alias("purchase_count"))
    )


def find_orphan_keys(feeds: Feeds) -> DataFrame:
    """Find item and purchase keys that have no match in the related feed."""
    item_sides = {"ITEM_UNKNOWN": feeds.purchases, "ITEM_UNSOLD": feeds.items}
    purchase_sides = {
        "EXTRA_INFO_MISSING": feeds.purchases,
        "PURCHASE_UNKNOWN": feeds.extra_info,
    }
    return union_all(
        [
            _find_unmatched_keys(PRODUCT_ITEM.key, item_sides),
            _find_unmatched_keys(EXTRA_INFO.key, purchase_sides),
        ]
    )


def _find_unmatched_keys(
    join_key: tuple[str, ...], sides: dict[str, DataFrame]
) -> DataFrame:
    """Check referential integrity in both directions with a single aggregation.

    `sides` maps each problem code to the DataFrame whose unmatched keys are reported under that
    code. Keys containing a null never match.
    """
    key_names = ["key_id", "key_partition"]
    tagged = union_all(
        df.select(*join_key, lit(problem)).toDF(*key_names, "side")
        for problem, df in sides.items()
    )
    counts = (count_if(col("side") == problem).alias(problem) for problem in sides)
    return (
        tagged.groupBy(*key_names)
        .agg(*counts)
        .filter((least(*sides) == 0) | isnull("key_id") | isnull("key_partition"))
        .unpivot(key_names, list(sides), "problem", "row_count")
        .filter("row_count > 0")
        .select("problem", *key_names, "row_count")
    )
