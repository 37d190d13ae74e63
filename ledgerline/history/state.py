"""Compute purchase states: each purchase's latest event, with its item and subsidiary if known."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerline.operators.frames import join_on
from ledgerline.operators.ranking import get_latest_events
from ledgerline.operators.skew import HotKeys, find_hot_keys, salted_join
from ledgerline.schemas import EXTRA_INFO, PRODUCT_ITEM, PURCHASE, STATE_COLUMNS
from ledgerline.sources.tables import Feeds, read_latest, read_table


@dataclass(frozen=True)
class HotJoinKeys:
    """Skewed purchase and item keys whose rows the state joins distribute across tasks."""

    purchases: HotKeys
    items: HotKeys

    @classmethod
    def find(cls, purchases: DataFrame, extra_info: DataFrame) -> "HotJoinKeys":
        """Detect hot keys in the two feeds. `purchases` only needs to contain the item key."""
        hot_purchase_keys = find_hot_keys(extra_info, PURCHASE.key)
        return cls(hot_purchase_keys, find_hot_keys(purchases, PRODUCT_ITEM.key))


def purchase_states(feeds: Feeds, hot: HotJoinKeys | None = None) -> DataFrame:
    """Return one state row per purchase. Pass `feeds.booked_by(day)` for the states as of a date.

    Passing precomputed `hot` keys skips hot key detection. They do not affect the result.
    """
    hot = hot or HotJoinKeys.find(feeds.purchases, feeds.extra_info)
    purchases = get_latest_events(feeds.purchases, PURCHASE)
    items = get_latest_events(feeds.items, PRODUCT_ITEM, PRODUCT_ITEM.attributes)
    extra_info = get_latest_events(feeds.extra_info, EXTRA_INFO, EXTRA_INFO.attributes)
    with_subsidiary = join_extra_info(purchases, extra_info, hot=hot.purchases)
    return join_items(with_subsidiary, items, hot=hot.items).select(*STATE_COLUMNS)


def read_latest_with_subsidiary(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read `columns` from each purchase's latest event, with its latest `subsidiary` or null."""
    return join_extra_info(
        read_latest(spark, data_dir, PURCHASE, ["purchase_partition", *columns]),
        read_latest(spark, data_dir, EXTRA_INFO, ["subsidiary"]),
        hot=find_hot_keys(read_table(spark, data_dir, EXTRA_INFO), PURCHASE.key),
    )


def join_extra_info(
    purchases: DataFrame,
    extra_info: DataFrame,
    condition: Column | None = None,
    *,
    hot: HotKeys
) -> DataFrame:
    """Left join on purchase id and `purchase_partition` without reshuffling the purchases.

    Purchases are already partitioned by id. An equality on `purchase_partition` would add it to the
    shuffle key and reshuffle the wide rows; a range predicate is evaluated after the key match.
    They are reshuffled if an id is `hot` in `extra_info`, since one task would get all its rows.
    """
    if hot:
        return join_on(
            purchases, extra_info, EXTRA_INFO.key, "left", condition=condition
        )
    right_partition = col("_partition")
    same_partition = col("purchase_partition").between(right_partition, right_partition)
    return join_on(
        purchases,
        extra_info.withColumnRenamed("purchase_partition", "_partition"),
        PURCHASE.key,
        "left",
        condition=same_partition if condition is None else same_partition & condition,
    ).drop("_partition")


def join_items(
    purchases: DataFrame,
    items: DataFrame,
    condition: Column | None = None,
    *,
    hot: HotKeys
) -> DataFrame:
    """Left join on the item key, salting to avoid skew from best sellers and unlinked purchases."""
    return salted_join(
        purchases, items, hot, "left", spread_by=PURCHASE.key, condition=condition
    )
