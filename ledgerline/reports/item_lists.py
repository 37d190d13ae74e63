"""Reports that list the items of each product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, collect_list, count, sort_array, struct

from ledgerline.operators.sequence import with_previous
from ledgerline.operators.skew import HotKeys
from ledgerline.schemas import PRODUCT_ITEM


def collect_item_lists(items: DataFrame) -> DataFrame:
    """Collect each product's item keys into a sorted array. `items` must be deduplicated.

    Each array must fit in a single task's memory. `paginate_item_lists` avoids this limit.
    """
    return items.groupBy("product_id").agg(*_build_item_aggregates())


def paginate_item_lists(
    items: DataFrame, hot_products: HotKeys, page_size: int
) -> DataFrame:
    """Return the lists of `collect_item_lists` in 1-indexed pages, for products of any size."""
    if page_size < 1:
        raise ValueError("a page holds at least one item")
    numbered_df = with_previous(items, hot_products, PRODUCT_ITEM.key)
    page_no = ceil(col("position") / page_size)
    return numbered_df.groupBy("product_id", page_no.alias("page_no")).agg(
        *_build_item_aggregates()
    )


def _build_item_aggregates() -> tuple[Column, Column]:
    item_keys = sort_array(collect_list(struct(*PRODUCT_ITEM.key)))
    return count("*").alias("item_count"), item_keys.alias("item_keys")
