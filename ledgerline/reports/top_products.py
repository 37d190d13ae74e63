"""Top products by revenue for each producer.

A purchase is counted once per matching item row: pass full change feeds to rank raw events, or only
the latest events to count each purchase once. Both sides are pre-aggregated to avoid join fan-out.
Revenue is summed per item and producer (`sold`), rows are counted per item and product (`listed`),
and the two are multiplied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from ledgerline.functions import is_paid, set_signature, total
from ledgerline.operators.frames import join_on
from ledgerline.operators.ranking import top_per_group
from ledgerline.operators.skew import HotKeys, salted_join
from ledgerline.schemas import PRODUCT_ITEM

_ITEM_KEY = list(PRODUCT_ITEM.key)


def get_top_products(
    purchases: DataFrame, items: DataFrame, n: int, hot_items: HotKeys
) -> DataFrame:
    """Return each producer's top `n` products by paid revenue.

    `hot_items` holds the skewed item keys of `purchases` to salt. It does not affect the result.
    """
    candidates_df = join_top_product_candidates(purchases, items, n, hot_items)
    revenue_df = candidates_df.groupBy("producer_id", "product_id").agg(
        total(col("sold") * col("listed")).alias("total_revenue")
    )
    rank_order = [desc_nulls_last("total_revenue"), asc_nulls_last("product_id")]
    ranked_df = top_per_group(revenue_df, ["producer_id"], rank_order, n)
    return ranked_df.select("producer_id", "rank_no", "product_id", "total_revenue")


def join_top_product_candidates(
    purchases: DataFrame, items: DataFrame, n: int, hot_items: HotKeys
) -> DataFrame:
    """Join sales to listings, pruning products that cannot reach any producer's top `n`.

    Products with the same items and listing counts tie on revenue, positive or negative, for every
    producer, so only the `n` lowest IDs can qualify. This limits the fan-out of an item with many
    producers and many products, unless those products differ in their other items.
    """
    sales_df = (
        purchases.filter(is_paid())
        .groupBy(*_ITEM_KEY, "producer_id")
        .agg(F.sum("purchase_total_value").alias("sold"))
    )
    listings_df = (
        items.dropna(subset=_ITEM_KEY).groupBy(*_ITEM_KEY, "product_id").count()
    )
    listings_df = listings_df.withColumnRenamed("count", "listed")
    signatures_df = listings_df.groupBy("product_id").agg(
        set_signature(*_ITEM_KEY, "listed").alias("alike")
    )
    candidates_df = top_per_group(
        signatures_df, ["alike"], [asc_nulls_last("product_id")], n
    )
    pruned_listings_df = join_on(
        listings_df, candidates_df, ["product_id"], "left_semi", null_safe=True
    )
    return salted_join(
        sales_df, pruned_listings_df, hot_items, "inner", spread_by=["producer_id"]
    )
