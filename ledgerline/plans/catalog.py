"""Product catalog queries and synthetic feeds for test environments.

The three `synth_` feeds are mutually consistent. They keep the real ids and producer-item
relationships, preserving the real volume and skew, but all buyers, amounts and dates are synthetic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ranking import get_latest_events
from ledgerline.operators.skew import find_hot_keys
from ledgerline.reports.item_lists import collect_item_lists, paginate_item_lists
from ledgerline.schemas import PRODUCT_ITEM, PURCHASE
from ledgerline.sources.tables import read_latest, read_table
from ledgerline.synthetic import generators
from ledgerline.synthetic.pools import sample_product_pools
from ledgerline.synthetic.status_flows import expand_status_flows, final_states


def items_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with the list of its current items."""
    return collect_item_lists(
        read_latest(spark, data_dir, PRODUCT_ITEM, ["product_id"])
    )


def item_pages_by_product(
    spark: SparkSession, data_dir: str, *, page_size: int = 1000
) -> DataFrame:
    """Paginate each product's current items, so row size stays bounded even for large products."""
    events = read_table(spark, data_dir, PRODUCT_ITEM)
    items = get_latest_events(events, PRODUCT_ITEM, ["product_id"])
    return paginate_item_lists(items, find_hot_keys(events, ["product_id"]), page_size)


def producer_product_pool(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Sample three to five products sold by each producer, with one item per product."""
    sales = read_table(spark, data_dir, PURCHASE)
    return sample_product_pools(sales, read_table(spark, data_dir, PRODUCT_ITEM), seed)


def status_flow_expansion(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Expand each purchase's final status into the full sequence of status events it implies."""
    return expand_status_flows(
        final_states(read_table(spark, data_dir, PURCHASE)), seed
    )


def synth_product_items(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Generate an item feed with a synthetic product, quantity and price for every real item."""
    item_keys = (
        read_table(spark, data_dir, PRODUCT_ITEM).select(*PRODUCT_ITEM.key).distinct()
    )
    return generators.generate_product_items(item_keys, seed)


def synth_purchases(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Generate synthetic purchase events for the real purchases whose producer has items."""
    items = synth_product_items(spark, data_dir, seed=seed)
    orders, pools = _build_orders_and_pools(
        read_table(spark, data_dir, PURCHASE), items, seed
    )
    return generators.generate_purchase_events(orders, pools, items, seed)


def synth_extra_info(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Generate a synthetic subsidiary feed with one event per purchase in `synth_purchases`."""
    items = synth_product_items(spark, data_dir, seed=seed)
    orders, pools = _build_orders_and_pools(
        read_table(spark, data_dir, PURCHASE), items, seed
    )
    return generators.extra_info(orders.join(pools, "producer_id", "left_semi"), seed)


def _build_orders_and_pools(
    events: DataFrame, items: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    orders = events.groupBy("purchase_id").agg(
        F.max("producer_id").alias("producer_id")
    )
    return orders, sample_product_pools(events, items, seed)
