"""Generators for the three feeds. The feeds are mutually consistent and pass the standard suites.

Each generator takes the ids to generate rows for, so it can build either a dataset of a given size
or a synthetic version of a real one that preserves its volume and skew but none of its values.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    explode,
    lit,
    make_dt_interval,
    sequence,
    sort_array,
    struct,
    to_date,
)

from ledgerline.functions import Draws, hours
from ledgerline.operators.skew import find_hot_keys, salted_join
from ledgerline.schemas import (
    EXTRA_INFO,
    MONEY,
    PRODUCT_ITEM,
    PURCHASE,
    STATUSES,
    SUBSIDIARIES,
    TIMESTAMP,
    Table,
)
from ledgerline.sources.scratch import materialize
from ledgerline.sources.tables import Feeds
from ledgerline.synthetic.pools import sample_product_pools
from ledgerline.synthetic.status_flows import expand_status_flows

# Inclusive ranges for the generated values.
PARTITION_RANGE = (0, 10)
PRODUCT_ID_RANGE = (1, 20)
QUANTITY_RANGE = (1, 10)
PRICE_RANGE = (1, 2500)
ITEM_DATE_RANGE = (date(2020, 1, 1), date(2022, 12, 31))
BUYER_ID_RANGE = (1, 999_999)
ORDER_DATE_RANGE = (date(2021, 1, 1), date(2021, 12, 13))
HOURS_UNTIL_SUBSIDIARY = (0, 120)
# Days from order to payment, mapped to the percentage of purchases with that delay.
RELEASE_DELAY_WEIGHTS = {0: 80, 1: 10, 2: 5, 3: 2, 4: 2, 5: 1}

# Random candidate items for each producer's pool: enough to cover five distinct products.
_CANDIDATE_ITEMS_PER_PRODUCER = 32
_SECONDS_PER_DAY = 86_400


def generate_feeds(
    spark: SparkSession, purchases: int, items: int, producers: int, seed: int = 0
) -> Feeds:
    """Generate the three feeds for the given purchase, item and producer counts. Ids start at 1."""
    if min(purchases, items, producers) < 1:
        raise ValueError("there must be at least one purchase, item and producer")

    def generate_ids(count: int, column_name: str) -> DataFrame:
        return spark.range(1, count + 1).toDF(column_name)

    item_partition = Draws(seed, "prod_item_id").between(
        PARTITION_RANGE, "item partition"
    )
    item_keys = generate_ids(items, "prod_item_id").withColumn(
        "prod_item_partition", item_partition
    )
    catalog = generate_product_items(item_keys, seed)
    candidate_items = (
        generate_ids(producers, "producer_id")
        .withColumn(
            "turn", explode(sequence(lit(1), lit(_CANDIDATE_ITEMS_PER_PRODUCER)))
        )
        .withColumn(
            "prod_item_id",
            Draws(seed, "producer_id", "turn").between((1, items), "shown"),
        )
        .withColumn("prod_item_partition", item_partition)
    )
    producer_id = Draws(seed, "purchase_id").between((1, producers), "producer")
    orders = generate_ids(purchases, "purchase_id").withColumn(
        "producer_id", producer_id
    )
    events = generate_purchase_events(
        orders, sample_product_pools(candidate_items, catalog, seed), catalog, seed
    )
    return Feeds(events, catalog, extra_info(orders, seed))


def generate_product_items(item_keys: DataFrame, seed: int) -> DataFrame:
    """Generate one event per distinct item key, with a product, quantity, price and timestamp."""
    draws = Draws(seed, *PRODUCT_ITEM.key)
    min_price, max_price = PRICE_RANGE
    price_cents = draws.between((100 * min_price, 100 * max_price), "price")
    events = item_keys.withColumns(
        {
            "product_id": draws.between(PRODUCT_ID_RANGE, "product"),
            "item_quantity": draws.between(QUANTITY_RANGE, "quantity").cast("int"),
            "purchase_value": (price_cents / 100).cast(MONEY),
            "transaction_datetime": _random_timestamp(draws, ITEM_DATE_RANGE),
        }
    )
    return _with_transaction_date(events, PRODUCT_ITEM)


def generate_purchase_events(
    orders: DataFrame, pools: DataFrame, items: DataFrame, seed: int
) -> DataFrame:
    """Generate status events for one purchase per `purchase_id` and `producer_id` in `orders`.

    Each purchase samples an item from its producer's pool. Price and quantity come from `items`,
    which must have one row per item. Orders whose producer has no pool yield no events.
    """
    draws = Draws(seed, "purchase_id")
    hot_producers = find_hot_keys(orders, ["producer_id"])
    order_date = to_date(_random_timestamp(draws, ORDER_DATE_RANGE))
    release_delay = draws.weighted(RELEASE_DELAY_WEIGHTS, "release delay")
    purchases = (
        salted_join(
            orders,
            _collect_producer_offers(pools, items),
            hot_producers,
            "inner",
            spread_by=PURCHASE.key,
        )
        .withColumns(
            {
                "purchase_partition": draws.between(PARTITION_RANGE, "partition"),
                "buyer_id": draws.between(BUYER_ID_RANGE, "buyer"),
                "offer": draws.element(col("offers"), "offer"),
                "order_date": order_date,
                "release_date": date_add(order_date, release_delay),
                "purchase_status": draws.element(lit(list(STATUSES)), "status"),
                "transaction_datetime": _random_timestamp(draws, ORDER_DATE_RANGE),
            }
        )
        .select("*", "offer.*")
    )
    return expand_status_flows(purchases, seed).drop("step")


def extra_info(orders: DataFrame, seed: int) -> DataFrame:
    """Generate one subsidiary event per `purchase_id`, up to five days after its generated purchase."""
    draws = Draws(seed, "purchase_id")
    delay = hours(draws.between(HOURS_UNTIL_SUBSIDIARY, "subsidiary delay"))
    events = orders.withColumns(
        {
            "purchase_partition": draws.between(PARTITION_RANGE, "partition"),
            "subsidiary": draws.element(lit(list(SUBSIDIARIES)), "subsidiary"),
            "transaction_datetime": _random_timestamp(draws, ORDER_DATE_RANGE) + delay,
        }
    )
    return _with_transaction_date(events, EXTRA_INFO)


def _collect_producer_offers(pools: DataFrame, items: DataFrame) -> DataFrame:
    """Collect each producer's pool items (at most five) and their total values into `offers`."""
    pools = materialize(pools.drop("product_id"), "pools")
    total_value = (col("purchase_value") * col("item_quantity")).cast(MONEY)
    offer = struct(*PRODUCT_ITEM.key, total_value.alias("purchase_total_value"))
    hot_items = find_hot_keys(pools, PRODUCT_ITEM.key)
    priced_items = salted_join(
        pools, items, hot_items, "inner", spread_by=["producer_id"]
    )
    return priced_items.groupBy("producer_id").agg(
        sort_array(collect_list(offer)).alias("offers")
    )


def _random_timestamp(draws: Draws, date_range: tuple[date, date]) -> Column:
    start_date, end_date = date_range
    offset_seconds = draws.between(
        (0, ((end_date - start_date).days + 1) * _SECONDS_PER_DAY - 1), "moment"
    )
    return lit(start_date).cast(TIMESTAMP) + make_dt_interval(secs=offset_seconds)


def _with_transaction_date(events: DataFrame, feed: Table) -> DataFrame:
    return feed.conform(
        events.withColumn("transaction_date", to_date("transaction_datetime"))
    )
