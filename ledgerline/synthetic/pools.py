"""Sample the pool of products that each producer offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    asc_nulls_last,
    col,
    inline,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ledgerline.functions import Draws, set_signature
from ledgerline.operators.frames import union_all
from ledgerline.operators.ranking import top_per_group
from ledgerline.operators.sequence import with_previous
from ledgerline.operators.skew import HotKeys, find_hot_keys, salted_join
from ledgerline.schemas import PRODUCT_ITEM
from ledgerline.sources.scratch import materialize

# Minimum and maximum number of products in a producer's pool.
POOL_SIZE_RANGE = (3, 5)

# Above this row count, an item may map to too many products to join them to all its producers.
_HIGH_FANOUT_ITEM_ROWS = 1000

_ITEM_KEY = PRODUCT_ITEM.key


def sample_product_pools(sales: DataFrame, items: DataFrame, seed: int) -> DataFrame:
    """Sample three to five distinct products per producer, with one item for each product.

    `sales` maps producers to items and `items` maps items to products. Each producer-product pair
    gets one independent random sort key, `wait`, and the lowest values per producer are selected.
    Sampling is uniform over a producer's products, and over its items within a selected product.
    """
    producer_items = sales.select("producer_id", *_ITEM_KEY).dropna().distinct()
    listings = items.select(*_ITEM_KEY, "product_id").dropna().distinct()
    hot_items = find_hot_keys(sales, _ITEM_KEY)
    if high_fanout_items := find_hot_keys(
        items, _ITEM_KEY, at_most=_HIGH_FANOUT_ITEM_ROWS
    ):
        low_fanout, high_fanout = high_fanout_items.split(
            materialize(listings, "listings")
        )
        candidates = _build_candidates_by_bundle(
            materialize(producer_items, "sold"),
            low_fanout,
            high_fanout,
            hot_items,
            seed,
        )
    else:
        candidates = _build_all_candidates(producer_items, listings, hot_items, seed)

    item_priority = Draws(seed, "producer_id", "product_id", *_ITEM_KEY).priority(
        "item"
    )
    products = candidates.groupBy("producer_id", "product_id").agg(
        F.min("wait").alias("wait"),
        F.min(struct(item_priority, *_ITEM_KEY)).alias("item"),
    )
    sort_order = [asc_nulls_last("wait"), "product_id"]
    return (
        top_per_group(products, ["producer_id"], sort_order, max(POOL_SIZE_RANGE))
        .filter(
            col("rank_no")
            <= Draws(seed, "producer_id").between(POOL_SIZE_RANGE, "pool size")
        )
        .select(
            "producer_id", "product_id", "item.prod_item_id", "item.prod_item_partition"
        )
    )


def _build_all_candidates(
    producer_items: DataFrame, listings: DataFrame, hot: HotKeys, seed: int
) -> DataFrame:
    waiting_time = Draws(seed, "producer_id", "product_id").waiting_time("product")
    candidates = salted_join(
        producer_items, listings, hot, "inner", spread_by=["producer_id"]
    )
    return candidates.withColumn("wait", waiting_time)


def _build_candidates_by_bundle(
    producer_items: DataFrame,
    low_fanout: DataFrame,
    high_fanout: DataFrame,
    hot: HotKeys,
    seed: int,
) -> DataFrame:
    """Build pool candidates without joining every `high_fanout` product to all its producers.

    Products with the same set of high-fanout items form a bundle, so bundles are disjoint. Products
    are numbered once per bundle, and each producer samples the positions and waiting times of the
    top five products in each of its bundles.
    """
    product_bundles = high_fanout.groupBy("product_id").agg(
        set_signature(*_ITEM_KEY).alias("bundle")
    )
    product_bundles = materialize(product_bundles, "bundles")
    bundle_members = with_previous(
        product_bundles, find_hot_keys(product_bundles, ["bundle"]), ["product_id"]
    )
    bundle_sizes = (
        high_fanout.join(product_bundles, "product_id")
        .groupBy(*_ITEM_KEY, "bundle")
        .count()
    )
    matched_bundles = salted_join(
        producer_items, bundle_sizes, hot, "inner", spread_by=["producer_id"]
    )
    matched_bundles = materialize(matched_bundles, "reached-bundles")
    bundle_candidates = matched_bundles.select(
        "*", inline(_sample_bundle_candidates(col("count"), seed))
    ).join(
        bundle_members.select("bundle", "position", "product_id"),
        ["bundle", "position"],
    )

    # A product in one of the producer's bundles must not get a second `wait` through other items.
    producer_bundles = matched_bundles.select(
        "producer_id", "bundle", lit(True).alias("counted")
    ).distinct()
    low_fanout_candidates = (
        _build_all_candidates(
            producer_items,
            low_fanout.join(product_bundles, "product_id", "left"),
            hot,
            seed,
        )
        .join(producer_bundles, ["producer_id", "bundle"], "left")
        .withColumn("wait", when(isnull("counted"), col("wait")))
    )
    return union_all([bundle_candidates, low_fanout_candidates])


def _sample_bundle_candidates(bundle_size: Column, seed: int) -> Column:
    """Sample `position` and `wait` for the products with the lowest of `bundle_size` independent waiting times."""

    def sample_next(sampled: Column, draw_index: Column) -> Column:
        draws = Draws(seed, "producer_id", "bundle", draw_index)
        remaining = bundle_size - draw_index
        position = aggregate(
            sort_array(sampled["position"]),
            draws.between((1, remaining), "position"),
            lambda acc, used_position: acc + (used_position <= acc).cast("int"),
        )
        # The minimum of `remaining` exponentials is exponential, with the mean divided by `remaining`.
        waiting_time = (
            zeroifnull(array_max(sampled["wait"]))
            + draws.waiting_time("product") / remaining
        )
        return array_append(
            sampled, struct(position.alias("position"), waiting_time.alias("wait"))
        )

    draw_indices = sequence(lit(0), least(bundle_size, lit(max(POOL_SIZE_RANGE))) - 1)
    empty_sample = array().cast("array<struct<position: bigint, wait: double>>")
    return aggregate(draw_indices, empty_sample, sample_next)
