"""Synthetic data is random, so these tests check invariants and distributions, not exact rows."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from ledgerline.plans import catalog
from ledgerline.quality.results import ResultStore
from ledgerline.quality.standard_suites import STANDARD_SUITES
from ledgerline.schemas import PAID_STATUSES, STATUS_FLOWS
from ledgerline.synthetic.generators import RELEASE_DELAY_WEIGHTS, generate_feeds
from ledgerline.synthetic.pools import sample_product_pools
from tests.support import run_baseline_query


def test_status_flows_end_in_latest_purchase_state(spark, awkward_dir):
    events_by_purchase = defaultdict(list)
    for row in sorted(catalog.status_flow_expansion(spark, awkward_dir).collect()):
        events_by_purchase[row.purchase_id].append(row)

    for state in (
        run_baseline_query("final_states", awkward_dir).to_arrow_table().to_pylist()
    ):
        events = events_by_purchase.pop(state["purchase_id"])
        (flow,) = (
            flow for flow in STATUS_FLOWS if flow[-1] == state["purchase_status"]
        )
        times = [event.transaction_datetime for event in events]
        assert times[0] == state["transaction_datetime"]
        assert all(
            (b - a) / timedelta(hours=1) in range(12, 73) for a, b in pairwise(times)
        )
        for step, (event, status) in enumerate(zip(events, flow, strict=True)):
            assert event.asDict() == state | {
                "step": step,
                "purchase_status": status,
                "release_date": (
                    state["release_date"] if status in PAID_STATUSES else None
                ),
                "transaction_datetime": times[step],
                "transaction_date": times[step].date(),
            }
    assert not events_by_purchase


def test_pools_contain_three_to_five_products_per_producer(any_scale, awkward_dir):
    candidates = set(run_baseline_query("pool_candidates", awkward_dir).fetchall())
    pools = catalog.producer_product_pool(any_scale, awkward_dir).collect()
    assert set(pools) <= candidates and len({row[:2] for row in pools}) == len(pools)
    pool_sizes = Counter(row.producer_id for row in pools)
    for producer, product_count in Counter(
        p for p, _ in {row[:2] for row in candidates}
    ).items():
        assert min(3, product_count) <= pool_sizes[producer] <= 5


def test_pool_sampling_is_uniform_and_deterministic_per_seed(spark):
    # 3000 producers sell the same 20 items, two for each of 10 products. Item 0 has many duplicates.
    sales = spark.range(60_000).selectExpr(
        "id DIV 20 AS producer_id",
        "id % 20 AS prod_item_id",
        "0 AS prod_item_partition",
    )
    items = spark.range(-500, 20).selectExpr(
        "greatest(id, 0) AS prod_item_id",
        "0 AS prod_item_partition",
        "prod_item_id DIV 2 AS product_id",
    )
    pools = set(sample_product_pools(sales, items, seed=1).collect())
    pool_size_counts = Counter(Counter(row.producer_id for row in pools).values())
    assert pool_size_counts == pytest.approx({3: 1000, 4: 1000, 5: 1000}, rel=0.1)
    item_counts = Counter(row.prod_item_id for row in pools)
    assert item_counts == pytest.approx(dict.fromkeys(range(20), 600), rel=0.15)
    assert (
        set(
            sample_product_pools(
                sales.repartition(5), items.repartition(3), seed=1
            ).collect()
        )
        == pools
    )
    assert set(sample_product_pools(sales, items, seed=2).collect()) != pools


def test_pool_sampling_is_uniform_over_large_product_sets(spark):
    # Each of 1000 producers sells one item that maps to 300 products unique to that producer.
    sales = spark.range(1000).selectExpr(
        "id AS producer_id", "id AS prod_item_id", "0 AS prod_item_partition"
    )
    items = spark.range(300_000).selectExpr(
        "id DIV 300 AS prod_item_id", "0 AS prod_item_partition", "id AS product_id"
    )
    deciles = Counter(
        row.product_id % 300 // 30
        for row in sample_product_pools(sales, items, 1).collect()
    )
    assert deciles == pytest.approx(dict.fromkeys(range(10), 400), rel=0.2)


@pytest.mark.parametrize("products_per_item", [1, 500])
def test_pool_sampling_covers_large_shared_product_set_uniformly(
    spark, products_per_item
):
    items = spark.range(1500).selectExpr(
        "id % 500 AS product_id",
        f"product_id DIV {products_per_item} AS prod_item_id",
        "0 AS prod_item_partition",
    )
    sales = spark.range(2000 * 500 // products_per_item).selectExpr(
        "id % 2000 AS producer_id",
        "id DIV 2000 AS prod_item_id",
        "0 AS prod_item_partition",
    )
    observed = Counter(
        sample_product_pools(sales, items, seed=1).toArrow()["product_id"].to_pylist()
    )
    expected = observed.total() / 500
    assert len(observed) == 500 and expected == pytest.approx(16, rel=0.02)
    assert (
        400
        < sum((count - expected) ** 2 / expected for count in observed.values())
        < 600
    )


def test_products_are_deduplicated_across_high_and_low_fanout_items(spark):
    products_by_item = {
        1: list(range(8)) * 300,
        2: list(range(4, 10)) * 300,
        3: [0, 4, 10, 11],
    }
    rows = [
        (item, 0, product)
        for item, products in products_by_item.items()
        for product in products
    ]
    items = spark.createDataFrame(
        rows, "prod_item_id int, prod_item_partition int, product_id int"
    )
    sales = spark.range(9000).selectExpr(
        "id DIV 3 AS producer_id",
        "id % 3 + 1 AS prod_item_id",
        "0 AS prod_item_partition",
    )
    pools = sample_product_pools(sales, items, seed=1).collect()
    pool_size_counts = Counter(Counter(row.producer_id for row in pools).values())
    assert pool_size_counts == pytest.approx({3: 1000, 4: 1000, 5: 1000}, rel=0.1)
    product_counts = Counter(row.product_id for row in pools)
    assert product_counts == pytest.approx(dict.fromkeys(range(12), 1000), rel=0.1)
    item_counts = Counter(row.prod_item_id for row in pools if row.product_id == 4)
    assert item_counts == pytest.approx(dict.fromkeys(products_by_item, 333), rel=0.2)


def assert_feeds_consistent(events, items, extra_info) -> None:
    """Assert that purchase totals match item totals and subsidiary records arrive within five days."""
    item_totals = {row[:2]: row.purchase_value * row.item_quantity for row in items}
    extra_info_times = {row[:2]: row.transaction_datetime for row in extra_info}
    assert {event[:2] for event in events} == set(extra_info_times)
    assert (
        events
        and len(item_totals) == len(items)
        and len(extra_info_times) == len(extra_info)
    )
    for event in events:
        assert (
            event.purchase_total_value
            == item_totals[event.prod_item_id, event.prod_item_partition]
        )
        assert (event.release_date is not None) == (
            event.purchase_status in PAID_STATUSES
        )
        if event.purchase_status == "INICIADA":
            assert event.order_date == event.transaction_date
            delay = extra_info_times[event[:2]] - event.transaction_datetime
            assert timedelta() <= delay <= timedelta(days=5)


def test_generated_feeds_are_consistent_and_pass_standard_suites(spark, tmp_path):
    feeds = generate_feeds(spark, purchases=8000, items=400, producers=50)
    checks = [(STANDARD_SUITES[feed.name], df) for feed, df in feeds]
    assert not ResultStore(spark, str(tmp_path)).validate(checks).failed_tables
    assert all(
        df.schema.simpleString() == feed.schema.simpleString() for feed, df in feeds
    )

    events, items, extra_info = (df.collect() for _, df in feeds)
    assert_feeds_consistent(events, items, extra_info)
    assert {event.purchase_id for event in events} == set(range(1, 8001))
    assert {row.product_id for row in items} == set(range(1, 21))
    assert {row.item_quantity for row in items} == set(range(1, 11))
    pool_sizes = Counter(
        producer for producer, _ in {(e.producer_id, e.prod_item_id) for e in events}
    )
    assert len(pool_sizes) == 50 and set(pool_sizes.values()) == {3, 4, 5}

    approvals = [event for event in events if event.purchase_status == "APROVADA"]
    delay_counts = Counter(
        (event.release_date - event.order_date).days for event in approvals
    )
    percentages = {
        days: 100 * count / len(approvals) for days, count in delay_counts.items()
    }
    assert percentages == pytest.approx(RELEASE_DELAY_WEIGHTS, abs=2)


def test_catalog_synthetic_feeds_are_consistent(spark, awkward_dir):
    queries = (
        catalog.synth_purchases,
        catalog.synth_product_items,
        catalog.synth_extra_info,
    )
    assert_feeds_consistent(
        *(query(spark, awkward_dir, seed=3).collect() for query in queries)
    )
