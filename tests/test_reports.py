"""Test report ordering, parameters and incremental refreshes, which SQL comparisons do not cover."""

from datetime import date
from random import Random

import pytest

from ledgerline.operators.skew import HotKeys
from ledgerline.plans import catalog, revenue, time_travel
from ledgerline.plans.expected import load_expected_sql
from ledgerline.reports.gmv import estimate_subsidiary_split
from ledgerline.reports.refresh import DailyGmvTable, recompute_affected_groups
from ledgerline.reports.time_travel import (
    summarize_restatement_causes,
    compute_settling_curve,
)
from ledgerline.reports.top_products import (
    join_top_product_candidates,
    get_top_products,
)
from ledgerline.schemas import HISTORY, PRODUCT_ITEM, PURCHASE
from ledgerline.sources.store import Store
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_equals_sql,
    connect_duckdb,
    make_df,
    make_item,
    make_purchase,
    make_session,
    collect_sorted_values,
    version,
    write_tables,
)


@pytest.mark.parametrize(
    "query",
    [
        revenue.daily_gmv_by_subsidiary,
        revenue.top_producers_by_revenue,
        revenue.top_products_per_producer,
    ],
)
def test_sorted_reports_match_expected_row_order(spark, awkward_dir, query):
    expected = (
        connect_duckdb(awkward_dir).sql(load_expected_sql(query.__name__)).fetchall()
    )
    assert query(spark, awkward_dir).collect() == expected


def test_current_gmv_view_is_queryable_by_name(spark, awkward_dir):
    gmv_df = revenue.current_gmv_view(spark, awkward_dir)
    assert collect_sorted_values(
        spark.sql("SELECT * FROM v_gmv_current")
    ) == collect_sorted_values(gmv_df)


def test_stored_report_binds_date_parameter_and_rejects_sql_injection(spark, empty_dir):
    sql = "SELECT :ref_date + 1, count(*) FROM purchase"
    report_df = revenue.gmv_for_reference_date(
        spark, empty_dir, sql=sql, ref_date="2023-02-28"
    )
    assert report_df.collect() == [(date(2023, 3, 1), 0)]
    with pytest.raises(ValueError):
        revenue.gmv_for_reference_date(spark, empty_dir, sql=sql, ref_date="0 OR true")


def test_refresh_updates_and_deletes_only_affected_groups(spark, tmp_path):
    history_df = make_df(
        spark,
        HISTORY,
        version(1, "2023-01-01", release_date="2023-01-01", subsidiary="internacional"),
        version(2, "2023-01-01", "2023-02-10", release_date="2023-01-01"),
        version(2, "2023-02-10", release_date="2023-01-01", subsidiary="nacional"),
    )
    january = date(2023, 1, 31)
    february = date(2023, 2, 28)
    affected_groups = collect_sorted_values(
        recompute_affected_groups(history_df, january, february),
        "subsidiary",
        "qty_purchases",
    )
    assert affected_groups == [(None, 0), ("nacional", 1)]

    for as_of_date in (january, february, february, january):
        report = DailyGmvTable(spark, str(tmp_path))
        report.refresh(history_df, as_of_date)
    assert collect_sorted_values(report.read(), "subsidiary") == [
        ("internacional",),
        ("nacional",),
    ]
    assert Store(spark, report.root).version == 2


def test_top_products_are_exact_for_high_fanout_items(spark, tmp_path):
    rng = Random(5)
    item_ids = [1] * 12 + [2] * 6 + list(range(3, 30))
    items = [
        make_item(item_id, "2023-01-01", product_id=rng.choice([None, *range(25)]))
        for item_id in rng.choices(item_ids, k=200)
    ]
    purchases = [
        make_purchase(
            purchase_id,
            "2023-01-01",
            release_date="2023-01-01",
            prod_item_id=item_id,
            producer_id=rng.choice([None, *range(300)]),
            purchase_total_value=rng.choice(["0", "1", "1", "2", "30", "-4", None]),
        )
        for purchase_id, item_id in enumerate(rng.choices(item_ids, k=900))
    ]
    data_dir = write_tables(tmp_path, {PRODUCT_ITEM: items, PURCHASE: purchases})
    session = make_session(spark, LARGE_DATA_SETTINGS)
    ranked_df = revenue.top_products_per_producer(session, data_dir)
    assert_equals_sql(
        ranked_df.toArrow(), load_expected_sql("top_products_per_producer"), data_dir
    )


def test_candidates_are_pruned_for_producers_with_two_high_fanout_items(spark):
    # Item 0 maps to products 0-1999. Item 1 has negative revenue and maps to products 1000-2999.
    items_df = spark.range(4000).selectExpr(
        "id DIV 2000 AS prod_item_id",
        "0 AS prod_item_partition",
        "id - 1000 * prod_item_id AS product_id",
    )
    purchases_df = spark.range(2000).selectExpr(
        "id DIV 2 AS producer_id",
        "id % 2 AS prod_item_id",
        "0 AS prod_item_partition",
        "DATE '2023-01-01' AS release_date",
        "if(prod_item_id = 1, -1, if(producer_id = 0, -3, 5)) AS purchase_total_value",
    )
    empty_hot_keys = HotKeys(PRODUCT_ITEM.key)
    assert (
        join_top_product_candidates(purchases_df, items_df, 2, empty_hot_keys).count()
        == 1000 * 8
    )
    top_products_df = get_top_products(
        purchases_df, items_df, 2, empty_hot_keys
    ).filter("producer_id < 2")
    assert collect_sorted_values(
        top_products_df, "producer_id", "product_id", "total_revenue"
    ) == [
        (0, 2000, "-1.00"),
        (0, 2001, "-1.00"),
        (1, 0, "5.00"),
        (1, 1, "5.00"),
    ]


def test_restatement_totals_by_cause_and_by_day_reconcile(spark, awkward_dir):
    causes = time_travel.gmv_restatement_causes(spark, awkward_dir).collect()
    restated_days = time_travel.gmv_restated_days(spark, awkward_dir).collect()
    assert (
        sum(row.difference for row in causes)
        == sum(row.difference for row in restated_days)
        != 0
    )


def test_restatement_causes_classify_business_changes_and_history_defects(spark):
    def make_paid_version(purchase_id, valid_from, valid_to=None, **overrides):
        defaults = {
            "release_date": "2023-01-05",
            "purchase_total_value": str(purchase_id),
        }
        return version(purchase_id, valid_from, valid_to, **defaults | overrides)

    def make_version_pair(purchase_id, old_values=None, **new_values):
        old_version = make_paid_version(
            purchase_id, "2023-01-10", "2023-05-01", **old_values or {}
        )
        return [old_version, make_paid_version(purchase_id, "2023-05-01", **new_values)]

    history_rows = [
        *make_version_pair(1, {"release_date": None}),
        make_paid_version(2, "2023-05-01"),
        *make_version_pair(4, release_date=None),
        *make_version_pair(5, purchase_total_value="7"),
        *make_version_pair(6, release_date="2023-01-06"),
        *make_version_pair(7, subsidiary="nacional"),
        *make_version_pair(8, buyer_id=2),
        make_paid_version(10, "2023-01-10", "2023-05-01"),
        *[*make_version_pair(11), make_paid_version(11, "2023-05-01")],
        *[*make_version_pair(12), make_paid_version(12, "2023-02-01", "2023-05-01")],
        *[
            make_paid_version(13, "2023-01-10", "2023-02-01"),
            make_paid_version(13, "2023-05-01"),
        ],
        *[make_paid_version(14, "2023-01-10")] * 2,
    ]
    assert collect_sorted_values(
        summarize_restatement_causes(
            make_df(spark, HISTORY, *history_rows), date(2023, 3, 31)
        )
    ) == [
        ("HISTORY_GAP", 1, "13.00"),
        ("HISTORY_LACKS_CURRENT_VERSION", 1, "-10.00"),
        ("HISTORY_OVERLAP", 1, "-12.00"),
        ("HISTORY_REPEATS_CURRENT_VERSION", 1, "11.00"),
        ("PAYMENT_DAY_MOVED", 1, "0.00"),
        ("PAYMENT_REPORTED_LATE", 2, "3.00"),
        ("PAYMENT_WITHDRAWN_OR_POSTPONED", 1, "-4.00"),
        ("SUBSIDIARY_CHANGED", 1, "0.00"),
        ("VALUE_CORRECTED", 1, "2.00"),
    ]


def test_settling_curve_reflects_late_payment_and_correction(spark):
    payment_fields = {"release_date": "2023-01-10"}
    history_df = make_df(
        spark,
        HISTORY,
        version(
            1, "2023-01-10", "2023-01-17", purchase_total_value="30", **payment_fields
        ),
        version(1, "2023-01-17", purchase_total_value="20", **payment_fields),
        version(2, "2023-01-13", purchase_total_value="80", **payment_fields),
        version(3, "2023-01-30", release_date="2023-01-30"),
    )
    assert collect_sorted_values(
        compute_settling_curve(history_df, (0, 3, 7), date(2023, 1, 31))
    ) == [
        ("2023-01-01", 0, "30.00", "100.00", 0.3),
        ("2023-01-01", 3, "110.00", "100.00", 1.1),
        ("2023-01-01", 7, "100.00", "100.00", 1.0),
    ]


def test_unassigned_gmv_is_allocated_by_international_probability(spark):
    purchases_df = spark.sql("""SELECT DATE '2023-01-01' AS release_date, *
           FROM VALUES (true, 0.1D, 5.00), (false, 0.9D, 7.00), (NULL, 0.25D, 100.00)
               AS t(label, chance, purchase_total_value)""")
    assert collect_sorted_values(
        estimate_subsidiary_split(purchases_df), "subsidiary", "confirmed", "estimated"
    ) == [
        ("internacional", "5.00", "25.00"),
        ("nacional", "7.00", "75.00"),
    ]


def test_paginated_items_match_full_item_lists(any_scale, awkward_dir):
    pages = catalog.item_pages_by_product(any_scale, awkward_dir, page_size=2).collect()
    assert {(page.product_id, page.page_no): page.item_keys for page in pages} == {
        (product.product_id, offset // 2 + 1): product.item_keys[offset : offset + 2]
        for product in catalog.items_by_product(any_scale, awkward_dir).collect()
        for offset in range(0, product.item_count, 2)
    }
