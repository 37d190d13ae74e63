"""Tests for sketch error bounds, using data large enough to make the results approximate."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from ledgerline.plans import estimates
from ledgerline.reports.estimates import (
    profile_columns,
    estimate_frequent_producers,
    estimate_value_quantiles,
)
from ledgerline.schemas import EXTRA_INFO, PURCHASE
from tests.support import make_extra_info, make_df, make_purchase, run_baseline_query


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.1")


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_buyers(spark, data_dir):
    exact = run_baseline_query("exact_distinct_buyers", data_dir)
    estimated = {
        row[:2]: row[2]
        for row in estimates.approx_distinct_buyers(spark, data_dir).collect()
    }
    assert estimated == approx_estimate({row[:2]: row[2] for row in exact.fetchall()})


def test_feed_profile(spark, data_dir):
    profile = estimates.approx_feed_profile(spark, data_dir).collect()
    exact = sorted(run_baseline_query("exact_feed_profile", data_dir).fetchall())
    assert sorted(map(tuple, profile)) == [
        (*row[:-1], approx_estimate(row[-1])) for row in exact
    ]


def test_profile_counts_empty_strings_but_not_nulls(spark):
    rows = [
        make_extra_info(1, "2023-01-01", name, purchase_partition=None)
        for name in ("", " ", "a", None)
    ]
    profile = profile_columns(make_df(spark, EXTRA_INFO, *rows), "any").collect()
    distinct_counts = {row.column_name: row.distinct_count for row in profile}
    assert (distinct_counts["subsidiary"], distinct_counts["purchase_partition"]) == (
        3,
        0,
    )


def test_value_quantiles(spark, data_dir):
    exact = dict(run_baseline_query("monthly_paid_values", data_dir).fetchall())
    estimated = estimates.approx_purchase_value_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in estimated} == {
        month: len(v) for month, v in exact.items()
    }
    for month, count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(exact[month], value) + 1
            max_rank = bisect_right(exact[month], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_quantiles_stay_accurate_when_month_exceeds_sketch_capacity(spark):
    month_df = spark.range(500_000).selectExpr(
        "DATE '2023-01-05' AS release_date",
        "CAST(id AS DECIMAL(18, 2)) AS purchase_total_value",
    )
    quantiles = estimate_value_quantiles(month_df).first()[2:]
    assert quantiles == pytest.approx((250_000, 450_000, 495_000), abs=2500)


def test_quantiles_preserve_decimal_precision_for_large_values(spark):
    value = "9999999999999999.99"
    event = make_purchase(
        1, "2023-01-01", release_date="2023-01-01", purchase_total_value=value
    )
    assert estimate_value_quantiles(
        make_df(spark, PURCHASE, event)
    ).first().p50 == Decimal(value)


def test_frequent_producers_are_detected_despite_long_tail(spark):
    producer_expr = """CASE WHEN id >= 1000000 THEN NULL WHEN id >= 995000 THEN -1
                       WHEN id >= 992600 THEN -2 WHEN id >= 700000 THEN -3
                       WHEN id < 5000 THEN -4 ELSE id END"""
    events_df = spark.range(1_200_000).withColumn("producer_id", expr(producer_expr))
    estimated = dict(estimate_frequent_producers(events_df, min_share=0.005).collect())
    assert estimated == pytest.approx({-1: 5000, -3: 292_600, -4: 5000}, abs=1000)
