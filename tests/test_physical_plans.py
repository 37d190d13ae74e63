"""Check physical plans for performance problems that timings on small data would not reveal."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import (
    audits,
    feed_jobs,
    revenue,
    snapshots,
    time_travel,
    validation,
)
from tests.support import LARGE_DATA_SETTINGS, make_session


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""
    default_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }

    def explain(query, settings=None) -> str:
        query(
            make_session(spark, default_settings | (settings or {})), awkward_dir
        ).explain()
        return capsys.readouterr().out

    return explain


def test_snapshot_pushes_down_date_filter_and_limits_groups_before_shuffle(plan_of):
    after_shuffle, before_shuffle = plan_of(snapshots.purchase_snapshot).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle
    assert "LessThanOrEqual(transaction_date,2023-07-15)" in before_shuffle


def test_merge_scans_each_table_once(plan_of):
    assert plan_of(snapshots.merge_actions).count("FileScan") == 4


def test_subsidiary_join_does_not_reshuffle_purchases(plan_of):
    join_plan = plan_of(revenue.net_gmv_after_refunds).split("SortMergeJoin")[1]
    purchase_side = join_plan[: join_plan.index("FileScan")]
    assert purchase_side.count("Exchange") == 1


def test_reports_prune_unused_columns(plan_of):
    def get_scanned_columns(query) -> set[str]:
        return set(
            re.findall(
                r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_of(query))[1]
            )
        )

    required_columns = {
        "purchase_id",
        "subsidiary",
        "release_date",
        "purchase_total_value",
        "is_current",
    }
    assert get_scanned_columns(revenue.daily_gmv_by_subsidiary) == required_columns
    assert "purchase_status" not in get_scanned_columns(
        audits.release_delay_distribution
    )


def test_time_travel_filters_are_pushed_down(plan_of):
    assert "LessThanOrEqual(valid_from,2023-03-31)" in plan_of(
        time_travel.history_as_of
    )
    assert "EqualTo(purchase_id,55)" in plan_of(time_travel.purchase_version_trail)


def test_top_producers_query_avoids_global_sort(plan_of):
    plan = plan_of(revenue.top_producers_latest_state)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_validation_rules_share_one_scan_per_table(plan_of):
    assert plan_of(validation.validation_by_booking_day).count("FileScan") == 3


@pytest.mark.parametrize(
    "query",
    [
        snapshots.enriched_purchase_state,
        revenue.top_products_latest_state,
        audits.enrichment_arrival_lag,
    ],
)
def test_item_joins_are_salted_only_when_keys_are_hot(plan_of, query):
    assert "_salt" not in plan_of(query) and "Broadcast" not in plan_of(query)
    assert re.search(
        r"SortMergeJoin \[prod_item_id[^\]]*_salt", plan_of(query, LARGE_DATA_SETTINGS)
    )


def test_compacted_feed_is_clustered_by_transaction_date(spark, awkward_dir):
    session = make_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    grouped_by_file = feed_jobs.purchase_event_compaction(session, awkward_dir).groupBy(
        "_metadata.file_name"
    )
    date_ranges = grouped_by_file.agg(
        F.min("transaction_date"), F.max("transaction_date")
    ).collect()
    sorted_ranges = sorted(row[1:] for row in date_ranges)
    assert len(sorted_ranges) > 1 and all(
        a[1] <= b[0] for a, b in pairwise(sorted_ranges)
    )
