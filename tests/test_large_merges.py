"""Tests that large incremental merges avoid shuffling or modifying unaffected purchases."""

import re
from datetime import date

import pytest

from ledgerline.history.news import list_feed_files, find_affected_purchases
from ledgerline.history.state import purchase_states
from ledgerline.history.table import HistoryTable
from ledgerline.operators.key_set import KeySet
from ledgerline.plans.expected import load_expected_sql
from ledgerline.plans.streams import stream_gmv_history
from ledgerline.schemas import EXTRA_INFO, PRODUCT_ITEM, PURCHASE
from ledgerline.sources.tables import Feeds
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_equals_sql,
    get_executed_plan,
    make_extra_info,
    make_item,
    plans_run,
    make_purchase,
    make_session,
    collect_sorted_values,
    write_tables,
)

DAYS = [date(2023, 1, day) for day in (1, 2, 3)]


def create_feeds_with_two_corrections(spark, data_dir) -> Feeds:
    purchases = [make_purchase(purchase_id, str(DAYS[0])) for purchase_id in (1, 2, 3)]
    purchases += [make_purchase(2, str(day), buyer_id=day.day) for day in DAYS[1:]]
    return Feeds.read(
        make_session(spark, LARGE_DATA_SETTINGS),
        write_tables(data_dir, {PURCHASE: purchases}),
    )


def build_history(feeds: Feeds, base_dir, run_dates) -> HistoryTable:
    history = HistoryTable(feeds.purchases.sparkSession, str(base_dir / "out"))
    for run_date in run_dates:
        history.merge_feeds(feeds, run_date)
    return history


def test_finds_affected_purchases_above_broadcast_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerline.operators.key_set.MAX_BROADCAST_IDS", 0)
    feeds = create_feeds_with_two_corrections(spark, tmp_path)
    events, _ = find_affected_purchases(
        feeds, list_feed_files(feeds), list_feed_files(feeds), DAYS[0]
    )
    assert collect_sorted_values(events.purchases, "purchase_id", "buyer_id") == [
        (2, 1),
        (2, 2),
        (2, 3),
    ]


def test_read_does_not_shuffle_unchanged_versions(spark, tmp_path):
    history = build_history(
        create_feeds_with_two_corrections(spark, tmp_path), tmp_path, DAYS[:2]
    )
    assert "SortMergeJoin" not in get_executed_plan(history.read())


def test_incremental_run_computes_each_key_set_once(spark, tmp_path):
    feeds = create_feeds_with_two_corrections(spark, tmp_path)
    history = build_history(feeds, tmp_path, DAYS[:1])
    with plans_run(spark, tmp_path) as plans:
        history.merge_feeds(feeds, DAYS[1])
    # One scan each to find the affected purchases, list their items and compute their states.
    assert (
        sum("Scan parquet" in plan and "/purchase.parquet" in plan for plan in plans)
        == 3
    )
    # One key set each for changed items, purchased items, affected purchases and purchases with new versions.
    assert sum("bit_or" in plan for plan in plans) == 4


def test_incremental_run_salts_skewed_item_and_preserves_edge_case_rows(
    spark, tmp_path
):
    first_day, second_day, _ = map(str, DAYS)
    null_item_purchase = make_purchase(
        -1, second_day, prod_item_id=None, purchase_status=None
    )
    tables = {
        PURCHASE: [
            *(make_purchase(purchase_id, first_day) for purchase_id in range(20)),
            null_item_purchase,
            null_item_purchase,
        ],
        PRODUCT_ITEM: [
            make_item(1, second_day),
            make_item(1, second_day, prod_item_partition=None, product_id=2),
        ],
        EXTRA_INFO: [
            make_extra_info(1, second_day, ""),
            make_extra_info(2, second_day, purchase_partition=None),
        ],
    }
    session = make_session(spark, LARGE_DATA_SETTINGS)
    feeds = Feeds.read(session, write_tables(tmp_path, tables))
    history = build_history(feeds, tmp_path, DAYS[:1])
    with plans_run(spark, tmp_path) as plans:
        history.merge_feeds(feeds, DAYS[1])
    assert any(re.search(r"keys \[3\]: \[prod_item_id.*_salt", plan) for plan in plans)

    history.merge_feeds(feeds, DAYS[2])
    expected_history = HistoryTable(session, str(tmp_path / "whole"))
    for day in DAYS:
        expected_history.merge(purchase_states(feeds.booked_by(day)), day)
    assert collect_sorted_values(history.read()) == collect_sorted_values(
        expected_history.read()
    )
    assert history.read().count() == 41


@pytest.mark.parametrize("keep_as", [None, "wanted"])
@pytest.mark.parametrize("broadcast_ids", [1000, 0], ids=["own_slots", "shared_slots"])
def test_key_set_filters_sparse_ids_exactly(spark, monkeypatch, broadcast_ids, keep_as):
    monkeypatch.setattr("ledgerline.operators.key_set.MAX_BROADCAST_IDS", broadcast_ids)
    monkeypatch.setattr("ledgerline.operators.key_set.SHARED_SLOTS", 2)
    df = spark.range(-150, 150).selectExpr("nullif(id, 1) * 4096 AS id")
    matched_df = df.filter("id % 3 = 0")
    unmatched_df = df.filter("id IS NULL OR id % 3 != 0")
    key_set = KeySet(matched_df.union(matched_df), keep_as)
    assert collect_sorted_values(key_set.pick(df)) == collect_sorted_values(matched_df)
    assert collect_sorted_values(key_set.drop(df)) == collect_sorted_values(
        unmatched_df
    )
    assert (
        set(collect_sorted_values(matched_df))
        <= set(collect_sorted_values(key_set.narrow(df)))
        < set(collect_sorted_values(df))
    )


def test_slot_collisions_preserve_versions_of_unaffected_purchases(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("ledgerline.operators.key_set.MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr("ledgerline.operators.key_set.SHARED_SLOTS", 1)
    versions = stream_gmv_history(spark, awkward_dir).toArrow()
    assert_equals_sql(versions, load_expected_sql("stream_gmv_history"), awkward_dir)


def test_read_after_bulk_merge_requires_no_exchange(spark, tmp_path, monkeypatch):
    feeds = create_feeds_with_two_corrections(spark, tmp_path)
    history = build_history(feeds, tmp_path, DAYS[:2])
    monkeypatch.setattr("ledgerline.history.table.MIN_BULK_BYTES", 0)
    for _ in range(2):
        history.merge_feeds(feeds, DAYS[2])
        assert "Exchange" not in get_executed_plan(history.read())
        assert collect_sorted_values(
            history.read(), "purchase_id", "valid_from", "valid_to", "buyer_id"
        ) == [
            (1, "2023-01-01", None, 1),
            (2, "2023-01-01", "2023-01-02", 1),
            (2, "2023-01-02", "2023-01-03", 2),
            (2, "2023-01-03", None, 3),
            (3, "2023-01-01", None, 1),
        ]


@pytest.mark.parametrize(
    ("ids", "ranges"),
    [("id * 1000", 1), ("id * 1000 + id % 2 * 1000000000", 2)],
    ids=["evenly_spread", "two_clusters"],
)
def test_pushdown_ranges_split_only_on_wide_id_gaps(spark, tmp_path, ids, ranges):
    session = make_session(spark, {"spark.sql.maxMetadataStringLength": "9999"})
    feeds = Feeds.read(
        session, write_tables(tmp_path, {PURCHASE: [make_purchase(0, "2023-01-01")]})
    )
    key_set = KeySet(session.range(100).selectExpr(f"{ids} AS purchase_id"))
    matched_df = key_set.pick(feeds.purchases)
    assert (
        get_executed_plan(matched_df).count("GreaterThanOrEqual(purchase_id") == ranges
    )
    assert collect_sorted_values(matched_df, "purchase_id") == [(0,)]
