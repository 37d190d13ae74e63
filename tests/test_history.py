"""Tests for history table merges, reruns, rebuilds and recovery from interrupted runs."""

import re
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerline.audits.history import find_integrity_violations
from ledgerline.functions import fingerprint
from ledgerline.history.news import list_feed_files, find_affected_purchases
from ledgerline.history.rebuild import rebuild_history, find_rewritten_versions
from ledgerline.history.repair import repair_history
from ledgerline.history.requests import classify_run_requests
from ledgerline.history.state import purchase_states
from ledgerline.history.table import BackdatedRunError, BrokenHistoryError, HistoryTable
from ledgerline.plans.defaults import MANUAL_RUN_DATES
from ledgerline.reports.time_travel import (
    compute_gmv_as_of_dates,
    get_purchase_versions,
)
from ledgerline.schemas import (
    BUSINESS_COLUMNS,
    EXTRA_INFO,
    HISTORY,
    PRODUCT_ITEM,
    PURCHASE,
    RUN_REQUEST,
    VERSION_COLUMNS,
)
from ledgerline.sources.store import Store
from ledgerline.sources.tables import Feeds, read_table
from tests.support import (
    LARGE_DATA_SETTINGS,
    make_arrow_table,
    make_extra_info,
    make_df,
    make_item,
    make_purchase,
    make_session,
    collect_sorted_values,
    version,
    write_tables,
)

FIRST = date(2023, 1, 1)
SECOND = date(2023, 1, 2)
THIRD = date(2023, 1, 3)


def make_feeds(spark, purchases, items=(), extra_info=()) -> Feeds:
    return Feeds(
        make_df(spark, PURCHASE, *purchases),
        make_df(spark, PRODUCT_ITEM, *items),
        make_df(spark, EXTRA_INFO, *extra_info),
    )


def merge(history: HistoryTable, run_date: date, buyers: dict[int, int]) -> None:
    """Merge purchase states built from a mapping of purchase ID to buyer ID."""
    rows = [
        make_purchase(purchase_id, "2023-01-01", buyer_id=buyer_id)
        for purchase_id, buyer_id in buyers.items()
    ]
    history.merge(make_df(history.spark, HISTORY, *rows), run_date)


def collect_validity_periods(history: HistoryTable) -> list[tuple]:
    return collect_sorted_values(
        history.read(), "purchase_id", "valid_from", "valid_to", "buyer_id"
    )


@pytest.fixture
def history(spark, tmp_path) -> HistoryTable:
    return HistoryTable(spark, str(tmp_path))


def test_purchase_corrected_three_times_has_four_versions(spark, history):
    corrected_fields = {"buyer_id": 160001, "purchase_total_value": "80"}
    events = [
        make_purchase(55, "2023-01-20", buyer_id=15947, purchase_total_value="50"),
        make_purchase(55, "2023-02-05", buyer_id=160001, purchase_total_value="50"),
        make_purchase(55, "2023-04-10", **corrected_fields),
        make_purchase(55, "2023-07-15", **corrected_fields, release_date="2023-03-01"),
    ]
    feeds = make_feeds(spark, events)
    for run_date in MANUAL_RUN_DATES:
        history.merge(purchase_states(feeds.booked_by(run_date)), run_date)
    versions_df = history.read()

    assert collect_sorted_values(get_purchase_versions(versions_df, 55)) == [
        (55, "2023-01-20", "2023-02-05", False, 15947, None, "50.00"),
        (55, "2023-02-05", "2023-04-10", False, 160001, None, "50.00"),
        (55, "2023-04-10", "2023-07-15", False, 160001, None, "80.00"),
        (55, "2023-07-15", None, True, 160001, "2023-03-01", "80.00"),
    ]
    # The payment was not reported until July, so in March the purchase was not part of GMV.
    as_of_dates = {"march": date(2023, 3, 31), "now": None}
    january_gmv_df = compute_gmv_as_of_dates(
        versions_df, (date(2023, 1, 1), date(2023, 1, 31)), as_of_dates
    )
    assert collect_sorted_values(january_gmv_df) == [("march", None), ("now", "80.00")]
    assert (
        versions_df.filter(
            versions_df.row_hash == fingerprint(BUSINESS_COLUMNS)
        ).count()
        == 4
    )
    rebuilt_df = rebuild_history(feeds, MANUAL_RUN_DATES)
    assert collect_sorted_values(rebuilt_df) == collect_sorted_values(
        versions_df, *VERSION_COLUMNS
    )


def test_late_items_subsidiaries_and_item_key_changes_each_open_a_version(spark):
    feeds = make_feeds(
        spark,
        [
            make_purchase(1, "2023-01-01"),
            make_purchase(1, "2023-01-02"),
            make_purchase(1, "2023-01-07", prod_item_id=2),
        ],
        [
            make_item(1, "2023-01-03"),
            make_item(1, "2023-01-09", product_id=9),
            make_item(2, "2022-01-01", product_id=2),
        ],
        [
            make_extra_info(1, "2023-01-05"),
            make_extra_info(1, "2023-01-06", "internacional", purchase_partition=4),
        ],
    )
    rebuilt_df = rebuild_history(feeds)
    assert collect_sorted_values(
        rebuilt_df, "valid_from", "valid_to", "product_id", "subsidiary"
    ) == [
        ("2023-01-01", "2023-01-03", None, None),
        ("2023-01-03", "2023-01-05", 1, None),
        ("2023-01-05", "2023-01-07", 1, "nacional"),
        ("2023-01-07", None, 2, "nacional"),
    ]


@pytest.mark.parametrize("compute", [purchase_states, rebuild_history])
def test_join_key_includes_purchase_partition_to_avoid_skew(spark, capsys, compute):
    extra_info = [
        make_extra_info(1, "2023-01-01", f"firm {n}", purchase_partition=n)
        for n in range(100)
    ]
    purchases = [
        make_purchase(purchase_id, "2023-01-01", purchase_partition=42)
        for purchase_id in (1, 2)
    ]
    states_df = compute(
        make_feeds(
            make_session(spark, LARGE_DATA_SETTINGS), purchases, extra_info=extra_info
        )
    )
    states_df.explain()
    assert re.search(
        r"Join \[purchase_id#\w+, purchase_partition#", capsys.readouterr().out
    )
    assert collect_sorted_values(states_df, "purchase_id", "subsidiary") == [
        (1, "firm 42"),
        (2, None),
    ]


def test_rerun_replaces_changes_from_same_run_date(history):
    merge(history, FIRST, {1: 10, 2: 20, 3: 30})
    merge(history, SECOND, {1: 11, 2: 21, 3: 30})
    with_late_events = {1: 12, 2: 20, 3: 31}
    expected = [
        (1, "2023-01-01", "2023-01-02", 10),
        (1, "2023-01-02", None, 12),
        (2, "2023-01-01", None, 20),
        (3, "2023-01-01", "2023-01-02", 30),
        (3, "2023-01-02", None, 31),
    ]
    for _ in range(2):
        merge(history, SECOND, with_late_events)
        assert collect_validity_periods(history) == expected


def test_last_day_of_rebuilt_history_can_be_rerun(spark, history):
    rebuilt_versions = [
        version(1, "2023-01-01", "2023-01-02"),
        version(1, "2023-01-02", buyer_id=2),
    ]
    history.replace(make_df(spark, HISTORY, *rebuilt_versions))
    merge(history, SECOND, {1: 3})
    assert collect_validity_periods(history) == [
        (1, "2023-01-01", "2023-01-02", 1),
        (1, "2023-01-02", None, 3),
    ]
    merge(history, SECOND, {1: 1})
    assert collect_validity_periods(history) == [(1, "2023-01-01", None, 1)]


def test_rerun_preserves_same_day_versions_missing_from_feeds(history, tmp_path):
    stored_versions = [
        version(1, "2023-01-01", "2023-01-02"),
        version(1, "2023-01-02", buyer_id=2),
    ]
    history.adopt(
        f"{write_tables(tmp_path / 'data', {HISTORY: stored_versions})}/gmv_hist.parquet"
    )
    periods_before = collect_validity_periods(history)
    merge(history, SECOND, {2: 20})
    assert collect_validity_periods(history) == [
        *periods_before,
        (2, "2023-01-02", None, 20),
    ]


def test_backdated_run_is_rejected(history):
    merge(history, SECOND, {1: 10})
    with pytest.raises(BackdatedRunError):
        merge(history, FIRST, {1: 11})
    assert collect_validity_periods(history) == [(1, "2023-01-02", None, 10)]


def test_merge_keeps_existing_files_and_writes_only_changed_versions(spark, history):
    buyers = dict.fromkeys(range(500), 1)
    merge(history, FIRST, buyers)
    for run_date, buyer_id in ((SECOND, 2), (THIRD, 3)):
        files_before = set(history.read().inputFiles())
        merge(history, run_date, buyers | {7: buyer_id})
        files_after = set(history.read().inputFiles())
        written_rows = collect_sorted_values(
            spark.read.parquet(*files_after - files_before), "purchase_id", "buyer_id"
        )
        assert files_before < files_after and written_rows == [
            (7, buyer_id - 1),
            (7, buyer_id),
        ]


def test_compacting_recent_versions_preserves_history(history, monkeypatch):
    monkeypatch.setattr("ledgerline.history.table.MIN_RUNS_PER_FOLD", 2)
    for run_date, buyer_id in ((FIRST, 10), (SECOND, 11), (THIRD, 12), (THIRD, 13)):
        merge(history, run_date, {1: buyer_id, 2: 20})
    assert not Store(history.spark, history.root).paths("recent")
    assert [row[-1] for row in collect_validity_periods(history)] == [10, 11, 13, 20]


def test_incremental_run_recomputes_only_affected_purchases(spark, history, tmp_path):
    feeds_dir = tmp_path / "the feeds"

    def write_feed_files(file_name: str, *rows_per_feed) -> Feeds:
        for feed, rows in zip((PURCHASE, PRODUCT_ITEM, EXTRA_INFO), rows_per_feed):
            (feeds_dir / f"{feed.name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(feed, rows),
                feeds_dir / f"{feed.name}.parquet" / file_name,
            )
        return Feeds.read(spark, str(feeds_dir))

    purchases = [
        make_purchase(purchase_id, "2023-01-01", prod_item_id=purchase_id)
        for purchase_id in range(1, 7)
    ]
    purchases.append(make_purchase(1, "2023-01-02", buyer_id=2))
    initial_feeds = write_feed_files(
        "first",
        purchases,
        [make_item(2, "2023-01-02")],
        [make_extra_info(6, "2023-01-09")],
    )
    history.merge_feeds(initial_feeds, FIRST)
    late_purchase = make_purchase(3, "2023-01-01 09:00", buyer_id=3)
    feeds = write_feed_files(
        "late[1]",
        [late_purchase],
        [make_item(4, "2020-01-01")],
        [make_extra_info(5, "2020-01-01")],
    )

    events, _ = find_affected_purchases(
        feeds.booked_by(SECOND),
        list_feed_files(feeds),
        list_feed_files(initial_feeds),
        FIRST,
    )
    assert set(collect_sorted_values(events.purchases, "purchase_id")) == set(
        zip(range(1, 6))
    )
    for _ in range(2):
        history.merge_feeds(feeds, SECOND)
        assert [
            row[0] for row in collect_validity_periods(history) if row[1] == str(SECOND)
        ] == [1, 2, 3, 4, 5]

    # Overwriting a file in place deletes an event without any new row to signal the change.
    history.merge_feeds(write_feed_files("late[1]", []), THIRD)
    assert [
        row[0] for row in collect_validity_periods(history) if row[1] == str(THIRD)
    ] == [3]


def test_rollback_archives_reverted_versions_and_allows_reruns(history):
    for run_date, buyers in (
        (FIRST, {1: 10}),
        (SECOND, {1: 11}),
        (THIRD, {1: 12, 2: 20}),
    ):
        merge(history, run_date, buyers)
    periods_before = collect_validity_periods(history)
    for _ in range(2):
        history.roll_back(FIRST)
        assert collect_validity_periods(history) == [(1, "2023-01-01", None, 10)]
    merge(history, SECOND, {1: 15})
    assert collect_validity_periods(history) == [
        (1, "2023-01-01", "2023-01-02", 10),
        (1, "2023-01-02", None, 15),
    ]
    reverted_periods = collect_sorted_values(
        history.undone(), "purchase_id", "valid_from", "valid_to", "buyer_id"
    )
    assert reverted_periods == periods_before


def test_deleting_stale_folders_does_not_affect_reads_or_reruns(history):
    for run_date, buyer_id in ((FIRST, 10), (SECOND, 11), (THIRD, 12), (THIRD, 13)):
        merge(history, run_date, {1: buyer_id, 2: 20})
    stale_folders = history.stale_folders()
    assert len(stale_folders) == 2
    for folder in stale_folders:
        shutil.rmtree(folder.removeprefix("file:"))

    merge(history, THIRD, {1: 14})
    assert [row[-1] for row in collect_validity_periods(history)] == [10, 11, 14, 20]


def test_failed_commit_leaves_history_unchanged(history, monkeypatch):
    merge(history, FIRST, {1: 10})
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Store, "commit")
        merge(history, SECOND, {1: 11})
    assert collect_validity_periods(history) == [(1, "2023-01-01", None, 10)]
    assert history.last_run() == FIRST

    merge(history, SECOND, {1: 11})
    assert collect_validity_periods(history) == [
        (1, "2023-01-01", "2023-01-02", 10),
        (1, "2023-01-02", None, 11),
    ]


def test_merge_extends_imported_history_without_modifying_source_file(
    history, tmp_path
):
    duplicate_current_versions = [
        version(1, "2022-01-01"),
        version(1, "2022-06-01", buyer_id=2),
    ]
    stored_versions = [*duplicate_current_versions, version(2, "2022-01-01")]
    source_path = (
        Path(write_tables(tmp_path / "data", {HISTORY: stored_versions}))
        / "gmv_hist.parquet"
    )
    original_bytes = source_path.read_bytes()
    history.adopt(str(source_path))
    assert history.last_run() == date(2022, 6, 1)

    merge(history, FIRST, {1: 2})
    history.adopt(str(source_path))
    assert collect_validity_periods(history) == [
        (1, "2022-01-01", "2023-01-01", 1),
        (1, "2022-06-01", "2023-01-01", 2),
        (1, "2023-01-01", None, 2),
        (2, "2022-01-01", None, 1),
    ]
    assert source_path.read_bytes() == original_bytes


@pytest.mark.parametrize(
    "broken",
    [
        [version(1, "2023-01-01", "2023-01-01"), version(1, "2023-01-01")],
        [version(1, "2023-01-01"), version(1, "2023-01-02")],
        [version(1, "2023-01-01", "2023-01-02")],
    ],
    ids=["repeated_start", "two_current", "none_current"],
)
def test_invalid_history_is_not_published(spark, history, broken):
    with pytest.raises(BrokenHistoryError):
        history.replace(make_df(spark, HISTORY, *broken))
    assert not history.exists()


def test_detects_rewritten_closed_versions(spark):
    unchanged_version = version(1, "2023-01-01", "2023-01-02")
    closed_version = version(2, "2023-01-01", "2023-01-02")
    old_df = make_df(
        spark, HISTORY, unchanged_version, closed_version, version(3, "2023-01-01")
    )
    new_df = make_df(
        spark, HISTORY, unchanged_version, closed_version | {"buyer_id": None}
    )
    assert collect_sorted_values(
        find_rewritten_versions(old_df, new_df), "purchase_id"
    ) == [(2,)]


def test_repair_restores_integrity_and_is_idempotent(spark, history, awkward_dir):
    history.replace(repair_history(read_table(spark, awkward_dir, HISTORY)))
    repaired_df = history.read()
    assert find_integrity_violations(repaired_df).isEmpty()
    assert collect_sorted_values(repair_history(repaired_df)) == collect_sorted_values(
        repaired_df, *VERSION_COLUMNS
    )


def test_requests_are_classified_as_run_repeated_or_refused(spark):
    cases = [
        (9, "2023-01-02 06:00", None, "run"),
        (2, "2023-01-02 06:05", "2023-01-01", "repeated"),
        (3, "2023-01-05 06:00", "2023-01-04", "run"),
        (4, "2023-01-05 06:00", "2023-01-03", "refused"),
        (5, "2023-01-05 09:00", "2023-01-01", "refused"),
        (6, "2023-01-05 23:59", None, "repeated"),
        (1, "2023-01-06 00:00", None, "run"),
    ]
    requests = [
        {"request_id": request_id, "requested_at": ts, "ref_date": day}
        for request_id, ts, day, _ in cases
    ]
    outcomes_df = classify_run_requests(make_df(spark, RUN_REQUEST, *requests))
    assert dict(collect_sorted_values(outcomes_df, "request_id", "outcome")) == {
        row[0]: row[-1] for row in cases
    }
