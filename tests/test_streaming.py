"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerline.ingest.loads import QUARANTINE
from ledgerline.plans import streams
from ledgerline.plans.expected import load_expected_sql
from ledgerline.schemas import (
    EXTRA_INFO,
    FEEDS,
    PRODUCT_ITEM,
    PRODUCT_ITEM_LINES,
    PURCHASE,
)
from ledgerline.sources.store import Store
from ledgerline.streaming.alerts import MissingSubsidiaryAlerts
from ledgerline.streaming.daily_gmv import LiveDailyGmv
from ledgerline.streaming.history import StreamedHistory
from ledgerline.streaming.job import StreamJob
from ledgerline.streaming.quality import SubsidiaryQuality
from ledgerline.streaming.states import (
    DistinctPurchaseEvents,
    ItemStatesFromCsv,
    PurchaseStates,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_equals_sql,
    make_extra_info,
    make_df,
    make_item,
    make_landed_lines,
    plans_run,
    make_purchase,
    collect_sorted_values,
)


def create_stream_job(
    base_dir: Path, spark, job_class: type[StreamJob], *job_args
) -> StreamJob:
    return job_class(spark, str(base_dir / "landing"), str(base_dir / "out"), *job_args)


def write_landing_file(job: StreamJob, table, *rows) -> None:
    landing_dir = Path(job.landing.uri.removeprefix("file:")) / table.name
    pq.write_table(
        make_arrow_table(table, rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )


def inject_commit_failure(job: StreamJob, monkeypatch, *, after_commit: bool) -> None:
    """Fail the job at its first commit so Spark replays the uncheckpointed batch on restart."""
    original_commit = Store.commit

    def fail_on_commit(store, **properties):
        if after_commit:
            original_commit(store, **properties)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(Store, "commit", fail_on_commit)
        job.catch_up()


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (PurchaseStates, "stream_purchase_state"),
        (DistinctPurchaseEvents, "stream_dedup_purchase_events"),
        (LiveDailyGmv, "stream_daily_gmv"),
        (MissingSubsidiaryAlerts, "stream_missing_subsidiary_alerts"),
        (SubsidiaryQuality, "stream_subsidiary_quality"),
    ],
)
def test_stream_matches_batch_with_out_of_order_events_and_restarts(
    spark, tmp_path, monkeypatch, awkward_dir, kind, name
):
    tables = {
        table: Random(6).sample(rows, len(rows))
        for table, rows in generate_edge_case_tables().items()
    }
    for batch_index in range(2):
        job = create_stream_job(tmp_path, spark, kind)
        for table in job.inputs:
            write_landing_file(job, table, *tables[table][batch_index::2])
        inject_commit_failure(job, monkeypatch, after_commit=batch_index == 0)
    job.catch_up()
    assert_equals_sql(job.result().toArrow(), load_expected_sql(name), awkward_dir)


def test_live_gmv_reassigns_amounts_and_drops_empty_groups(spark, tmp_path):
    job = create_stream_job(tmp_path, spark, LiveDailyGmv)
    write_landing_file(
        job, PURCHASE, make_purchase(1, "2023-01-01", release_date="2023-01-01")
    )
    job.catch_up()
    assert collect_sorted_values(job.result()) == [("2023-01-01", None, "10.00", 1)]
    write_landing_file(job, EXTRA_INFO, make_extra_info(1, "2023-01-03"))
    job.catch_up()
    assert collect_sorted_values(job.result()) == [
        ("2023-01-01", "nacional", "10.00", 1)
    ]
    null_value_purchase = make_purchase(
        1, "2023-01-04", release_date="2023-01-01", purchase_total_value=None
    )
    write_landing_file(job, PURCHASE, null_value_purchase)
    job.catch_up()
    assert collect_sorted_values(job.result()) == [("2023-01-01", "nacional", None, 1)]


def test_alert_fires_after_seven_days_and_is_retracted_by_late_event(spark, tmp_path):
    job = create_stream_job(tmp_path, spark, MissingSubsidiaryAlerts)
    initial_purchases = [make_purchase(1, "2023-01-01"), make_purchase(2, "2023-01-01")]
    write_landing_file(
        job, PURCHASE, *initial_purchases, make_purchase(3, "2023-01-08")
    )
    job.catch_up()
    assert job.result().isEmpty()
    write_landing_file(job, PURCHASE, make_purchase(4, "2023-01-08 00:00:00.000001"))
    job.catch_up()
    assert collect_sorted_values(job.result(), "purchase_id") == [(1,), (2,)]
    write_landing_file(
        job,
        EXTRA_INFO,
        make_extra_info(1, "2023-01-08"),
        make_extra_info(2, "2023-01-08 00:00:00.000001"),
    )
    job.catch_up()
    assert collect_sorted_values(job.result(), "purchase_id") == [(2,)]


def test_replayed_batch_does_not_duplicate_quarantined_lines(
    spark, tmp_path, monkeypatch
):
    job = create_stream_job(tmp_path, spark, ItemStatesFromCsv)
    # Synthetic input: a newer event, a malformed line, then an older event for the same item.
    first_batch_lines = make_landed_lines(
        "a.csv", "1,0,7,1,10,2023-01-02T00:00:00,2023-01-02", "export failed"
    )
    write_landing_file(job, PRODUCT_ITEM_LINES, *first_batch_lines)
    inject_commit_failure(job, monkeypatch, after_commit=True)
    write_landing_file(
        job,
        PRODUCT_ITEM_LINES,
        *make_landed_lines("b.csv", "1,0,8,1,10,2023-01-01T00:00:00,2023-01-03"),
    )
    job.catch_up()
    assert collect_sorted_values(job.result(), "prod_item_id", "product_id") == [(1, 7)]
    assert collect_sorted_values(job.open_store().read(QUARANTINE), "line") == [
        ("export failed",)
    ]


def test_date_is_merged_after_all_feed_watermarks_pass_it(spark, tmp_path, monkeypatch):
    job = create_stream_job(
        tmp_path, spark, StreamedHistory, [date(2023, 1, 1), date(2023, 1, 2)]
    )
    write_landing_file(
        job,
        PURCHASE,
        make_purchase(1, "2023-01-01"),
        make_purchase(1, "2023-01-02", buyer_id=2),
    )
    write_landing_file(job, PRODUCT_ITEM, make_item(9, "2023-01-02"))
    job.catch_up()
    assert job.result().isEmpty()

    write_landing_file(
        job,
        EXTRA_INFO,
        make_extra_info(1, "2023-01-01"),
        make_extra_info(9, "2023-01-02"),
    )
    inject_commit_failure(job, monkeypatch, after_commit=True)
    job.catch_up()
    columns = ("valid_from", "valid_to", "buyer_id", "subsidiary")
    assert collect_sorted_values(job.result(), *columns) == [
        ("2023-01-01", None, 1, "nacional")
    ]

    late_event = make_purchase(1, "2023-01-01 23:00", buyer_id=3)
    write_landing_file(job, PURCHASE, late_event)
    job.catch_up()
    job.close()
    assert collect_sorted_values(job.result(), *columns) == [
        ("2023-01-01", "2023-01-02", 3, "nacional"),
        ("2023-01-02", None, 2, "nacional"),
    ]


def test_history_stream_writes_batch_in_single_pass_without_sorting(spark, tmp_path):
    job = create_stream_job(tmp_path, spark, StreamedHistory, [])
    null_item_purchase = make_purchase(
        1, "2023-01-03", prod_item_id=None, purchase_status=None
    )
    rows_by_feed = {
        PURCHASE: [
            null_item_purchase,
            null_item_purchase,
            make_purchase(None, "2023-01-01", purchase_status=""),
        ],
        PRODUCT_ITEM: [],
        EXTRA_INFO: [make_extra_info(1, "2023-01-02", None, purchase_partition=None)],
    }
    for feed, rows in rows_by_feed.items():
        write_landing_file(job, feed, *rows)
    with plans_run(spark, tmp_path) as plans:
        query = job.start()
        query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 4
    assert plans and not any("Sort" in plan for plan in plans)

    store = job.open_store()
    for feed, rows in rows_by_feed.items():
        assert collect_sorted_values(store.read(feed)) == collect_sorted_values(
            make_df(spark, feed, *rows)
        )
    assert [*store.properties["reached"].values()] == [
        "2023-01-03",
        str(date.min),
        "2023-01-02",
    ]


def test_empty_batch_does_not_advance_history_stream(spark, tmp_path):
    job = create_stream_job(tmp_path, spark, StreamedHistory, [date(2023, 1, 1)])
    write_landing_file(job, PURCHASE)
    job.catch_up()
    assert not any(job.open_store().paths(feed.name) for feed in FEEDS)
    assert job.history.last_run() is None


def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, tmp_path, awkward_dir
):
    for _ in range(2):
        windows_df = streams.stream_subsidiary_quality(
            spark, awkward_dir, out_dir=str(tmp_path)
        )
    assert_equals_sql(
        windows_df.toArrow(),
        load_expected_sql("stream_subsidiary_quality"),
        awkward_dir,
    )
    assert Store(spark, str(tmp_path / "tables")).version == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
