"""Tests for the daily job's quality checks, retries and restart behavior."""

from datetime import date, timedelta
from unittest.mock import Mock

import pytest

from ledgerline.history.daily_job import DailyJob, RetryPolicy
from ledgerline.schemas import PURCHASE, QUALITY_RULE
from tests.support import make_purchase, make_rule, collect_sorted_values, write_tables

NO_DELAY_RETRY_POLICY = RetryPolicy(delay=timedelta())
DAYS = [date(2023, 1, day) for day in (1, 2, 3, 4)]


def make_daily_job(spark, tmp_path, *rules) -> DailyJob:
    purchases = [make_purchase(1, str(day), buyer_id=day.day) for day in DAYS]
    data_dir = write_tables(
        tmp_path / "data", {PURCHASE: purchases, QUALITY_RULE: rules}
    )
    return DailyJob(spark, data_dir, str(tmp_path / "out"))


def test_feed_validation_reports_all_failing_tables_and_blocks_merge(spark, tmp_path):
    job = make_daily_job(
        spark,
        tmp_path,
        make_rule(1, "purchase", "not_null", "release_date"),
        make_rule(2, "product_item", "not_null", "product_id"),
        make_rule(3, "purchase_extra_info", "row_count", min_value="1"),
    )
    report = job.run(DAYS)
    assert [failure.tables for failure in report.failures] == [
        ["purchase", "purchase_extra_info"]
    ]
    assert not report.merged and not job.history.exists()
    rule_results = collect_sorted_values(job.results.read(), "rule_id", "success")
    assert rule_results == [(1, False), (2, True), (3, False)]


def test_history_validation_failure_is_reported_without_rollback(spark, tmp_path):
    job = make_daily_job(
        spark, tmp_path, make_rule(1, "gmv_hist", "not_null", "subsidiary")
    )
    report = job.run(DAYS[:1])
    assert [failure.tables for failure in report.failures] == [["gmv_hist"]]
    assert job.history.read().count() == 1


def test_failed_task_is_retried_twice():
    assert (
        NO_DELAY_RETRY_POLICY.run(Mock(side_effect=[OSError, OSError, "done"]))
        == "done"
    )
    failing_task = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        NO_DELAY_RETRY_POLICY.run(failing_task)
    assert failing_task.call_count == 3


def test_scheduled_runs_resume_after_interruption(spark, tmp_path):
    interrupted_job = make_daily_job(spark, tmp_path)
    interrupted_job.validate_history = Mock(
        side_effect=[OSError, None, KeyboardInterrupt]
    )
    with pytest.raises(KeyboardInterrupt):
        interrupted_job.run_scheduled(DAYS[1:], NO_DELAY_RETRY_POLICY)

    restarted_job = make_daily_job(spark, tmp_path)
    assert (
        restarted_job.run_scheduled(DAYS[1:], NO_DELAY_RETRY_POLICY).merged == DAYS[1:3]
    )
    assert collect_sorted_values(
        restarted_job.history.read(), "valid_from", "valid_to", "buyer_id"
    ) == [
        ("2023-01-01", "2023-01-02", 1),
        ("2023-01-02", "2023-01-03", 2),
        ("2023-01-03", None, 3),
    ]
