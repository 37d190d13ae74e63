"""Tests that evaluate the models against simple baselines on held-out data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from ledgerline.models.anomalies import score_days
from ledgerline.models.forecast import forecast
from ledgerline.models.propensity import PropensityModel, train_and_score
from ledgerline.plans import estimates
from ledgerline.plans.defaults import FORECAST_FROM
from ledgerline.schemas import PRODUCT_ITEM, PURCHASE, SUBSIDIARIES
from ledgerline.sources.store import Store
from ledgerline.sources.tables import Feeds
from tests.support import make_df, collect_sorted_values, run_baseline_query


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.1")


def compute_roc_auc_scores(
    scores_df, held_out_query: str, data_dir: str
) -> tuple[float, float]:
    """Return the model and baseline ROC AUC, asserting that exactly the held-out rows were scored."""
    held_out_pdf = run_baseline_query(held_out_query, data_dir).df()
    scores_pdf = scores_df.toDF("purchase_id", "model").toArrow().to_pandas()
    assert sorted(scores_pdf.purchase_id) == sorted(held_out_pdf.purchase_id)
    assert scores_pdf.model.between(0, 1).all()

    labeled_pdf = pd.merge(held_out_pdf, scores_pdf).dropna(subset="label")
    is_positive = labeled_pdf.label == 1
    mean_ranks = labeled_pdf[["model", "baseline"]].rank()[is_positive].mean()
    return tuple((mean_ranks - (is_positive.sum() + 1) / 2) / (~is_positive).sum())


def test_subsidiary_model_auc_meets_producer_share_baseline(spark, data_dir, tmp_path):
    scores_df = estimates.predict_subsidiary(spark, data_dir, out_dir=str(tmp_path))
    model_auc, baseline_auc = compute_roc_auc_scores(
        scores_df, "held_out_subsidiaries", data_dir
    )
    assert model_auc >= baseline_auc - 0.01 > 0.6
    stored_metrics = Store(spark, str(tmp_path / "subsidiary_model")).properties[
        "quality"
    ]
    assert stored_metrics["area_under_roc"] == pytest.approx(model_auc, abs=0.002)


def test_payment_model_auc_meets_purchase_value_baseline(spark, data_dir):
    scores_df = estimates.predict_payment(spark, data_dir)
    model_auc, baseline_auc = compute_roc_auc_scores(
        scores_df, "held_out_payments", data_dir
    )
    assert model_auc >= baseline_auc - 0.01 > 0.5


def test_scores_ignore_held_out_labels_and_match_after_model_reload(spark, tmp_path):
    labeled_df = spark.range(600, numPartitions=2).selectExpr(
        "id AS purchase_id",
        "nullif(pmod(hash(id), 7L), 0) AS producer_id",
        "CAST(nullif(id - 5, 0) AS DECIMAL(18, 2)) AS purchase_total_value",
        "pmod(hash(id), 7) > pmod(hash(id, 1), 7) AS label",
        "id < 400 AS is_training",
    )
    flipped_df = labeled_df.withColumn("label", col("label") == col("is_training"))

    def collect_held_out_scores(scores_df) -> list:
        return collect_sorted_values(
            scores_df.where("NOT is_training"), "purchase_id", "chance"
        )

    expected = collect_held_out_scores(
        train_and_score(Store(spark, str(tmp_path)), labeled_df, prior_cases=2)
    )
    assert (
        collect_held_out_scores(
            train_and_score(Store(spark, str(tmp_path)), flipped_df, prior_cases=2)
        )
        == expected
    )
    assert (
        collect_held_out_scores(
            PropensityModel.load(Store(spark, str(tmp_path))).score(labeled_df)
        )
        == expected
    )


def test_provisional_gmv_preserves_confirmed_amounts_and_daily_totals(
    spark, awkward_dir
):
    actual = run_baseline_query("actual_daily_gmv", awkward_dir).fetchall()
    report = estimates.provisional_daily_gmv(spark, awkward_dir).collect()
    confirmed = {
        (row.subsidiary, row.gmv_date, row.confirmed) for row in report if row.confirmed
    }
    assert confirmed == {row for row in actual if row[0] in SUBSIDIARIES and row[2]}

    residuals = Counter()
    for _, day, gmv in actual:
        residuals[day] += gmv
    for row in report:
        residuals[row.gmv_date] -= row.confirmed + row.estimated
    assert not any(residuals.values()) and any(row.estimated for row in report)


@pytest.mark.parametrize(
    "first_day", [FORECAST_FROM, date(2022, 11, 1), date(2023, 1, 7)], ids=str
)
def test_forecast_mae_meets_weekday_mean_baseline_within_tolerance(
    spark, data_dir, first_day
):
    sales = run_baseline_query("actual_daily_gmv", data_dir).fetchall()
    actual = {row[:2]: float(row[2]) for row in sales}
    rows = estimates.forecast_daily_gmv(spark, data_dir, first_day=first_day).collect()
    predicted = {row[:2]: row[2] for row in rows}
    assert len(rows) == 56
    for subsidiary in SUBSIDIARIES:
        keys = [
            (subsidiary, first_day + timedelta(days=offset))
            for offset in range(-84, 28)
        ]
        past, future = np.split(np.array([actual.get(key, 0) for key in keys]), [84])
        weekday_means = np.tile(past.reshape(12, 7).mean(axis=0), 4)
        mae = np.abs(future - [predicted[key] for key in keys[84:]]).mean()
        assert mae <= 1.1 * np.abs(future - weekday_means).mean()


def test_forecast_repeats_weekly_pattern_and_ignores_future_data(spark):
    sales_df = spark.range(-900, 30).selectExpr(
        "'nacional' AS subsidiary",
        "DATE '2023-06-05' + CAST(id AS INT) AS release_date",
        "IF(id >= 0, 5000, IF(pmod(id, 7) < 5, 100, 0)) AS purchase_total_value",
    )
    predictions = collect_sorted_values(
        forecast(sales_df, date(2023, 6, 5), horizon_days=7)
    )
    assert [row[2] for row in predictions] == pytest.approx(
        [0] * 7 + [100] * 5 + [0] * 2
    )


def test_forecast_uses_all_prior_years_and_is_non_negative(spark):
    def forecast_first_day(value_expr: str) -> float:
        sales_df = spark.range(-229 * 7, 0).selectExpr(
            "'nacional' AS subsidiary",
            "DATE '2023-06-05' + CAST(id AS INT) AS release_date",
            f"{value_expr} AS purchase_total_value",
        )
        return collect_sorted_values(
            forecast(sales_df, date(2023, 6, 5), horizon_days=7)
        )[7][2]

    # Sales for that week were 10x normal in one of four prior years: (50 + 1300) / (50 + 400) = 3.
    assert forecast_first_day(
        "IF(id BETWEEN -1456 AND -1450, 1000, 100)"
    ) == pytest.approx((100 + 300) / 2)
    assert forecast_first_day("-100") == 0


def test_flags_one_off_spike_but_not_seasonal_peak(spark):
    days_df = spark.range(900).selectExpr(
        "DATE '2021-01-01' + CAST(id AS INT) AS transaction_date"
    )
    is_peak = """transaction_date = DATE '2022-05-11'
                 OR month(transaction_date) = 11 AND day(transaction_date) > 23"""
    extra_info_df = days_df.selectExpr(
        "*",
        "CAST(transaction_date AS TIMESTAMP_NTZ) AS transaction_datetime",
        f"explode(array_repeat('nacional', IF({is_peak}, 300, 100))) AS subsidiary",
    )
    feeds = Feeds(make_df(spark, PURCHASE), make_df(spark, PRODUCT_ITEM), extra_info_df)
    anomalies_df = score_days(feeds, threshold=4.5).where("is_anomaly")
    assert collect_sorted_values(anomalies_df, "transaction_date") == [("2022-05-11",)]


def test_flags_injected_anomalies_without_false_positives(spark):
    extra_info_df = (
        spark.range(30_000)
        .selectExpr(
            "id", "pmod(hash(id), 150) AS day", "pmod(hash(id, 1), 100) AS dice"
        )
        .where("day != 100 AND (day != 120 OR dice % 4 = 0)")
        .selectExpr(
            """CASE WHEN dice < IF(day = 80, 35, 5) THEN NULL
                    WHEN dice < 70 THEN 'nacional' ELSE 'internacional' END AS subsidiary""",
            "DATE '2023-01-01' + day AS transaction_date",
            "CAST(DATE '2023-01-01' + day AS TIMESTAMP_NTZ) AS transaction_datetime",
        )
    )
    feeds = Feeds(make_df(spark, PURCHASE), make_df(spark, PRODUCT_ITEM), extra_info_df)
    daily_scores = score_days(feeds, threshold=4.5).collect()
    assert len(daily_scores) == 150
    anomalies = {
        (row.transaction_date - date(2023, 1, 1)).days: row.metric
        for row in daily_scores
        if row.is_anomaly
    }
    assert anomalies == {80: "subsidiary null", 100: "volume", 120: "volume"}
