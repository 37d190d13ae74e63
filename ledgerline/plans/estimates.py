"""Approximate aggregations, predictions and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerline.history.state import read_latest_with_subsidiary
from ledgerline.models.anomalies import score_days
from ledgerline.models.cases import build_payment_examples, build_subsidiary_examples
from ledgerline.models.forecast import forecast
from ledgerline.models.propensity import train_and_score
from ledgerline.operators.frames import union_all
from ledgerline.plans import defaults
from ledgerline.reports import estimates
from ledgerline.reports.gmv import estimate_subsidiary_split
from ledgerline.schemas import PAYMENT_COLUMNS, PURCHASE
from ledgerline.sources.store import open_output_store
from ledgerline.sources.tables import Feeds, read_latest, read_table

# Producers differ widely in where they sell, so smooth only lightly toward the global rate.
_SUBSIDIARY_PRIOR_CASES = 2
# Payment depends mostly on purchase value, so smooth each producer's rate with a strong prior.
_PAYMENT_PRIOR_CASES = 30


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct paying buyers per month, per year and overall."""
    return estimates.estimate_distinct_buyers(read_table(spark, data_dir, PURCHASE))


def approx_purchase_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of paid purchase values per month."""
    return estimates.estimate_value_quantiles(
        read_latest(spark, data_dir, PURCHASE, PAYMENT_COLUMNS)
    )


def approx_heavy_producers(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Return the most frequent producers in the purchase feed, with estimated event counts."""
    return estimates.estimate_frequent_producers(
        read_table(spark, data_dir, PURCHASE), min_share
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column (row, null and approximate distinct counts) for rule tuning."""
    feeds = Feeds.read(spark, data_dir)
    return union_all(
        estimates.profile_columns(events, feed.name) for feed, events in feeds
    )


def predict_subsidiary(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = defaults.TRAIN_BEFORE,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict how likely a purchase is international, to split GMV before subsidiaries arrive."""
    store = open_output_store(spark, out_dir, "subsidiary_model")
    columns = ["order_date", "producer_id", "purchase_total_value"]
    examples = build_subsidiary_examples(
        read_latest_with_subsidiary(spark, data_dir, columns), train_before
    )
    scored = train_and_score(store, examples, _SUBSIDIARY_PRIOR_CASES).filter(
        "NOT is_training"
    )
    return scored.select("purchase_id", scored.chance.alias("p_internacional"))


def provisional_daily_gmv(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = defaults.TRAIN_BEFORE,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate daily GMV per subsidiary, allocating unassigned GMV by predicted probability."""
    store = open_output_store(spark, out_dir, "subsidiary_model")
    columns = ["order_date", "producer_id", *PAYMENT_COLUMNS]
    examples = build_subsidiary_examples(
        read_latest_with_subsidiary(spark, data_dir, columns), train_before
    )
    return estimate_subsidiary_split(
        train_and_score(store, examples, _SUBSIDIARY_PRIOR_CASES)
    )


def predict_payment(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = defaults.TRAIN_BEFORE,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a newly started purchase will be paid, to anticipate GMV."""
    store = open_output_store(spark, out_dir, "payment_model")
    examples = build_payment_examples(
        read_table(spark, data_dir, PURCHASE), train_before
    )
    scored = train_and_score(store, examples, _PAYMENT_PRIOR_CASES).filter(
        "NOT is_training"
    )
    return scored.select("purchase_id", scored.chance.alias("p_paid"))


def forecast_daily_gmv(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FORECAST_FROM,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily GMV per subsidiary for `horizon_days` days starting at `first_day`."""
    purchases = read_latest_with_subsidiary(spark, data_dir, PAYMENT_COLUMNS)
    return forecast(purchases, first_day, horizon_days)


def feed_anomaly_detection(
    spark: SparkSession, data_dir: str, *, threshold: float = 4.5
) -> DataFrame:
    """Score each feed by transaction date, flagging anomalous volume, nulls or value mix."""
    return score_days(Feeds.read(spark, data_dir), threshold)
