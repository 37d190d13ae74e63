"""Detects anomalous booking days in each feed.

Each feed is aggregated into daily metrics: volume, the null rate of each attribute, the late event
rate, and the distribution of statuses, subsidiaries and amounts. Each metric is compared with its
median over the previous eight weeks; volume is compared with the same weekday only. The deviation
is measured in standard errors for that day's row count, which avoids false positives on low-volume
days, and is then scaled by the metric's typical variation, which avoids them on very large feeds.
To allow for yearly seasonality, a metric may also deviate from its median as much as it did around
the same date in other years.

The first aggregation leaves one row per metric and calendar day, which bounds all window sizes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    month,
    percentile,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from ledgerline.functions import booking_delay
from ledgerline.operators.calendar import fill_missing_days
from ledgerline.operators.frames import union_all
from ledgerline.schemas import MONEY, STATUSES, SUBSIDIARIES, Table
from ledgerline.sources.tables import Feeds

VOLUME = "volume"

_BASELINE_DAYS = 56
# The minimum number of prior observations required to score a metric.
_MIN_BASELINE = 4
# A seasonal peak may shift by this many days in either direction from one year to the next.
_SEASON_TOLERANCE_DAYS = 3
_KNOWN_VALUES = {"purchase_status": STATUSES, "subsidiary": SUBSIDIARIES}
_AMOUNT_THRESHOLDS = (1, 100, 1000)
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# The offset of Anscombe's variance-stabilising transforms (Biometrika 35, 1948).
_ANSCOMBE = 3 / 8


def score_days(feeds: Feeds, threshold: float) -> DataFrame:
    """Return one row per feed and day in its date range, with that day's most anomalous metric.

    `unusual_metrics` lists all metrics whose score exceeds `threshold`. Days with no rows are also
    scored, as a drop in volume.
    """
    metric_keys = ["table_name", "metric"]
    weekday = when(col("metric") == VOLUME, F.weekday("transaction_date"))
    baseline_window = (
        Window.partitionBy(*metric_keys, weekday)
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    has_baseline = count("*").over(baseline_window) >= _MIN_BASELINE
    robust_stddev = _MAD_TO_SIGMA * median("deviation").over(
        Window.partitionBy(*metric_keys)
    )
    deviation = F.abs(_stabilize_variance("observed") - _stabilize_variance("expected"))
    is_anomaly = col("score") > threshold
    return (
        _compute_daily_metrics(feeds)
        .withColumn(
            "expected",
            when(has_baseline, percentile("observed", 0.5).over(baseline_window)),
        )
        .withColumn("deviation", deviation)
        .withColumn("spread", greatest(robust_stddev, lit(1)))
        .transform(_adjust_for_seasonality, metric_keys)
        .withColumn("score", zeroifnull(F.round(deviation / col("spread"), 2)))
        .groupBy("table_name", "transaction_date", "row_count")
        .agg(
            bool_or(is_anomaly).alias("is_anomaly"),
            sort_array(collect_list(when(is_anomaly, col("metric")))).alias(
                "unusual_metrics"
            ),
            F.max(struct("score", "metric", "observed", "expected")).alias("top"),
        )
        .select("*", "top.*")
        .drop("top")
    )


def _adjust_for_seasonality(figures: DataFrame, figure: list[str]) -> DataFrame:
    """Move `expected` towards `observed`, bounded by the mean seasonal extremes of other years."""
    day = col("transaction_date")
    expected = col("expected")
    tolerance_window = Window.partitionBy(*figure).orderBy(unix_date(day))
    tolerance_window = tolerance_window.rangeBetween(
        -_SEASON_TOLERANCE_DAYS, _SEASON_TOLERANCE_DAYS
    )
    same_date_window = Window.partitionBy(*figure, month(day), F.day(day))

    def compute_seasonal_bound(col_name: str) -> Column:
        n_other_years = count(col_name).over(same_date_window) - isnotnull(
            col_name
        ).cast("int")
        return expected * try_divide(
            F.sum(col_name).over(same_date_window) - zeroifnull(col_name), n_other_years
        )

    ratio = try_divide("observed", expected)
    lower_bound = least(compute_seasonal_bound("dip"), expected)
    upper_bound = greatest(compute_seasonal_bound("peak"), expected)
    adjusted = when(
        expected.isNotNull(), least(greatest("observed", lower_bound), upper_bound)
    )
    extremes = {
        "dip": F.min(ratio).over(tolerance_window),
        "peak": F.max(ratio).over(tolerance_window),
    }
    return figures.withColumns(extremes).withColumn("expected", adjusted)


def _stabilize_variance(figure: str) -> Column:
    """Apply the Anscombe transform to a count or ratio, so sampling noise has unit variance."""
    value = col(figure)
    row_count = col("row_count")
    ratio = (value * row_count + _ANSCOMBE) / (row_count + 2 * _ANSCOMBE)
    transformed_ratio = sqrt(row_count) * asin(sqrt(ratio))
    return 2 * when(col("metric") == VOLUME, sqrt(value + _ANSCOMBE)).otherwise(
        transformed_ratio
    )


def _compute_daily_metrics(feeds: Feeds) -> DataFrame:
    daily_metrics = union_all(
        _compute_feed_metrics(events, feed) for feed, events in feeds
    )
    fill_values = {"row_count": lit(0), "figures": create_map(lit(VOLUME), lit(0.0))}
    filled = fill_missing_days(
        daily_metrics, ["table_name"], "transaction_date", fill_values
    )
    return filled.select("*", explode("figures").alias("metric", "observed")).drop(
        "figures"
    )


def _compute_feed_metrics(events: DataFrame, feed: Table) -> DataFrame:
    row_count = count("*")
    metrics = [lit(VOLUME), row_count.cast("double")]
    for name, condition in _get_monitored_ratios(feed).items():
        metrics += [lit(name), count_if(condition) / row_count]
    return events.groupBy(lit(feed.name).alias("table_name"), "transaction_date").agg(
        row_count.alias("row_count"), create_map(*metrics).alias("figures")
    )


def _get_monitored_ratios(feed: Table) -> dict[str, Column]:
    conditions = {"booked late": booking_delay() > 0}
    for name in feed.attributes:
        column = col(name)
        conditions[f"{name} null"] = column.isNull()
        if known_values := _KNOWN_VALUES.get(name):
            conditions |= {f"{name} {value}": column == value for value in known_values}
            conditions[f"{name} unknown"] = ~column.isin(*known_values)
        if feed.schema[name].dataType == MONEY:
            conditions |= {
                f"{name} below {threshold}": column < threshold
                for threshold in _AMOUNT_THRESHOLDS
            }
    return conditions
