"""Forecasts daily GMV by averaging a recent and a seasonal forecast, whose errors partly cancel.

The recent forecast is each weekday's mean over the last twelve weeks. The seasonal forecast scales
the level of those weeks by two factors. The yearly factor is the ratio of the forecast period to
its preceding twelve weeks across all prior years, which captures both growth and peaks such as
November. The weekday factor is estimated from the full history, which averages out noise.

Days are offsets from the first forecast day, so historical days are negative.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from ledgerline.operators.frames import create_local_dataframe, union_all
from ledgerline.schemas import SUBSIDIARIES, STRING, build_schema

_WEEK = 7
_LEVEL_DAYS = 12 * _WEEK
# Use whole weeks so that corresponding days in prior years fall on the same weekday.
_YEAR_DAYS = 52 * _WEEK


def forecast(purchases: DataFrame, start_date: date, horizon_days: int) -> DataFrame:
    """Return the daily `gmv_forecast` per subsidiary from `start_date`, based on earlier payments."""
    if not 0 < horizon_days <= _YEAR_DAYS:
        raise ValueError(f"the horizon must be 1 to {_YEAR_DAYS} days")
    # Placeholder rows with a null day give subsidiaries with no sales a forecast of zero.
    placeholders = create_local_dataframe(
        purchases.sparkSession, zip(SUBSIDIARIES), build_schema(subsidiary=STRING)
    )
    weekday_forecasts = (
        union_all([_aggregate_daily_sales(purchases, start_date), placeholders])
        .groupBy("subsidiary")
        .agg(_forecast_by_weekday(horizon_days).alias("week"))
    )
    days_ahead = explode(sequence(lit(0), lit(horizon_days - 1)))
    return weekday_forecasts.withColumn("day", days_ahead).select(
        "subsidiary",
        date_add(lit(start_date), "day").alias("gmv_date"),
        get("week", pmod("day", _WEEK)).alias("gmv_forecast"),
    )


def _forecast_by_weekday(horizon_days: int) -> Column:
    """Return an aggregate expression for the weekday forecast array, from the first forecast day."""
    level = _sum_gmv_where(col("day") >= -_LEVEL_DAYS) / _LEVEL_DAYS
    historical_means = _compute_weekday_means(F.min("first_sale"))
    historical_level = (
        aggregate(historical_means, lit(0.0), lambda acc, x: acc + x) / _WEEK
    )
    growth = zeroifnull(
        try_divide(
            level * _estimate_yearly_seasonality(level, horizon_days), historical_level
        )
    )
    return zip_with(
        _compute_weekday_means(lit(-_LEVEL_DAYS), col("day") >= -_LEVEL_DAYS),
        historical_means,
        lambda recent, historical: greatest(
            (recent + historical * growth) / 2, lit(0.0)
        ),
    )


def _aggregate_daily_sales(purchases: DataFrame, start_date: date) -> DataFrame:
    """Return `gmv` per subsidiary and past day with sales, plus the subsidiary's `first_sale` day."""
    return (
        purchases.filter(col("subsidiary").isin(*SUBSIDIARIES))
        .filter(col("release_date") < start_date)
        .groupBy("subsidiary", datediff("release_date", lit(start_date)).alias("day"))
        .agg(F.sum("purchase_total_value").cast("double").alias("gmv"))
        .withColumn("first_sale", F.min("day").over(Window.partitionBy("subsidiary")))
    )


def _sum_gmv_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("gmv"))))


def _estimate_yearly_seasonality(level: Column, horizon_days: int) -> Column:
    """Return an aggregate expression for the yearly seasonality factor.

    A prior year is included only if sales had begun by the first week of its twelve-week baseline.
    """

    def has_full_baseline(year_start: Column) -> Column:
        return (year_start < 0) & (col("first_sale") < year_start - _LEVEL_DAYS + _WEEK)

    day_of_year = pmod("day", _YEAR_DAYS)
    year_start = col("day") - day_of_year
    horizon_gmv = _sum_gmv_where(
        (day_of_year < horizon_days) & has_full_baseline(year_start)
    )
    baseline_gmv = _sum_gmv_where(
        (day_of_year >= _YEAR_DAYS - _LEVEL_DAYS)
        & has_full_baseline(year_start + _YEAR_DAYS)
    )
    # Adding half the current level to both terms shrinks the factor towards 1 when history is short.
    return try_divide(
        horizon_gmv / horizon_days + level / 2, baseline_gmv / _LEVEL_DAYS + level / 2
    )


def _compute_weekday_means(
    start_day: Column, condition: Column | bool = True
) -> Column:
    """Return an aggregate expression for the array of mean GMV per weekday.

    The GMV of rows matching `condition` is divided by that weekday's occurrences since `start_day`.
    """

    def compute_mean(weekday: int) -> Column:
        total = _sum_gmv_where((pmod("day", _WEEK) == weekday) & condition)
        return zeroifnull(try_divide(total, floor((weekday - start_day) / _WEEK)))

    return array(*map(compute_mean, range(_WEEK)))
