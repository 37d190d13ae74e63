"""Approximate aggregations that shuffle mergeable sketches of a few kilobytes instead of rows."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from ledgerline.functions import is_paid, month_of
from ledgerline.schemas import MONEY

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# Keeps the KLL sketch's normalized rank error within about 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Bounds the frequent-items sketch's error at 0.03% of the row count, regardless of row order.
_MAX_TRACKED_PRODUCERS = 10_000
_MIN_SUPPORTED_SHARE = 0.002


def estimate_distinct_buyers(purchases: DataFrame) -> DataFrame:
    """Estimate distinct paying buyers per payment month, year and overall from monthly sketches."""
    grain = when(isnull("year"), "all").when(isnull("month"), "year").otherwise("month")
    return (
        purchases.filter(is_paid() & col("buyer_id").isNotNull())
        .groupBy(month_of("release_date").alias("month"))
        .agg(hll_sketch_agg("buyer_id", _DISTINCT_PRECISION).alias("buyers"))
        .withColumn("year", trunc("month", "year"))
        .rollup("year", "month")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_count"))
        .withColumns({"grain": grain, "period_start": coalesce("month", "year")})
        .select("grain", "period_start", "buyer_count")
    )


def estimate_value_quantiles(purchases: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of paid purchase values per payment month.

    The sketch stores integer cents, so each quantile is an observed value with no rounding error.
    """
    value = col("purchase_total_value")
    sketch = kll_sketch_agg_bigint((value * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE)

    def get_quantile(rank: float) -> Column:
        cents = kll_sketch_get_quantile_bigint("cents", lit(rank))
        return (cents * Decimal("0.01")).cast(MONEY)

    return (
        purchases.filter(is_paid() & value.isNotNull())
        .groupBy(month_of("release_date").alias("gmv_month"))
        .agg(count("*").alias("purchase_count"), sketch.alias("cents"))
        .withColumns({name: get_quantile(rank) for name, rank in _QUANTILES.items()})
        .drop("cents")
    )


def estimate_frequent_producers(purchases: DataFrame, min_share: float) -> DataFrame:
    """Return the producers with at least `min_share` of the rows, and their estimated row counts.

    The cutoff is 25% below `min_share`, so estimation error cannot cause false negatives.
    """
    if not _MIN_SUPPORTED_SHARE <= min_share <= 1:
        raise ValueError(f"the sketch resolves shares from {_MIN_SUPPORTED_SHARE} to 1")
    cutoff = 0.75 * min_share
    # Request twice as many producers as can reach the cutoff, to allow for overestimated counts.
    k = math.ceil(2 / cutoff)
    top_k = call_function(
        "approx_top_k", "producer_id", lit(k), lit(_MAX_TRACKED_PRODUCERS)
    )
    return (
        purchases.filter(col("producer_id").isNotNull())
        .agg(count("*").alias("events"), top_k.alias("top"))
        .select("events", inline("top").alias("producer_id", "event_count"))
        .filter(col("event_count") >= cutoff * col("events"))
        .drop("events")
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column in one scan."""
    row_count = count("*")

    def build_profile(column: str) -> Column:
        # Hash first: the sketch only accepts numbers and strings, and it ignores empty strings.
        hashed = when(isnotnull(column), xxhash64(column))
        distinct_count = hll_sketch_estimate(
            hll_sketch_agg(hashed, _DISTINCT_PRECISION)
        )
        return struct(lit(column), row_count, row_count - count(column), distinct_count)

    return df.agg(array(*map(build_profile, df.columns)).alias("profiles")).select(
        lit(table_name).alias("table_name"),
        inline("profiles").alias(
            "column_name", "row_count", "null_count", "distinct_count"
        ),
    )
