"""Operators for validity periods, the half-open date intervals [`valid_from`, `valid_to`).

A null `valid_to` marks an open-ended period. A key has at most one period per day, so the number
of days bounds every window over periods, regardless of the key's event count.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    equal_null,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    when,
)

from ledgerline.operators.ranking import latest
from ledgerline.operators.sequence import preceding_rows_window
from ledgerline.operators.skew import HotKeys

# A left join that supplies its own join key and also applies the given condition.
LookupJoin = Callable[[DataFrame, DataFrame, Column], DataFrame]


def compute_validity_periods(
    events: DataFrame, hot: HotKeys, order: Sequence[str]
) -> DataFrame:
    """Add `valid_to` and keep the events that were at some point their key's latest by `order`.

    `valid_from` is the event's arrival date. An event is valid until one that sorts after it
    arrives, and is dropped if one had already arrived by that date. Hot keys are first reduced to
    their latest event per day.
    """
    if hot:
        regular_df, hot_df = hot.split(events)
        events = regular_df.unionByName(latest(hot_df, [*hot.key, "valid_from"], order))
    later_events = preceding_rows_window(hot.key, [desc(column) for column in order])
    periods = events.withColumn("valid_to", F.min("valid_from").over(later_events))
    return periods.filter("valid_to IS NULL OR valid_from < valid_to")


def build_scd2_versions(
    states: DataFrame, key: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Build contiguous SCD Type 2 versions from states that are unique per key and `valid_from`.

    States whose `tracked` columns match the previous state are dropped. Each remaining version
    ends where the next begins, and only the last is current.
    """
    window = Window.partitionBy(*key).orderBy("valid_from")
    # Compare columns individually: a struct would be built before the shuffle, duplicating them.
    unchanged = (equal_null(column, lag(column).over(window)) for column in tracked)
    return (
        states.withColumn(
            "_repeats", reduce(and_, unchanged, row_number().over(window) > 1)
        )
        .filter(~col("_repeats"))
        .drop("_repeats")
        .withColumn("valid_to", lead("valid_from").over(window))
        .withColumn("is_current", isnull("valid_to"))
    )


def temporal_left_join(
    periods: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    join_fn: LookupJoin,
) -> DataFrame:
    """Left join `columns` from `lookup`, splitting each period wherever `lookup` changes.

    For each `key`, the periods in `lookup` must be contiguous and the last must be open-ended. The
    added columns are null before a key's first period and for keys missing from `lookup`.
    """
    window = Window.partitionBy(*key).orderBy("valid_from")
    lookup_periods = lookup.select(
        *key,
        *columns,
        col("valid_from").alias("_from"),
        col("valid_to").alias("_to"),
        lag("valid_from").over(window).isNull().alias("_is_first"),
    )
    overlaps = expr(
        "coalesce(_from < valid_to, true) AND coalesce(valid_from < _to, true)"
    )
    # A period that starts before the first lookup period gets an extra row for the unmatched part.
    starts_before_lookup = expr("_is_first AND valid_from < _from")
    match_flags = when(starts_before_lookup, lit([False, True])).otherwise(lit([True]))
    is_matched = col("_known")
    bounds = {
        "valid_from": greatest("valid_from", when(is_matched, col("_from"))),
        "valid_to": when(is_matched, least("valid_to", "_to")).otherwise(col("_from")),
    }
    return (
        join_fn(periods, lookup_periods, overlaps)
        .withColumn("_known", explode(match_flags))
        .withColumns(
            bounds | {column: when(is_matched, col(column)) for column in columns}
        )
        .drop("_from", "_to", "_is_first", "_known")
    )
