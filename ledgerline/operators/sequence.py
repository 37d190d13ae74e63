"""Skew-tolerant window operations over each key's preceding rows.

Regular keys use a single window. Rows of hot keys are range-partitioned into consecutive slices;
each slice is windowed separately and then combined with aggregates of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from ledgerline.operators.frames import join_on, union_all
from ledgerline.operators.skew import HotKeys
from ledgerline.sources.scratch import materialize


def preceding_rows_window(
    key: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows with the same key, excluding the current row."""
    return (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_max(
    df: DataFrame, hot: HotKeys, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Select `hot.key` and `order`, and add the maximum `value` over preceding rows as `name`.

    Each key's rows are sorted ascending by `order`, nulls first. Also adds `position`, a 1-based
    row number, and `copies`, the number of input rows an output row represents. `copies` is 1
    except for duplicates within a hot key: range partitioning cannot split identical rows, so all
    but the first are collapsed into one row.
    """
    df = df.select(*hot.key, *order)
    regular_df, hot_df = hot.split(df) if hot else (df, None)
    windowed_df = _compute_running_max(
        regular_df.withColumn("copies", lit(1)), hot.key, order, value, name
    )
    if not hot:
        return windowed_df
    return windowed_df.unionByName(
        _compute_running_max_in_slices(hot_df, hot, order, value, name)
    )


def with_previous(df: DataFrame, hot: HotKeys, order: Sequence[str]) -> DataFrame:
    """Add `previous`, the preceding row as a struct or null. See `with_running_max` for details."""
    return with_running_max(df, hot, order, struct(*order), "previous")


def asof_join(
    probes: DataFrame, events: DataFrame, hot: HotKeys, order: Sequence[str]
) -> DataFrame:
    """Add `matched` to each probe row: the latest event with the same key at or before its time.

    `order` starts with the time column shared by both sides, and `matched` is a struct of the
    `order` columns. Probe rows must be distinct, and null keys never match. Both sides are unioned
    and sorted together, which avoids a per-key cross join.
    """
    time_column = order[0]
    passthrough = [
        column for column in probes.columns if column not in (*hot.key, time_column)
    ]
    combined_df = union_all(
        [
            events.dropna(subset=hot.key).select(
                *hot.key, time_column, struct(*order).alias("event")
            ),
            probes.select(*hot.key, time_column, struct(*passthrough).alias("probe")),
        ]
    )
    # Events have a null `probe`, so they sort before probe rows with the same timestamp.
    windowed_df = with_running_max(
        combined_df, hot, [time_column, "probe", "event"], col("event"), "matched"
    )
    return windowed_df.filter(col("probe").isNotNull()).select(
        *hot.key, time_column, "probe.*", "matched"
    )


def _compute_running_max(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    window = preceding_rows_window(key, order)
    preceding_count = coalesce(F.sum("copies").over(window), lit(0))
    return df.withColumns(
        {name: F.max(value).over(window), "position": preceding_count + 1}
    )


def _compute_running_max_in_slices(
    df: DataFrame, hot: HotKeys, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    deduplicated_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    partitioned_df = deduplicated_df.repartitionByRange(hot.total_parts, *df.columns)
    # Spark resamples range boundaries on every evaluation, so materialize to keep slices stable.
    sliced_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
    )
    slice_key = [*hot.key, "_slice"]

    preceding_slices = preceding_rows_window(hot.key, ["_slice"])
    # At most one row per hot key plus one per slice, so it is safe to broadcast.
    prefix_aggregates = (
        sliced_df.groupBy(*slice_key)
        .agg(F.max(value).alias("greatest"), F.sum("copies").alias("size"))
        .select(
            *slice_key,
            F.max("greatest").over(preceding_slices).alias("_greatest_before"),
            coalesce(F.sum("size").over(preceding_slices), lit(0)).alias(
                "_rows_before"
            ),
        )
    )
    windowed_df = _compute_running_max(sliced_df, slice_key, order, value, name)
    is_duplicate = col("_is_repeat")
    copies = col("copies")
    return (
        join_on(
            windowed_df,
            broadcast(prefix_aggregates),
            slice_key,
            "inner",
            null_safe=True,
        )
        .withColumn("_is_repeat", explode(lit([False, True])))
        .filter(~is_duplicate | (copies > 1))
        .select(
            *df.columns,
            when(is_duplicate, copies - 1).otherwise(1).alias("copies"),
            greatest(name, "_greatest_before", when(is_duplicate, value)).alias(name),
            (col("position") + col("_rows_before") + is_duplicate.cast("int")).alias(
                "position"
            ),
        )
    )
