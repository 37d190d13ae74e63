"""Top-N rows per group.

Spark applies the limit in every map task before the shuffle (`WindowGroupLimit`), so a key with
billions of rows shuffles only `n` of them per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from ledgerline.schemas import Table


def top_per_group(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based `rank_no`."""
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def earliest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by `order`. Nulls sort lowest; a null key is its own group."""
    return top_per_group(rows, key, order, 1).drop("rank_no")


def latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by `order`. Nulls sort lowest; a null key is its own group."""
    return top_per_group(rows, key, [desc(column) for column in order], 1).drop(
        "rank_no"
    )


def get_latest_events(
    events: DataFrame, feed: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest event, i.e. the current state, of each entity in a change feed.

    If `columns` is given, only those columns and the key are returned, and tie-breakers that cannot
    affect them are neither read nor shuffled.
    """
    if columns is None:
        return latest(events, feed.key, feed.event_order)
    return latest(events, feed.key, feed.order_deciding(columns)).select(
        *feed.key, *columns
    )
