"""Event deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, lit, to_date

from ledgerline.functions import differs_from
from ledgerline.operators.frames import create_local_dataframe
from ledgerline.operators.sequence import with_previous
from ledgerline.operators.skew import find_hot_keys
from ledgerline.schemas import DATE, Table, build_schema

# Broadcast the entity ids of batches with up to this many events (4 MB).
MAX_BROADCAST_IDS = 500_000


def filter_new_events(
    incoming: DataFrame, existing: DataFrame, id_column: str
) -> DataFrame:
    """Return the distinct incoming events that are not in `existing`, using null-safe equality.

    Both inputs feed a single aggregation, which collapses duplicates map-side before the shuffle.
    The `id_column` and `transaction_datetime` columns must not be null.
    """
    candidates = _filter_duplicate_candidates(incoming, existing, id_column)
    return (
        incoming.withColumn("_known", lit(False))
        .unionByName(candidates.withColumn("_known", lit(True)))
        .groupBy(*incoming.columns)
        .agg(bool_or("_known").alias("_known"))
        .filter(~col("_known"))
        .drop("_known")
    )


def drop_consecutive_duplicates(events: DataFrame, feed: Table) -> DataFrame:
    """Keep each entity's first event and every event that differs from the previous one."""
    ordered_df = with_previous(
        events, find_hot_keys(events, feed.key), feed.event_order
    )
    return ordered_df.filter(differs_from("previous", feed.attributes)).select(
        *feed.columns
    )


def _filter_duplicate_candidates(
    incoming: DataFrame, existing: DataFrame, id_column: str
) -> DataFrame:
    """Filter `existing` to possible duplicates of incoming events, without shuffling it.

    The incoming date range is pushed down to the scan, so a load skips older data. Within that
    range, small batches filter by entity id and large batches filter by event date.
    """
    event_time = col("transaction_datetime")
    # Safe to collect: at most one row per calendar day.
    events_per_day = dict(incoming.groupBy(to_date(event_time)).count().collect())
    if not events_per_day:
        return existing.limit(0)
    min_date = lit(min(events_per_day))
    max_date = lit(max(events_per_day))
    in_range = existing.filter((event_time >= min_date) & (event_time < max_date + 1))
    if sum(events_per_day.values()) <= MAX_BROADCAST_IDS:
        return in_range.join(
            broadcast(incoming.select(id_column)), id_column, "left_semi"
        )
    days = create_local_dataframe(
        existing.sparkSession, zip(events_per_day), build_schema(_day=DATE)
    )
    return in_range.join(
        broadcast(days), to_date(event_time) == col("_day"), "left_semi"
    )
