"""SCD Type 2 merge steps: classify changes, open new versions and close superseded ones."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, nullif, struct, when

from ledgerline.functions import fingerprint
from ledgerline.operators.key_set import KeySet

NEW = "NEW"
CHANGED = "CHANGED"
UNCHANGED = "UNCHANGED"


def classify_changes(
    states: DataFrame, versions: DataFrame, key: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Add `change_type`: NEW if the key has no version, CHANGED if any differs, else UNCHANGED.

    A corrupt history can have many versions per key. They all equal the state if and only if their
    min and max do, so they are aggregated to one row before the shuffle. Values are compared
    instead of hashes: stored hashes may come from another system, and collisions can hide changes.
    """
    values = struct(*tracked)
    stored_bounds = versions.groupBy(*key).agg(
        F.min(values).alias("_least"), F.max(values).alias("_greatest")
    )
    min_values = col("_least")
    max_values = col("_greatest")
    change_type = (
        when(min_values.isNull(), NEW)
        .when((min_values == values) & (max_values == min_values), UNCHANGED)
        .otherwise(CHANGED)
    )
    joined_df = states.join(stored_bounds, list(key), "left")
    return joined_df.withColumn("change_type", change_type).drop("_least", "_greatest")


def with_merge_actions(classified_df: DataFrame) -> DataFrame:
    """Return one row per `merge_action`: OPEN for a new key, CLOSE and OPEN for a changed key."""
    change_type = col("change_type")
    actions = when(change_type == NEW, lit(["OPEN"])).when(
        change_type == CHANGED, lit(["CLOSE", "OPEN"])
    )
    return classified_df.withColumn("merge_action", explode(actions))


def open_versions(
    classified_df: DataFrame, tracked: Sequence[str], run_date: date
) -> DataFrame:
    """Build a current version, valid from `run_date`, for every new or changed state."""
    scd2_columns = {
        "row_hash": fingerprint(tracked),
        "valid_from": lit(run_date),
        "valid_to": lit(None).cast("date"),
        "is_current": lit(True),
    }
    changes = classified_df.filter(col("change_type") != UNCHANGED)
    return changes.withColumns(scd2_columns).drop("change_type")


def close_versions(
    current_df: DataFrame, opened_keys: KeySet, run_date: date
) -> DataFrame:
    """Return the current versions of `opened_keys`, closed as of `run_date`."""
    superseded_df = opened_keys.pick(current_df)
    return superseded_df.withColumns(
        {"valid_to": lit(run_date), "is_current": lit(False)}
    )


def roll_back(versions: DataFrame, target_date: date) -> tuple[DataFrame, DataFrame]:
    """Return the history rolled back to `target_date`, and the affected rows before rollback."""
    opened_later = col("valid_from") > target_date
    closed_later = col("valid_to") > target_date
    reopen_updates = {
        "is_current": when(closed_later, True).otherwise(col("is_current")),
        "valid_to": when(~closed_later, col("valid_to")),
    }
    restored_df = versions.filter(~opened_later).withColumns(reopen_updates)
    return restored_df, versions.filter(opened_later | closed_later)


def roll_back_run(versions: DataFrame, keys: DataFrame, run_date: date) -> DataFrame:
    """Roll back the last run for `keys`: drop the versions it opened and reopen those it closed.

    `keys` must be distinct. Pass both DataFrames as read from files. If `keys` is small, Spark
    broadcasts it and `versions` is not shuffled; otherwise AQE splits any skewed partitions.
    """
    reverted_date = col("_taken_back")
    reopen_updates = {
        "is_current": when(col("valid_to") == reverted_date, True).otherwise(
            col("is_current")
        ),
        "valid_to": nullif("valid_to", reverted_date),
    }
    return (
        versions.join(
            keys.withColumn("_taken_back", lit(run_date)), keys.columns, "left"
        )
        .filter(~col("valid_from").eqNullSafe(reverted_date))
        .withColumns(reopen_updates)
        .drop("_taken_back")
    )
