"""Audits of a stored history, which may contain duplicate, overlapping or conflicting versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    equal_null,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from ledgerline.functions import differs_from
from ledgerline.operators.sequence import with_previous
from ledgerline.operators.skew import find_hot_keys
from ledgerline.schemas import BUSINESS_COLUMNS, HISTORY, PURCHASE

# Sort a purchase's versions by validity period (open-ended last), then by all audited columns.
_VERSION_ORDER = (
    "valid_from",
    "is_open",
    "valid_to",
    "purchase_partition",
    *BUSINESS_COLUMNS,
    "is_current",
)


def find_duplicate_keys(history: DataFrame) -> DataFrame:
    """Find (purchase, start date) keys shared by multiple versions, with the count in `qtd`."""
    return history.groupBy(*HISTORY.key).agg(count("*").alias("qtd")).filter("qtd > 1")


def find_integrity_violations(history: DataFrame) -> DataFrame:
    """Return one row per purchase and violated SCD Type 2 invariant."""
    start = col("valid_from")
    end = col("valid_to")
    previous = col("previous")
    current_version_count = F.sum(when(col("is_current"), col("copies")).otherwise(0))
    checks = {
        "DUPLICATE_KEY": bool_or(previous.valid_from == start),
        "CURRENT_COUNT": current_version_count != 1,
        "FLAG_MISMATCH": bool_or(col("is_current") != col("is_open")),
        "BAD_PERIOD": bool_or(end <= start),
        "GAP": bool_or(previous.valid_to < start),
        "OVERLAP": bool_or(previous.is_open | (previous.valid_to > start)),
        "NO_CHANGE": bool_or(~differs_from("previous", BUSINESS_COLUMNS)),
    }
    return (
        _with_previous_version(history)
        .groupBy("purchase_id")
        .agg(*(is_violated.alias(problem) for problem, is_violated in checks.items()))
        .unpivot("purchase_id", list(checks), "problem", "found")
        .filter("found")
        .drop("found")
    )


def build_change_log(history: DataFrame) -> DataFrame:
    """Return one row per business column that changed between consecutive versions.

    Old and new values are cast to strings.
    """

    def build_change_entry(column: str) -> Column:
        old = col(f"previous.{column}")
        new = col(column)
        entry = struct(lit(column), old, new)
        as_text = entry.cast(
            "struct<column_name: string, old_value: string, new_value: string>"
        )
        return when(~old.eqNullSafe(new), as_text)

    return (
        _with_previous_version(history)
        .filter(col("previous").isNotNull())
        .select("*", inline(array(*map(build_change_entry, BUSINESS_COLUMNS))))
        .filter(col("column_name").isNotNull())
        .select(
            "purchase_id",
            col("position").cast("int").alias("version_no"),
            "column_name",
            col("valid_from").alias("changed_on"),
            "old_value",
            "new_value",
        )
    )


def reconcile(states: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile current history versions against feed states and count purchases by outcome.

    A corrupt history can contain many current versions per purchase. These are aggregated to one
    row before the join, with one value per column and a flag for whether the versions conflict.
    """
    count_minus_one = count("*") - 1
    agg_exprs, diff_exprs = [], []
    for column in BUSINESS_COLUMNS:
        is_mixed = (F.min(column) != F.max(column)) | count(column).between(
            1, count_minus_one
        )
        agg_exprs += [
            F.min(column).alias(f"stored_{column}"),
            is_mixed.alias(f"mixed_{column}"),
        ]
        differs = col(f"mixed_{column}") | ~equal_null(f"stored_{column}", column)
        diff_exprs.append(when(differs, column))
    stored_states = (
        history.filter("is_current = true")
        .groupBy(col("purchase_id").alias("stored_id"))
        .agg(*agg_exprs)
    )

    keys_match = col("purchase_id") == col("stored_id")
    differing_columns = when(keys_match, concat_ws(",", *diff_exprs)).otherwise("")
    verdict = (
        when(isnull("stored_id"), "ONLY_FEED")
        .when(isnull("purchase_id"), "ONLY_HISTORY")
        .when(col("differing_columns") == "", "EQUAL")
        .otherwise("DIFFERENT")
    )
    return (
        states.join(stored_states, keys_match, "full")
        .withColumn("differing_columns", differing_columns)
        .groupBy(verdict.alias("verdict"), "differing_columns")
        .agg(count("*").alias("purchase_count"))
    )


def _with_previous_version(history: DataFrame) -> DataFrame:
    versions = history.withColumn("is_open", isnull("valid_to"))
    return with_previous(versions, find_hot_keys(history, PURCHASE.key), _VERSION_ORDER)
