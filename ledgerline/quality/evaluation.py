"""Evaluate validation suites. All rules in a suite share one scan and one aggregation."""

from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from ledgerline.operators.frames import union_all
from ledgerline.operators.ranking import top_per_group
from ledgerline.quality.rules import AT_LEAST, ROW_COUNT, VALUE_KINDS, Rule, Suite
from ledgerline.schemas import Table

# A suite and the DataFrame it validates.
Check = tuple[Suite, DataFrame]

_RULE_COUNTS_TYPE = "struct<rule_id: bigint, checked: bigint, unexpected: bigint, required: decimal(38, 8)>"
_VIOLATION_TYPE = "struct<rule_id: bigint, unexpected_value: string>"


def outcomes(suite: Suite, among: str | None = None) -> Column:
    """Build an aggregate expression that returns an array with one outcome per rule.

    If `among` is given, only rows where that column is true are counted. Each outcome has
    `rule_id`, `checked_count`, `unexpected_count` and `success`. A rule that cannot be evaluated
    fails with null counts and does not affect the other rules.
    """
    rule_counts = (
        _build_rule_counts_struct(rule_id, rule, suite.table, among)
        for rule_id, rule in suite.rules.items()
    )
    return transform(
        array(*rule_counts).cast(f"array<{_RULE_COUNTS_TYPE}>"), _evaluate_rule_counts
    )


def evaluate(suite: Suite, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one outcome per rule, for the whole table or for each group of the `by` columns.

    If the suite has a unique key, the outcome of its uniqueness check has a null `rule_id`.
    """
    # The count keeps an aggregate in the plan when the suite has no valid rules.
    aggregated = df.groupBy(*by).agg(outcomes(suite).alias("outcomes"), count("*"))
    results = aggregated.select(*by, inline("outcomes"))
    if suite.unique_key:
        results = union_all([results, _check_uniqueness(df, suite.unique_key, by)])
    return results.withColumn("table_name", lit(suite.table.name))


def get_top_unexpected_values(checks: Iterable[Check], n: int) -> DataFrame:
    """Return the `n` most frequent unexpected values for each range or set rule, as strings."""
    violations = union_all(_find_unexpected_values(suite, df) for suite, df in checks)
    counts = violations.groupBy("rule_id", "unexpected_value").agg(
        count("*").alias("row_count")
    )
    ranked = top_per_group(
        counts, ["rule_id"], [desc("row_count"), "unexpected_value"], n
    )
    return ranked.select("rule_id", "rank_no", "unexpected_value", "row_count")


# Building the expressions takes longer than checking a small table, and jobs validate repeatedly.
@lru_cache(maxsize=1024)
def _build_rule_counts_struct(
    rule_id: int, rule: Rule, table: Table, among: str | None
) -> Column:
    return struct(lit(rule_id), *_build_count_exprs(rule, table, among))


def _build_count_exprs(
    rule: Rule, table: Table, among: str | None
) -> tuple[Column, ...]:
    """Build the counts of rows checked, unexpected and required to pass.

    The required count is null if the rule cannot be evaluated.
    """

    def count_where(condition: Column) -> Column:
        return count_if(col(among) & condition if among else condition)

    def count_all() -> Column:
        return count_if(among) if among else count("*")

    if rule.kind == ROW_COUNT:
        return count_all(), lit(0), rule.bound(table)
    is_violation = rule.violation(table)
    if is_violation is None:
        return (lit(None),) * 3
    checked = (
        count_where(isnotnull(rule.column)) if rule.kind in VALUE_KINDS else count_all()
    )
    # Use decimal arithmetic so that a table exactly at the `mostly` threshold passes.
    required = checked * rule.mostly
    if rule.kind == AT_LEAST:
        required = when(isnotnull(rule.bound(table)), required)
    return checked, count_where(is_violation), required


def _evaluate_rule_counts(tally: Column) -> Column:
    is_valid_rule = tally.required.isNotNull()
    return struct(
        tally.rule_id.alias("rule_id"),
        when(is_valid_rule, tally.checked).alias("checked_count"),
        when(is_valid_rule, tally.unexpected).alias("unexpected_count"),
        (is_valid_rule & (tally.checked - tally.unexpected >= tally.required)).alias(
            "success"
        ),
    )


def _check_uniqueness(
    df: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Check that `key` is unique, counting every row with a duplicated key as unexpected."""
    key_count = col("copies")
    return (
        df.groupBy(*dict.fromkeys([*by, *key]))
        .agg(count("*").alias("copies"))
        .groupBy(*by)
        .agg(
            zeroifnull(F.sum(key_count)).alias("checked_count"),
            zeroifnull(F.sum(when(key_count > 1, key_count))).alias("unexpected_count"),
        )
        .withColumn("success", col("unexpected_count") == 0)
    )


def _find_unexpected_values(suite: Suite, df: DataFrame) -> DataFrame:
    violations, has_violation = [], lit(False)
    for rule_id, rule in suite.rules.items():
        is_violation = rule.violation(suite.table) if rule.kind in VALUE_KINDS else None
        if is_violation is not None:
            value_str = col(rule.column).cast("string")
            violations.append(struct(lit(rule_id), when(is_violation, value_str)))
            has_violation |= is_violation
    return (
        df.filter(has_violation)
        .select(inline(array(*violations).cast(f"array<{_VIOLATION_TYPE}>")))
        .filter(col("unexpected_value").isNotNull())
    )
