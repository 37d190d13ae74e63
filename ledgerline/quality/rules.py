"""Validation rules and the suites that group them by table."""

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import col, isnull, lit

from ledgerline.schemas import (
    DATE,
    FEEDS,
    HISTORY,
    LONG,
    QUALITY_RULE,
    TIMESTAMP,
    Table,
)
from ledgerline.sources.tables import read_table

ROW_COUNT = "row_count"
NOT_NULL = "not_null"
AT_LEAST = "at_least"
ONE_OF = "one_of"
VALUE_KINDS = (AT_LEAST, ONE_OF)

VALIDATED_TABLES = {table.name: table for table in (*FEEDS, HISTORY)}

# Rules are compiled into the query plan, so exceeding this limit indicates a misconfiguration.
MAX_STORED_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    """A single data quality expectation for a table.

    `row_count` requires at least `min_value` rows. `not_null` checks every row. `at_least` compares
    non-null values with `min_value` cast to the column's type, and `one_of` matches them as strings
    against `allowed_values`. `mostly` is the fraction of checked rows that must pass.
    """

    kind: str
    column: str | None = None
    min_value: str | None = None
    allowed_values: tuple[str, ...] | None = None
    mostly: Decimal = Decimal(1)

    def violation(self, table: Table) -> Column | None:
        """Return a predicate for rows that violate this rule, or None if no row check applies."""
        if self.column not in table.columns:
            return None
        if self.kind == NOT_NULL:
            return isnull(self.column)
        if self.kind == AT_LEAST:
            return col(self.column) < self.bound(table)
        if self.kind == ONE_OF and self.allowed_values is not None:
            string_value = col(self.column).cast("string")
            return string_value.isNotNull() & ~string_value.isin(*self.allowed_values)
        return None

    def bound(self, table: Table) -> Column:
        """Cast `min_value` to the type it is compared with, returning null if the cast fails."""
        data_type = (
            LONG if self.kind == ROW_COUNT else table.schema[self.column].dataType
        )
        # Reject special datetime values such as "today", which would make results time-dependent.
        is_date_keyword = (
            data_type in (DATE, TIMESTAMP)
            and (self.min_value or "").lstrip()[:1].isalpha()
        )
        return lit(None if is_date_keyword else self.min_value).try_cast(
            data_type.simpleString()
        )


@dataclass(frozen=True)
class Suite:
    """A table's validation rules in ascending ID order, with an optional unique key constraint."""

    table: Table
    rules: dict[int, Rule]
    unique_key: tuple[str, ...] = ()

    def violations(self) -> dict[int, Column]:
        """Return the violation predicate of each row-level rule, keyed by rule ID."""
        predicates = {
            rule_id: rule.violation(self.table) for rule_id, rule in self.rules.items()
        }
        return {
            rule_id: predicate
            for rule_id, predicate in predicates.items()
            if predicate is not None
        }


def read_suites(spark: SparkSession, data_dir: str) -> dict[str, Suite]:
    """Load each validated table's suite from the rule table, keyed by table name."""
    rules_df = read_table(spark, data_dir, QUALITY_RULE)
    rows = rules_df.filter(col("table_name").isin(*VALIDATED_TABLES)).take(
        MAX_STORED_RULES + 1
    )
    if len(rows) > MAX_STORED_RULES:
        raise ValueError(f"the rule table holds more than {MAX_STORED_RULES} rules")
    suites = {name: Suite(table, {}) for name, table in VALIDATED_TABLES.items()}
    for row in sorted(rows, key=lambda row: row.rule_id):
        suites[row.table_name].rules[row.rule_id] = _parse_rule_row(row)
    return suites


def read_job_suites(spark: SparkSession, data_dir: str) -> dict[str, Suite]:
    """Load the suites and add the history's unique key check, which stored rules cannot express."""
    suites = read_suites(spark, data_dir)
    return suites | {
        HISTORY.name: replace(suites[HISTORY.name], unique_key=HISTORY.key)
    }


def _parse_rule_row(row: Row) -> Rule:
    allowed = row.allowed_values
    return Rule(
        kind=row.rule_kind,
        column=row.column_name,
        min_value=row.min_value,
        allowed_values=(
            None if allowed is None else tuple(v for v in allowed if v is not None)
        ),
        mostly=Decimal(1) if row.mostly is None else row.mostly,
    )
