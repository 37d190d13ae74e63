"""Quarantine rows that violate data quality rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, size, when
from pyspark.sql.types import ArrayType

from ledgerline.quality.rules import Suite
from ledgerline.schemas import LONG, Table
from ledgerline.sources.store import Store


def get_clean_table(table: Table) -> Table:
    return table.extended("clean")


def get_quarantine_table(table: Table) -> Table:
    return table.extended("quarantined", broken_rule_ids=ArrayType(LONG))


def quarantine(store: Store, suite: Suite, df: DataFrame) -> DataFrame:
    """Overwrite the clean and quarantine tables in one pass and return the quarantined rows.

    Every violating row is quarantined with its `broken_rule_ids`, regardless of rule tolerances.
    """
    rule_ids = array(
        *(
            when(is_violation, rule_id)
            for rule_id, is_violation in suite.violations().items()
        )
    )
    flagged = df.withColumn(
        "broken_rule_ids", array_compact(rule_ids.cast("array<bigint>"))
    )
    has_violation = size("broken_rule_ids") > 0
    store.restore(0)
    quarantined = store.split(
        flagged,
        has_violation,
        get_quarantine_table(suite.table),
        get_clean_table(suite.table),
    )
    store.commit()
    return quarantined
