"""Pair validation suites with their tables in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.history.table import read_history
from ledgerline.quality.evaluation import Check
from ledgerline.quality.rules import Suite
from ledgerline.schemas import HISTORY, Table
from ledgerline.sources.tables import read_table


def read_checks(
    spark: SparkSession, data_dir: str, suites: Iterable[Suite]
) -> list[Check]:
    """Read each suite's table and return (suite, DataFrame) pairs."""

    def load_table(table: Table) -> DataFrame:
        is_history = table == HISTORY
        return (
            read_history(spark, data_dir)
            if is_history
            else read_table(spark, data_dir, table)
        )

    return [(suite, load_table(suite.table)) for suite in suites]
