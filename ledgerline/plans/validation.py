"""Validation by table, date and row. Rule failures are returned as result rows, not raised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide
from pyspark.sql.types import ArrayType

from ledgerline.operators.frames import create_local_dataframe, union_all
from ledgerline.quality.checks import read_checks
from ledgerline.quality.evaluation import Check, evaluate, get_top_unexpected_values
from ledgerline.quality.quarantine import quarantine
from ledgerline.quality.results import ResultStore
from ledgerline.quality.rules import read_suites
from ledgerline.quality.standard_suites import STANDARD_SUITES
from ledgerline.schemas import (
    EXTRA_INFO,
    FEEDS,
    BOOLEAN,
    HISTORY,
    LONG,
    PRODUCT_ITEM,
    PURCHASE,
    STRING,
    Table,
    build_schema,
)
from ledgerline.sources.scratch import new_scratch_dir
from ledgerline.sources.store import open_output_store
from ledgerline.sources.tables import read_table

_COUNT_COLUMNS = ("checked_count", "unexpected_count")
_GATE_SCHEMA = build_schema(
    table_name=STRING,
    rule_count=LONG,
    failed_rule_ids=ArrayType(LONG),
    success=BOOLEAN,
    gate_open=BOOLEAN,
)


def validate_purchase(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the purchase feed's standard suite and store the results."""
    return _run_standard_validation(spark, data_dir, PURCHASE, out_dir)


def validate_product_item(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the item feed's standard suite and store the results."""
    return _run_standard_validation(spark, data_dir, PRODUCT_ITEM, out_dir)


def validate_extra_info(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the subsidiary feed's standard suite, which allows late values, and store the results."""
    return _run_standard_validation(spark, data_dir, EXTRA_INFO, out_dir)


def validate_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the history table's standard suite, including key uniqueness, and store the results."""
    return _run_standard_validation(spark, data_dir, HISTORY, out_dir)


def checkpoint_all_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    standard: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate one table or all tables and append the results to the result store.

    Suites are read from the rule table unless `standard` is set, which selects the built-in suites.
    """
    suites = STANDARD_SUITES if standard else read_suites(spark, data_dir)
    selected_suites = [suites[table]] if table else suites.values()
    result_store = _open_result_store(spark, out_dir)
    run = result_store.validate(read_checks(spark, data_dir, selected_suites))
    return result_store.read(run).drop("run_name")


def source_gate(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return each feed's pre-merge validation result, with `gate_open` true if all three pass."""
    checks = _read_feed_checks(spark, data_dir)
    run = _open_result_store(spark, out_dir).validate(checks)
    summary_rows = []
    for name, outcomes in run.outcomes.items():
        failed_ids = sorted(
            outcome.rule_id for outcome in outcomes if not outcome.success
        )
        summary_rows.append(
            (name, len(outcomes), failed_ids, not failed_ids, not run.failed_tables)
        )
    return create_local_dataframe(spark, summary_rows, _GATE_SCHEMA)


def validation_by_booking_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feeds per transaction date to find failures masked by table-level results."""
    checks = _read_feed_checks(spark, data_dir)
    outcomes = union_all(
        evaluate(suite, df, by=["transaction_date"]) for suite, df in checks
    )
    return outcomes.select(
        "rule_id", "transaction_date", "table_name", *_COUNT_COLUMNS, "success"
    )


def validation_unexpected_values(
    spark: SparkSession, data_dir: str, *, n: int = 20
) -> DataFrame:
    """Return the `n` most frequent unexpected values for each range or set rule."""
    suites = read_suites(spark, data_dir)
    return get_top_unexpected_values(read_checks(spark, data_dir, suites.values()), n)


def purchase_quarantine(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Split the purchase feed into clean and quarantine tables and return the quarantined rows."""
    store = open_output_store(spark, out_dir, "purchase_quarantine")
    suite = read_suites(spark, data_dir)[PURCHASE.name]
    return quarantine(store, suite, read_table(spark, data_dir, PURCHASE))


def _read_feed_checks(spark: SparkSession, data_dir: str) -> list[Check]:
    suites = read_suites(spark, data_dir)
    return read_checks(spark, data_dir, [suites[feed.name] for feed in FEEDS])


def _open_result_store(spark: SparkSession, out_dir: str | None) -> ResultStore:
    return ResultStore(spark, out_dir or new_scratch_dir(spark, "validation"))


def _run_standard_validation(
    spark: SparkSession, data_dir: str, table: Table, out_dir: str | None
) -> DataFrame:
    results = checkpoint_all_tables(
        spark, data_dir, table=table.name, standard=True, out_dir=out_dir
    )
    percent = try_divide(100.0 * col("unexpected_count"), "checked_count")
    return results.select(
        "rule_kind",
        "column_name",
        *_COUNT_COLUMNS,
        percent.alias("unexpected_percent"),
        "success",
    )
