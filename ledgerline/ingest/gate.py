"""Validate landed files, accepting or rejecting each as a whole, and report errors to senders."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnull,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from ledgerline.ingest.loads import get_parsed_events_table
from ledgerline.quality.evaluation import outcomes
from ledgerline.quality.rules import Suite
from ledgerline.schemas import BOOLEAN, LONG, STRING, Table, build_schema
from ledgerline.sources.csv_format import CsvLayout, parse_lines
from ledgerline.sources.scratch import materialize
from ledgerline.sources.store import Store

FILE_VALIDATION_RESULTS = Table(
    "file_verdicts",
    build_schema(
        file_name=STRING,
        row_count=LONG,
        malformed_count=LONG,
        failed_rule_ids=ArrayType(LONG),
        accepted=BOOLEAN,
        malformed_reasons=ArrayType(STRING),
    ),
)


def validate_and_stage_files(
    store: Store, lines: DataFrame, layout: CsvLayout, suite: Suite
) -> DataFrame:
    """Stage the rows of well-formed files that pass `suite`; return all validation results.

    The results, which include every rejection reason, and the staged rows overwrite those of the
    previous call in a single commit.
    """
    results, accepted_rows = validate_files(lines, layout, suite, defect="malformed")
    results = store.replace(FILE_VALIDATION_RESULTS, results)
    store.replace(get_parsed_events_table(layout.feed), accepted_rows)
    store.commit()
    return results


def validate_files(
    lines: DataFrame,
    layout: CsvLayout,
    suite: Suite,
    defect: Literal["malformed", "reason"],
) -> tuple[DataFrame, DataFrame]:
    """Return the validation result for each file and the rows of the accepted files.

    `defect` names the `parse_lines` error column that invalidates a line, and therefore its file.
    Files are validated by aggregation, so a very large file is distributed across tasks.
    """
    # Keep headers, counted as neither rows nor errors, so header-only files are validated too.
    parsed = parse_lines(lines, layout).select(
        *get_parsed_events_table(layout.feed).columns,
        isnull(defect).alias("is_row"),
        when(~layout.is_header(), col(defect)).alias("malformed"),
    )
    parsed = materialize(parsed, "parsed-lines")
    results = materialize(
        FILE_VALIDATION_RESULTS.conform(_build_validation_results(parsed, suite)),
        "verdicts",
    )
    # Both join sides are plain scans, so AQE can split the skewed partition of a very large file.
    accepted_files = results.filter("accepted").select("file_name")
    return results, parsed.filter("is_row").join(
        accepted_files, "file_name", "left_semi"
    )


def summarize_line_errors(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the count and first line id of the invalid lines per file and error reason."""
    parsed = parse_lines(lines.filter(~layout.is_header()), layout)
    error_counts = parsed.groupBy("file_name", "reason").agg(
        count("reason").alias("line_count"), F.min("line_id").alias("first_line_id")
    )
    # A filter on `reason` itself would be pushed down below the parsing and evaluate it all twice.
    return error_counts.filter("line_count > 0")


def _build_validation_results(parsed: DataFrame, suite: Suite) -> DataFrame:
    file_stats = parsed.groupBy("file_name").agg(
        count_if("is_row").alias("row_count"),
        count("malformed").alias("malformed_count"),
        # The set is bounded: one possible reason per column, plus two more.
        sort_array(collect_set("malformed")).alias("malformed_reasons"),
        outcomes(suite, among="is_row").alias("outcomes"),
    )
    failed_rules = F.filter("outcomes", lambda outcome: ~outcome.success)
    return file_stats.withColumn("failed_rule_ids", failed_rules.rule_id).withColumn(
        "accepted", (col("malformed_count") == 0) & (size("failed_rule_ids") == 0)
    )
