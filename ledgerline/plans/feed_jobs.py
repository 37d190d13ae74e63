"""CSV load, CSV export and compaction jobs for the feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerline.ingest.exports import export_feed
from ledgerline.ingest.gate import validate_and_stage_files, summarize_line_errors
from ledgerline.ingest.intake import LANDED_TABLES
from ledgerline.ingest.loads import append_new_events, load_lines
from ledgerline.operators.dedup import drop_consecutive_duplicates
from ledgerline.operators.frames import cluster_by_range, union_all
from ledgerline.quality.rules import read_suites
from ledgerline.schemas import PRODUCT_ITEM_LINES, PURCHASE, PURCHASE_LINES
from ledgerline.sources.csv_format import (
    PRODUCT_ITEM_CSV,
    PURCHASE_CSV,
    CsvLayout,
    read_csv,
)
from ledgerline.sources.scratch import new_scratch_dir
from ledgerline.sources.store import open_output_store, publish
from ledgerline.sources.tables import list_feed_paths, read_table

log = logging.getLogger(__name__)


def product_item_csv_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the item feed as CSV and return the rows read back from the files."""
    return _export(spark, data_dir, PRODUCT_ITEM_CSV, out_dir)


def purchase_csv_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the purchase feed as CSV, preserving status text verbatim, and read it back."""
    return _export(spark, data_dir, PURCHASE_CSV, out_dir)


def product_item_csv_load(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the landed item lines into a typed table, quarantining those that do not parse."""
    lines = read_table(spark, data_dir, PRODUCT_ITEM_LINES)
    return load_lines(
        open_output_store(spark, out_dir, "product_item_load"), lines, PRODUCT_ITEM_CSV
    )


def purchase_csv_load(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append deduplicated landed purchase events to a copy of the feed and return the new rows.

    The copy is a shallow clone that references the feed's files, so creating it copies no data.
    """
    store = open_output_store(spark, out_dir, "purchase_load")
    if store.version == 0:
        for path in list_feed_paths(spark, data_dir, PURCHASE):
            store.link(PURCHASE.name, path)
    return append_new_events(
        store, read_table(spark, data_dir, PURCHASE_LINES), PURCHASE_CSV
    )


def landed_file_gate(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Accept or reject each landed purchase file as a whole, and stage the accepted rows."""
    return validate_and_stage_files(
        open_output_store(spark, out_dir, "file_gate"),
        read_table(spark, data_dir, PURCHASE_LINES),
        PURCHASE_CSV,
        read_suites(spark, data_dir)[PURCHASE.name],
    ).drop("malformed_reasons")


def landed_line_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each landed file's errors for its sender, with counts and first line numbers."""
    return union_all(
        summarize_line_errors(read_table(spark, data_dir, table), layout).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, layout in LANDED_TABLES.items()
    )


def purchase_event_compaction(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the purchase feed without consecutive duplicates, clustered by transaction date."""
    changes = drop_consecutive_duplicates(
        read_table(spark, data_dir, PURCHASE), PURCHASE
    )
    # The secondary clustering columns let a high-volume date span multiple files.
    cluster_columns = ("transaction_date", "purchase_id", "transaction_datetime")
    return publish(
        cluster_by_range(changes, cluster_columns), out_dir, "compacted_purchase"
    )


def _export(
    spark: SparkSession, data_dir: str, layout: CsvLayout, out_dir: str | None
) -> DataFrame:
    events = read_table(spark, data_dir, layout.feed)
    export_dir = export_feed(
        events, layout, out_dir or new_scratch_dir(spark, "export")
    )
    log.info("exported %s to %s", layout.feed.name, export_dir)
    return read_csv(spark, layout, export_dir)
