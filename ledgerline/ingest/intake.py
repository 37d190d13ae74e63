"""Load landed files into the feeds that the daily job reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerline.ingest.gate import FILE_VALIDATION_RESULTS, validate_files
from ledgerline.operators.dedup import filter_new_events
from ledgerline.operators.frames import union_all
from ledgerline.quality.rules import Suite, read_suites
from ledgerline.schemas import PRODUCT_ITEM_LINES, PURCHASE_LINES
from ledgerline.sources.csv_format import PRODUCT_ITEM_CSV, PURCHASE_CSV, CsvLayout
from ledgerline.sources.store import Store
from ledgerline.sources.tables import (
    list_feed_paths,
    open_feed_store,
    has_table,
    read_table,
)

LANDED_TABLES = {PURCHASE_LINES: PURCHASE_CSV, PRODUCT_ITEM_LINES: PRODUCT_ITEM_CSV}


def load_landed_files(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Append events from valid landed files to clones of the feeds; return all validation results.

    A file is accepted as a whole if every line can be loaded and its rows pass the feed's rules.
    The shallow clones in `out_dir` reference the source feeds' files, which are never modified.
    Each feed is updated atomically, and events it already contains are skipped.
    """
    suites, results = read_suites(spark, data_dir), []
    for table, layout in LANDED_TABLES.items():
        feed = layout.feed
        store = open_feed_store(spark, out_dir, layout.feed)
        if has_table(spark, data_dir, table):
            if store.version == 0:
                for path in list_feed_paths(spark, data_dir, feed):
                    store.link(feed.name, path)
            _load_feed(
                store, read_table(spark, data_dir, table), layout, suites[feed.name]
            )
        results.append(
            store.read(FILE_VALIDATION_RESULTS).select(
                lit(feed.name).alias("feed"), "*"
            )
        )
    return union_all(results)


def _load_feed(store: Store, lines: DataFrame, layout: CsvLayout, suite: Suite) -> None:
    """Load files not yet accepted. Rejected files are revalidated, as rules may have changed."""
    feed = layout.feed
    loaded_files = store.read(FILE_VALIDATION_RESULTS).filter("accepted")
    pending_lines = lines.join(
        loaded_files.select("file_name"), "file_name", "left_anti"
    )
    results, accepted_rows = validate_files(
        pending_lines, layout, suite, defect="reason"
    )
    store.append(
        feed,
        filter_new_events(feed.conform(accepted_rows), store.read(feed), feed.key[0]),
    )
    store.replace(FILE_VALIDATION_RESULTS, loaded_files.unionByName(results))
    store.commit()
