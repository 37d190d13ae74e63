"""Load landed CSV lines. Valid rows and quarantined lines are committed together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StructType

from ledgerline.operators.dedup import filter_new_events
from ledgerline.operators.frames import union_all
from ledgerline.schemas import LANDED_LINES_SCHEMA, LONG, STRING, Table, build_schema
from ledgerline.sources.csv_format import CsvLayout, parse_lines
from ledgerline.sources.store import Store

QUARANTINE = Table("quarantine", LANDED_LINES_SCHEMA).extended(reason=STRING)

_LINEAGE_SCHEMA = build_schema(line_id=LONG, file_name=STRING)


def get_parsed_events_table(feed: Table) -> Table:
    """Return the table definition for a feed's parsed events, including lineage columns."""
    return Table(f"loaded_{feed.name}", StructType([*_LINEAGE_SCHEMA, *feed.schema]))


def load_lines(store: Store, lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Load or quarantine every unprocessed line; return the full parsed events table."""
    route_lines(store, _filter_unprocessed_lines(store, lines, layout), layout)
    store.commit()
    return store.read(get_parsed_events_table(layout.feed))


def append_new_events(store: Store, lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Append deduplicated landed events not yet in the store's feed; return the appended rows."""
    feed = layout.feed
    incoming = route_lines(
        store, _filter_unprocessed_lines(store, lines, layout), layout
    )
    appended = store.append(
        feed, filter_new_events(incoming, store.read(feed), feed.key[0])
    )
    store.commit()
    return appended


def route_lines(store: Store, lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Route each line to the parsed events table or to the quarantine, without committing.

    Returns the events from the valid lines. Headers are skipped, and every line is parsed once.
    """
    events_table = get_parsed_events_table(layout.feed)
    is_valid = isnull("reason")
    parsed = parse_lines(lines.filter(~layout.is_header()), layout).select(
        *events_table.columns, when(~is_valid, col("line")).alias("line"), "reason"
    )
    valid_events = store.split(parsed, is_valid, events_table, QUARANTINE)
    store.compact(events_table)
    store.compact(QUARANTINE)
    return valid_events.drop(*_LINEAGE_SCHEMA.names)


def _filter_unprocessed_lines(
    store: Store, lines: DataFrame, layout: CsvLayout
) -> DataFrame:
    tables = (get_parsed_events_table(layout.feed), QUARANTINE)
    processed_lines = union_all(
        store.read(table).select(*_LINEAGE_SCHEMA.names) for table in tables
    )
    return lines.join(processed_lines, _LINEAGE_SCHEMA.names, "left_anti")
