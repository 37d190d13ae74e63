"""Tests for CSV ingestion and export. All lines, including the malformed ones, are synthetic."""

import csv
from pathlib import Path

import pytest

from ledgerline.ingest.exports import export_feed
from ledgerline.ingest.gate import validate_and_stage_files, summarize_line_errors
from ledgerline.ingest.landing import land_files
from ledgerline.ingest.loads import (
    QUARANTINE,
    append_new_events,
    load_lines,
    get_parsed_events_table,
)
from ledgerline.operators import dedup
from ledgerline.quality.standard_suites import STANDARD_SUITES
from ledgerline.schemas import PRODUCT_ITEM, PRODUCT_ITEM_LINES, PURCHASE
from ledgerline.sources.csv_format import PRODUCT_ITEM_CSV, PURCHASE_CSV, read_csv
from ledgerline.sources.store import Store
from ledgerline.sources.tables import read_table
from tests.support import (
    make_df,
    make_item,
    make_landed_lines,
    make_purchase,
    make_session,
    collect_sorted_values,
)

HEADER = ",".join(PRODUCT_ITEM.columns)
VALID_LINE = "1,0,1,1,10,2023-01-01T00:00:00,2023-01-01"
REJECTION_REASONS = {
    "": "blank line",
    "1;0;1;1;10;2023-01-01T00:00:00;2023-01-01": "wrong number of fields",
    VALID_LINE + ",": "wrong number of fields",
    VALID_LINE + "\n": "unreadable transaction_date",
    "1,0,1,3000000000,10,2023-01-01T00:00:00,2023-01-01": "unreadable item_quantity",
    "1,0,1,1,10.005,2023-01-01T00:00:00,2023-01-01": "unreadable purchase_value",
    "1,0,1,1,10,2023-01-01 00:00:00,2023-01-01": "unreadable transaction_datetime",
    "1,0,1,1,10,2023-01-01T00:00:00,2023-02-29": "unreadable transaction_date",
    ",0,1,1,10,2023-01-01T00:00:00,2023-01-01": "empty prod_item_id",
}


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path))


def create_raw_lines_df(spark, *files: list[dict]):
    return make_df(
        spark, PRODUCT_ITEM_LINES, *(line for file in files for line in file)
    )


def test_load_quarantines_invalid_lines_and_skips_processed_lines(spark, open_store):
    first_file = make_landed_lines(
        "a.csv", HEADER, VALID_LINE, VALID_LINE, *REJECTION_REASONS
    )
    second_file = make_landed_lines(
        "b.csv", "-007,,,,-0.5,2023-01-01T00:00:00.25,2023-01-01", first_id=50
    )
    load_lines(open_store(), create_raw_lines_df(spark, first_file), PRODUCT_ITEM_CSV)
    loaded_df = load_lines(
        open_store(),
        create_raw_lines_df(spark, first_file, second_file),
        PRODUCT_ITEM_CSV,
    )

    columns = ("line_id", "prod_item_id", "purchase_value", "transaction_datetime")
    assert collect_sorted_values(loaded_df, *columns) == [
        (2, 1, "10.00", "2023-01-01 00:00:00"),
        (3, 1, "10.00", "2023-01-01 00:00:00"),
        (50, -7, "-0.50", "2023-01-01 00:00:00.250000"),
    ]
    assert collect_sorted_values(
        open_store().read(QUARANTINE), "line", "reason"
    ) == sorted(REJECTION_REASONS.items())


@pytest.mark.parametrize(
    "broadcast_ids", [dedup.MAX_BROADCAST_IDS, 0], ids=["small", "large"]
)
def test_append_deduplicates_against_existing_events(
    spark, open_store, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(dedup, "MAX_BROADCAST_IDS", broadcast_ids)
    existing_events = [
        make_item(1, "2023-01-01"),
        make_item(2, "2023-01-09 23:59:59.999999", product_id=None),
    ]
    store = open_store()
    store.append(
        PRODUCT_ITEM, make_df(spark, PRODUCT_ITEM, *existing_events, *existing_events)
    )
    store.commit()
    lines = (
        VALID_LINE,
        "2,0,,1,10.0,2023-01-09T23:59:59.999999,2023-01-09",
        "3" + VALID_LINE,
        "3" + VALID_LINE,
    )

    for file_name, expected in (("a.csv", [(31,)]), ("sent_again.csv", [])):
        appended_df = append_new_events(
            open_store(),
            create_raw_lines_df(spark, make_landed_lines(file_name, *lines)),
            PRODUCT_ITEM_CSV,
        )
        assert collect_sorted_values(appended_df, "prod_item_id") == expected
    assert open_store().read(PRODUCT_ITEM).count() == 5


def test_only_rows_from_valid_files_are_staged(spark, open_store):
    raw_lines_df = create_raw_lines_df(
        spark,
        make_landed_lines("sound.csv", HEADER, VALID_LINE, VALID_LINE),
        make_landed_lines("malformed.csv", VALID_LINE, "", first_id=10),
        make_landed_lines(
            "negative.csv", VALID_LINE, VALID_LINE.replace(",10,", ",-10,"), first_id=20
        ),
        make_landed_lines("no_rows.csv", HEADER, first_id=30),
    )
    results_df = validate_and_stage_files(
        open_store(), raw_lines_df, PRODUCT_ITEM_CSV, STANDARD_SUITES[PRODUCT_ITEM.name]
    )
    assert collect_sorted_values(results_df) == [
        ("malformed.csv", 1, 1, [], False, ["blank line"]),
        ("negative.csv", 2, 0, [209], False, []),
        ("no_rows.csv", 0, 0, [201], False, []),
        ("sound.csv", 2, 0, [], True, []),
    ]
    assert collect_sorted_values(
        open_store().read(get_parsed_events_table(PRODUCT_ITEM)), "line_id"
    ) == [(2,), (3,)]


def test_line_errors_are_counted_per_file_and_reason(spark):
    malformed_file = make_landed_lines("a.csv", HEADER, VALID_LINE, "", "x", "")
    raw_lines_df = create_raw_lines_df(
        spark, malformed_file, make_landed_lines("b.csv", VALID_LINE, first_id=9)
    )
    assert collect_sorted_values(
        summarize_line_errors(raw_lines_df, PRODUCT_ITEM_CSV)
    ) == [
        ("a.csv", "blank line", 2, 3),
        ("a.csv", "wrong number of fields", 1, 4),
    ]


def test_export_overwrites_previous_files(spark, tmp_path):
    for event in (
        make_item(1, "2023-01-01"),
        make_item(2, "2023-01-02 03:04:05.060", product_id=None),
    ):
        export_feed(
            make_df(spark, PRODUCT_ITEM, event), PRODUCT_ITEM_CSV, str(tmp_path)
        )
    files = (tmp_path / "product_item_export").rglob("*.csv")
    assert [
        row for file in files for row in csv.reader(file.read_text().splitlines())
    ] == [
        PRODUCT_ITEM.columns,
        ["2", "0", "", "1", "10.00", "2023-01-02T03:04:05.06", "2023-01-02"],
    ]


def test_export_quotes_special_characters_and_doubles_embedded_quotes(spark, tmp_path):
    event = make_purchase(1, "2023-01-01", purchase_status='a "b",\nc')
    export_feed(make_df(spark, PURCHASE, event), PURCHASE_CSV, str(tmp_path))
    (file,) = (tmp_path / "purchase_export").glob("*.csv")
    _, row = file.read_text().split("\n", 1)
    assert (
        row
        == '1,0,1,1,0,2023-01-01,,1,10.00,"a ""b"",\nc",2023-01-01 00:00:00,2023-01-01\n'
    )


def test_export_round_trips_special_characters(spark, tmp_path):
    special_chars = [
        "",
        *'",\n\r\\ \t\0#a',
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
    ]
    statuses = sorted(
        {a + b + c for a in special_chars for b in special_chars for c in special_chars}
        - {""}
    )
    events = (
        make_purchase(n, "2023-01-01", purchase_status=status)
        for n, status in enumerate(statuses)
    )
    export_dir = export_feed(
        make_df(spark, PURCHASE, *events), PURCHASE_CSV, str(tmp_path)
    )
    actual = collect_sorted_values(
        read_csv(spark, PURCHASE_CSV, export_dir), "purchase_id", "purchase_status"
    )
    assert actual == list(enumerate(statuses))


def test_lines_are_ingested_once_with_unique_ordered_ids(spark, tmp_path):
    small_partition_session = make_session(
        spark, {"spark.sql.files.maxPartitionBytes": "700"}
    )
    line_counts = {}
    for batch in ({"large.csv": 900, "small.csv": 2}, {"added.csv": 3, "small.csv": 4}):
        line_counts |= batch
        for file_name, line_count in batch.items():
            (tmp_path / file_name).write_text(
                "".join(f"{n}\r\n" for n in range(line_count))
            )
        land_files(
            small_partition_session,
            f"{tmp_path}/*.csv",
            str(tmp_path),
            PRODUCT_ITEM_LINES,
        )

    rows = collect_sorted_values(read_table(spark, str(tmp_path), PRODUCT_ITEM_LINES))
    assert len({line_id for line_id, _, _ in rows}) == len(rows)
    for file_name, line_count in line_counts.items():
        assert [
            int(line) for _, file, line in rows if Path(file).name == file_name
        ] == [*range(line_count)]
