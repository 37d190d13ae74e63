"""Tests for the shared fingerprint and date parsing functions."""

from datetime import date, datetime

import pytest

from ledgerline.functions import fingerprint, parse_day
from ledgerline.plans.snapshots import change_fingerprints
from ledgerline.schemas import BUSINESS_COLUMNS, HISTORY
from tests.support import connect_duckdb, make_df


def test_fingerprint_distinguishes_similar_rows(spark):
    rows = [
        {},
        {"buyer_id": 0},
        {"buyer_id": 5},
        {"producer_id": 5},
        {"buyer_id": 1, "producer_id": 2},
        {"buyer_id": 2, "producer_id": 1},
        {"subsidiary": ""},
        {"purchase_status": ""},
        {"subsidiary": "ab", "purchase_status": "c"},
        {"subsidiary": "a", "purchase_status": "bc"},
        {"subsidiary": "abc", "purchase_status": ""},
        {"subsidiary": "", "purchase_status": "abc"},
        {"subsidiary": "caf\N{LATIN SMALL LETTER E WITH ACUTE}"},
        {"subsidiary": "cafe\N{COMBINING ACUTE ACCENT}"},
        {"order_date": "2023-01-01"},
        {"release_date": "2023-01-01"},
        {"purchase_total_value": "0.05"},
        {"purchase_value": "0.05"},
        {"item_quantity": 5},
    ]
    fingerprints = (
        make_df(spark, HISTORY, *rows).select(fingerprint(BUSINESS_COLUMNS)).collect()
    )
    assert len(set(fingerprints)) == len(rows)


def test_fingerprint_depends_only_on_business_columns(spark, awkward_dir):
    versions_df = change_fingerprints(spark, awkward_dir)
    rows = versions_df.select(*BUSINESS_COLUMNS, "fingerprint").collect()
    assert len(rows) == len(connect_duckdb(awkward_dir).table("gmv_hist"))
    assert (
        len(set(rows))
        == len({row[:-1] for row in rows})
        == len({row[-1] for row in rows})
    )


def test_parse_day_accepts_dates_and_iso_strings():
    assert parse_day("2023-03-31") == parse_day(date(2023, 3, 31)) == date(2023, 3, 31)


@pytest.mark.parametrize(
    "value",
    [
        "2023-02-30",
        "20230331",
        "2023-03-31' OR '1",
        "today",
        datetime(2023, 3, 31),
        7,
        None,
    ],
)
def test_parse_day_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        parse_day(value)
