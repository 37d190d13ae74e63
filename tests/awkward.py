"""Small test tables that cover edge cases.

Values come from small domains, so ties, duplicates and nulls are common. Dates fall on or near the
default report dates. One purchase and one item each account for a third of their table's rows.
"""

from datetime import date, datetime, time, timedelta
from random import Random

from ledgerline import schemas
from ledgerline.plans import defaults
from ledgerline.schemas import Table
from tests.support import make_purchase, make_rule

# All text here is synthetic test data, including the corrupted lines.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " nacional",
    "aprovada",
    "null",
    "\\N",
    'say "yes", then',
    '"',
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "ends in\\",
    "#hash",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    # These two sort one way by code point and the other way in UTF-16.
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
    "long " * 900,
]
_BAD_FIELDS = [
    " 7",
    "+7",
    "1e3",
    "7.",
    "1.234",
    "٣",
    "3000000000",
    "99999999999999999999",
    "2023-02-30",
    "2023-2-3",
    "2023-01-01 24:00:00",
    "2023-01-01T23:59:60",
    "2023-01-01T10:00:00.1234567",
    "",
]

_BOUNDARY_DATES = (
    date(2021, 1, 1),
    defaults.FIRST_COMPARED_ORDER_DAY,
    defaults.LAST_COMPARED_ORDER_DAY,
    defaults.FIRST_MONTH_CLOSE,
    *defaults.MANUAL_RUN_DATES,
    *defaults.SCHEDULE_DATES,
    *defaults.REFRESH_DATES,
    *defaults.CLOSING_DATES,
)
_DAYS = [
    day + timedelta(days=offset)
    for day in _BOUNDARY_DATES
    for offset in (-7, -1, 0, 0, 1)
]
_TIMES = [
    time(0),
    time(0),
    time(0, 0, 0, 1),
    time(12, 30, 0, 500_000),
    time(23, 59, 59, 999_999),
]
_PARTITIONS = [0, 0, 0, 0, 1, -1, None]
_MONEY = ["0", "0.10", "5", "5", "10", "10", "-7.25", "9999999999999999.99", None]
_BIG_ID = 2**40
_PURCHASE_IDS = [*range(1, 50), _BIG_ID, *[defaults.TRACED_PURCHASE_ID] * 25]
_ITEM_IDS = [*range(1, 12), _BIG_ID, *[20] * 6]


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    rng = Random(seed)
    new_purchase = make_purchase(
        50, "2023-06-01", order_date="2023-06-01", purchase_total_value=None
    )
    purchases = [*_generate_feed_rows(rng, schemas.PURCHASE, 260), new_purchase]
    items = _generate_feed_rows(rng, schemas.PRODUCT_ITEM, 90)
    landed_purchases = purchases[:30] + _generate_feed_rows(rng, schemas.PURCHASE, 120)
    landed_items = items[:10] + _generate_feed_rows(rng, schemas.PRODUCT_ITEM, 120)
    return {
        schemas.PURCHASE: purchases,
        schemas.PRODUCT_ITEM: items,
        schemas.EXTRA_INFO: _generate_feed_rows(rng, schemas.EXTRA_INFO, 130),
        schemas.HISTORY: _generate_feed_rows(rng, schemas.HISTORY, 200),
        schemas.PURCHASE_LINES: _generate_landed_lines(
            rng, schemas.PURCHASE, landed_purchases, " "
        ),
        schemas.PRODUCT_ITEM_LINES: _generate_landed_lines(
            rng, schemas.PRODUCT_ITEM, landed_items, "T"
        ),
        schemas.RUN_REQUEST: _generate_run_requests(rng),
        schemas.QUALITY_RULE: _build_quality_rules(),
    }


def _get_column_domains(table: Table) -> dict[str, list]:
    domains = {
        "purchase_id": _PURCHASE_IDS,
        "purchase_partition": _PARTITIONS,
        "buyer_id": [*range(-1, 150), _BIG_ID, *[None] * 15],
        "prod_item_id": _ITEM_IDS + ([None, 99] if table == schemas.PURCHASE else []),
        "prod_item_partition": _PARTITIONS,
        "order_date": _DAYS + [None] * 8,
        "release_date": _DAYS[::6] + [None] * 8,
        "producer_id": [0, 1, 1, 1, 2, 3, 4, _BIG_ID, None],
        "product_id": [0, 1, 1, 1, *range(2, 14), None],
        "purchase_total_value": _MONEY,
        "purchase_value": _MONEY,
        "item_quantity": [1, 1, 2, 10, None],
        "purchase_status": [*schemas.STATUSES * 12, *EDGE_CASE_TEXTS, None, None, None],
        "subsidiary": [*schemas.SUBSIDIARIES * 20, *EDGE_CASE_TEXTS, *[None] * 10],
        "row_hash": [1, 2],
        "valid_from": _DAYS,
        "valid_to": _DAYS + [None] * 50,
        "is_current": [True, False],
        "transaction_datetime": [
            datetime.combine(day, time_of_day)
            for day in _DAYS
            for time_of_day in _TIMES
        ],
    }
    return {
        column: domain for column, domain in domains.items() if column in table.columns
    }


def _generate_feed_rows(rng: Random, table: Table, min_rows: int) -> list[dict]:
    """Generate new rows, exact duplicates, and near-duplicates with one or two values changed."""
    domains = _get_column_domains(table)
    rows: list[dict] = []
    while len(rows) < min_rows:
        if rows and rng.random() < 0.1:
            rows += [rng.choice(rows)] * rng.choice([1, 1, 3])
            continue
        is_copy = rows and rng.random() < 0.5
        columns_to_set = (
            rng.sample(list(domains), rng.choice([0, 1, 1, 2])) if is_copy else domains
        )
        row = dict(rng.choice(rows)) if is_copy else {}
        row |= {column: rng.choice(domains[column]) for column in columns_to_set}
        delay = timedelta(days=rng.choice([0, 0, 0, 0, 1, 15, 90, -1]))
        rows.append(
            row | {"transaction_date": row["transaction_datetime"].date() + delay}
        )
    return rows


def _generate_landed_lines(
    rng: Random, feed: Table, events: list[dict], time_separator: str
) -> list[dict]:
    def format_field(value) -> str:
        if isinstance(value, datetime):
            return value.isoformat(time_separator)
        return "" if value is None else str(value).replace("\n", " ").replace("\r", " ")

    header = ",".join(feed.columns)
    lines = [
        ("only_header.csv", header),
        ("broken.csv", ""),
        ("broken.csv", header.upper()),
    ]
    for event in events:
        fields = [format_field(event[column]) for column in feed.columns]
        lines.append((f"part_{rng.randrange(12)}.csv", ",".join(fields)))
        fields[rng.randrange(len(fields))] = rng.choice(_BAD_FIELDS)
        lines.append(("broken.csv", rng.choice(",,,,,;").join(fields)))
    lines += [(f"part_{index}.csv", header) for index in range(12)]
    return [
        {"line_id": _BIG_ID + 7 * index, "file_name": file_name, "line": line}
        for index, (file_name, line) in enumerate(lines)
    ]


def _generate_run_requests(rng: Random) -> list[dict]:
    requests = []
    for request_id, day in enumerate(rng.choices(_DAYS, k=50)):
        ref_dates = [None, None, day - timedelta(days=1), day - timedelta(days=30)]
        requests.append(
            {
                "request_id": request_id,
                "requested_at": datetime.combine(day, rng.choice(_TIMES)),
                "origin": "manual",
                "ref_date": rng.choice(ref_dates),
            }
        )
    return requests


def _build_quality_rules() -> list[dict]:
    """Build lenient rules that the feeds pass overall, plus invalid rules for the history table."""
    statuses = [*schemas.STATUSES, 'say "yes", then', None]
    return [
        make_rule(9, "purchase", "row_count", min_value="3"),
        make_rule(_BIG_ID, "purchase", "not_null", "order_date", mostly="0.75"),
        make_rule(
            3,
            "purchase",
            "at_least",
            "purchase_total_value",
            min_value="0.10",
            mostly="0.50",
        ),
        make_rule(
            4,
            "purchase",
            "one_of",
            "purchase_status",
            allowed_values=statuses,
            mostly="0.50",
        ),
        make_rule(
            5,
            "purchase",
            "at_least",
            "release_date",
            min_value="2021-01-01",
            mostly="0.50",
        ),
        make_rule(6, "purchase", "one_of", "buyer_id", allowed_values=[], mostly="0"),
        make_rule(7, "product_item", "not_null", "prod_item_id"),
        make_rule(
            8,
            "product_item",
            "one_of",
            "purchase_value",
            allowed_values=["5.00"],
            mostly="0.01",
        ),
        make_rule(20, "gmv_hist", "one_of", "is_current", allowed_values=["true"]),
        make_rule(
            21,
            "gmv_hist",
            "one_of",
            "subsidiary",
            allowed_values=list(schemas.SUBSIDIARIES),
        ),
        make_rule(22, "gmv_hist", "at_least", "valid_from", min_value="yesterday"),
        make_rule(23, "gmv_hist", "at_least", "buyer_id"),
        make_rule(24, "gmv_hist", "one_of", "subsidiary"),
        make_rule(25, "gmv_hist", "not_null", "PURCHASE_ID"),
        make_rule(26, "gmv_hist", "unique", "purchase_id"),
        make_rule(27, "gmv_hist", "row_count", min_value="many"),
        make_rule(30, "Purchase", "row_count", min_value="1000000"),
    ]
