"""Marketplace table definitions: names, schemas, entity keys and domain constants."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A named table with a declared schema and, for a change feed, its entity key."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def columns_except(self, *names: str) -> list[str]:
        return [column for column in self.columns if column not in names]

    @property
    def attributes(self) -> list[str]:
        """The payload columns: all except the entity key and the transaction timestamp and date."""
        return self.columns_except(
            *self.key, "transaction_datetime", "transaction_date"
        )

    @property
    def event_order(self) -> list[str]:
        """The sort columns for an entity's events: timestamp, then the rest as tiebreakers.

        This is a total order, so results are deterministic for any file layout or partitioning.
        """
        return [
            "transaction_datetime",
            *self.columns_except(*self.key, "transaction_datetime"),
        ]

    def order_deciding(self, columns: Iterable[str]) -> list[str]:
        """Return the shortest prefix of `event_order` that determines the values of `columns`."""
        sort_columns = self.event_order
        return sort_columns[: max(map(sort_columns.index, columns)) + 1]

    def extended(self, name: str | None = None, **columns: DataType) -> "Table":
        """Return a copy of this table with `columns` appended and, optionally, a new name."""
        schema = StructType([*self.schema, *build_schema(**columns)])
        return Table(name or self.name, schema, self.key)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly this table's columns from `df`, in schema order."""
        return df if df.columns == self.columns else df.select(*self.columns)


PURCHASE = Table(
    "purchase",
    build_schema(
        purchase_id=LONG,
        purchase_partition=LONG,
        buyer_id=LONG,
        prod_item_id=LONG,
        prod_item_partition=LONG,
        order_date=DATE,
        release_date=DATE,
        producer_id=LONG,
        purchase_total_value=MONEY,
        purchase_status=STRING,
        transaction_datetime=TIMESTAMP,
        transaction_date=DATE,
    ),
    key=("purchase_id",),
)

PRODUCT_ITEM = Table(
    "product_item",
    build_schema(
        prod_item_id=LONG,
        prod_item_partition=LONG,
        product_id=LONG,
        item_quantity=INT,
        purchase_value=MONEY,
        transaction_datetime=TIMESTAMP,
        transaction_date=DATE,
    ),
    key=("prod_item_id", "prod_item_partition"),
)

EXTRA_INFO = Table(
    "purchase_extra_info",
    build_schema(
        purchase_id=LONG,
        purchase_partition=LONG,
        subsidiary=STRING,
        transaction_datetime=TIMESTAMP,
        transaction_date=DATE,
    ),
    key=("purchase_id", "purchase_partition"),
)

HISTORY = Table(
    "gmv_hist",
    build_schema(
        purchase_id=LONG,
        purchase_partition=LONG,
        buyer_id=LONG,
        producer_id=LONG,
        product_id=LONG,
        subsidiary=STRING,
        purchase_status=STRING,
        order_date=DATE,
        release_date=DATE,
        purchase_total_value=MONEY,
        item_quantity=INT,
        purchase_value=MONEY,
        row_hash=LONG,
        valid_from=DATE,
        valid_to=DATE,
        is_current=BOOLEAN,
        transaction_date=DATE,
        transaction_datetime=TIMESTAMP,
    ),
    key=("purchase_id", "valid_from"),
)

LANDED_LINES_SCHEMA = build_schema(line_id=LONG, file_name=STRING, line=STRING)
PURCHASE_LINES = Table("purchase_csv", LANDED_LINES_SCHEMA)
PRODUCT_ITEM_LINES = Table("product_item_csv", LANDED_LINES_SCHEMA)

RUN_REQUEST = Table(
    "run_request",
    build_schema(request_id=LONG, requested_at=TIMESTAMP, origin=STRING, ref_date=DATE),
)

QUALITY_RULE = Table(
    "quality_rule",
    build_schema(
        rule_id=LONG,
        table_name=STRING,
        column_name=STRING,
        rule_kind=STRING,
        min_value=STRING,
        allowed_values=ArrayType(STRING),
        mostly=DecimalType(3, 2),
    ),
)

FEEDS = (PURCHASE, PRODUCT_ITEM, EXTRA_INFO)

# SCD Type 2 tracked columns: a change in any of them opens a new version of a purchase.
BUSINESS_COLUMNS = (
    "buyer_id",
    "producer_id",
    "product_id",
    "subsidiary",
    "purchase_status",
    "order_date",
    "release_date",
    "purchase_total_value",
    "item_quantity",
    "purchase_value",
)
# The date and amount of a purchase's contribution to GMV.
PAYMENT_COLUMNS = ("release_date", "purchase_total_value")
STATE_COLUMNS = HISTORY.columns_except(
    "row_hash", "valid_from", "valid_to", "is_current"
)
VERSION_COLUMNS = HISTORY.columns_except("row_hash")

# Purchase statuses and the sequence of transitions that leads to each.
STARTED = "INICIADA"
APPROVED = "APROVADA"
CANCELLED = "CANCELADA"
REFUNDED = "REEMBOLSADA"
STATUSES = (STARTED, APPROVED, CANCELLED, REFUNDED)
PAID_STATUSES = (APPROVED, REFUNDED)
STATUS_FLOWS = (
    (STARTED,),
    (STARTED, APPROVED),
    (STARTED, CANCELLED),
    (STARTED, APPROVED, REFUNDED),
)

# The subsidiaries that a purchase can be booked under.
DOMESTIC = "nacional"
INTERNATIONAL = "internacional"
SUBSIDIARIES = (DOMESTIC, INTERNATIONAL)
