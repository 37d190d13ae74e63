"""CSV support for the feeds: reading and writing files, and parsing raw landed lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    nullif,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType

from ledgerline.schemas import (
    DATE,
    INT,
    LONG,
    MONEY,
    PRODUCT_ITEM,
    PURCHASE,
    STRING,
    TIMESTAMP,
    Table,
)

# Multiline CSV files are not splittable, so limit each file to a row count that a single task
# can handle.
_MAX_ROWS_PER_FILE = 2_000_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would drop NULs adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Strict field formats. Casts alone would accept padding, signs and partial dates.
_INTEGER_PATTERN = "-?[0-9]+"
_MONEY_PATTERN = _INTEGER_PATTERN + "([.][0-9]{1,2})?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"


@dataclass(frozen=True)
class CsvLayout:
    """A feed's CSV layout: its column order and the date/time separator in timestamps."""

    feed: Table
    time_separator: str

    def is_header(self) -> Column:
        return col("line") == ",".join(self.feed.columns)

    def parse_field(self, raw_value: Column, data_type: DataType) -> Column:
        """Parse `raw_value` as `data_type`, returning null if empty, malformed or out of range."""
        if data_type == STRING:
            return nullif(raw_value, lit(""))
        pattern = {
            INT: _INTEGER_PATTERN,
            LONG: _INTEGER_PATTERN,
            MONEY: _MONEY_PATTERN,
            DATE: _DATE_PATTERN,
            TIMESTAMP: _DATE_PATTERN + self.time_separator + _TIME_PATTERN,
        }[data_type]
        return when(
            raw_value.rlike(rf"\A{pattern}\z"),
            raw_value.try_cast(data_type.simpleString()),
        )


PURCHASE_CSV = CsvLayout(PURCHASE, time_separator=" ")
PRODUCT_ITEM_CSV = CsvLayout(PRODUCT_ITEM, time_separator="T")


def write_csv(events: DataFrame, layout: CsvLayout, path: str) -> None:
    """Write CSV files with headers to a new folder. Nulls and empty strings become empty fields."""
    formatted_columns = {}
    for field in layout.feed.schema:
        if field.dataType == STRING:
            formatted_columns[field.name] = nullif(field.name, lit(""))
        elif field.dataType == TIMESTAMP:
            # Unlike any format pattern, a cast emits fractional seconds only when they are nonzero.
            as_string = col(field.name).cast("string")
            formatted_columns[field.name] = replace(
                as_string, lit(" "), lit(layout.time_separator)
            )
    writer = layout.feed.conform(events).withColumns(formatted_columns).write
    writer.options(**_DIALECT, lineSep="\n", maxRecordsPerFile=_MAX_ROWS_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, layout: CsvLayout, path: str) -> DataFrame:
    """Read CSV files with the declared schema, failing on a header mismatch or malformed field."""
    has_strings = any(field.dataType == STRING for field in layout.feed.schema)
    multiline_options = {"multiLine": True, "lineSep": "\n"} if has_strings else {}
    reader = spark.read.schema(layout.feed.schema).options(
        **_DIALECT, **multiline_options
    )
    return reader.options(mode="FAILFAST", enforceSchema=False).csv(path)


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse raw, unquoted CSV lines and add the feed's typed columns. Invalid input never raises.

    `malformed` holds the parse error. `reason` holds the rejection reason: either that parse error
    or an empty required field. Both are null for a valid line.
    """
    feed, fields = layout.feed, col("_fields")
    raw_columns = {name: get(fields, index) for index, name in enumerate(feed.columns)}
    typed_columns = {
        f.name: layout.parse_field(raw_columns[f.name], f.dataType) for f in feed.schema
    }

    parse_error = when(col("line") == "", "blank line")
    parse_error = parse_error.when(
        size(fields) != len(raw_columns), "wrong number of fields"
    )
    for name, raw_value in raw_columns.items():
        parse_error = parse_error.when(
            isnull(name) & (raw_value != ""), f"unreadable {name}"
        )
    required_columns = (feed.key[0], "transaction_datetime", "transaction_date")
    missing_field_errors = [
        when(isnull(name), f"empty {name}") for name in required_columns
    ]
    return (
        lines.withColumn("_fields", split("line", ","))
        .withColumns(typed_columns)
        .withColumn("malformed", parse_error)
        .withColumn("reason", coalesce("malformed", *missing_field_errors))
        .drop("_fields")
    )
