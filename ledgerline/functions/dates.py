"""Helpers for dates, intervals and validity periods."""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    isnull,
    lit,
    make_dt_interval,
    to_date,
    trunc,
)


def parse_day(value: date | str) -> date:
    """Parse a date or a `yyyy-MM-dd` string into a date. Raise `ValueError` for anything else."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value, re.ASCII):
        return date.fromisoformat(value)
    raise ValueError(f"not a date: {value!r}")


def in_force_on(as_of_date: date) -> Column:
    """Return whether `as_of_date` falls in a version's half-open period [valid_from, valid_to)."""
    as_of = lit(parse_day(as_of_date))
    return (col("valid_from") <= as_of) & (
        isnull("valid_to") | (col("valid_to") > as_of)
    )


def month_of(date_column: str) -> Column:
    """Truncate a date column to the first day of the month."""
    return trunc(date_column, "month")


def booking_delay() -> Column:
    """Return the number of days from the event date to the booking date."""
    return datediff("transaction_date", to_date("transaction_datetime"))


def hours(count: Column | int) -> Column:
    """Return an interval of whole hours to add to a timestamp."""
    return make_dt_interval(hours=lit(count))
