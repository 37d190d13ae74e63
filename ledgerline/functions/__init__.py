"""Column expressions shared across jobs."""

from ledgerline.functions.changes import (
    differs_from,
    fingerprint,
    rows_signature,
    set_signature,
)
from ledgerline.functions.dates import (
    booking_delay,
    hours,
    in_force_on,
    month_of,
    parse_day,
)
from ledgerline.functions.draws import Draws
from ledgerline.functions.revenue import is_paid, total, total_or_zero

__all__ = [
    "Draws",
    "booking_delay",
    "differs_from",
    "fingerprint",
    "hours",
    "in_force_on",
    "is_paid",
    "month_of",
    "parse_day",
    "rows_signature",
    "set_signature",
    "total",
    "total_or_zero",
]
