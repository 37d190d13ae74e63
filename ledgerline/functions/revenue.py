"""Business definitions shared by all revenue reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerline.schemas import MONEY_TOTAL


def is_paid() -> Column:
    """Return whether a purchase is paid, based only on its release date.

    The status is entered manually and can be wrong.
    """
    return col("release_date").isNotNull()


def total(
    amount: Column | str = "purchase_total_value", where: Column | None = None
) -> Column:
    """Return the exact sum of `amount` over rows matching `where`, or null if it has no values."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return F.sum(amount).cast(MONEY_TOTAL.simpleString())


def total_or_zero(
    amount: Column | str = "purchase_total_value", where: Column | None = None
) -> Column:
    """Like `total`, but return zero instead of null."""
    return coalesce(total(amount, where), lit(0))
