"""Expand a purchase's final status into the sequence of status events leading to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, struct, to_date, when

from ledgerline.functions import Draws, hours
from ledgerline.schemas import PAID_STATUSES, PURCHASE, STATUS_FLOWS

# Minimum and maximum number of hours between consecutive statuses.
HOURS_BETWEEN_STEPS = (12, 72)


def final_states(events: DataFrame) -> DataFrame:
    """Return each purchase's latest values with the timestamp of its first event."""
    latest_state = F.max(struct(*PURCHASE.order_deciding(PURCHASE.attributes)))
    return (
        events.groupBy("purchase_id")
        .agg(
            latest_state.withField(
                "transaction_datetime", F.min("transaction_datetime")
            ).alias("state")
        )
        .select("purchase_id", "state.*")
    )


def expand_status_flows(purchases: DataFrame, seed: int) -> DataFrame:
    """Generate one event per `step` of the flow that ends in each purchase's status.

    Step 0 uses the purchase timestamp, and later steps follow at intervals of 12 to 72 hours. Only
    paid steps have a release date. A purchase with an unknown status has no flow and no events.
    """
    final_status = col("purchase_status")
    step = col("step")
    status = col("status")
    flow = coalesce(*(when(final_status == f[-1], lit(list(f))) for f in STATUS_FLOWS))
    draws = Draws(seed, "purchase_id")
    elapsed_hours = sum(
        when(
            step >= step_index, draws.between(HOURS_BETWEEN_STEPS, f"step {step_index}")
        ).otherwise(0)
        for step_index in range(1, max(map(len, STATUS_FLOWS)))
    )
    event_time = col("transaction_datetime") + hours(elapsed_hours)
    return (
        purchases.select("*", posexplode(flow).alias("step", "status"))
        .withColumns(
            {
                "release_date": when(status.isin(*PAID_STATUSES), col("release_date")),
                "purchase_status": status,
                "transaction_datetime": event_time,
                "transaction_date": to_date(event_time),
            }
        )
        .select("purchase_id", "step", *PURCHASE.columns_except("purchase_id"))
    )
