"""Audits of purchase status transitions, payments, pricing and corrections."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, lit, when

from ledgerline.functions import is_paid, month_of, total
from ledgerline.operators.components import connected_components
from ledgerline.operators.ranking import earliest
from ledgerline.operators.sequence import asof_join, with_previous
from ledgerline.operators.skew import find_hot_keys, salted_join
from ledgerline.schemas import (
    PAID_STATUSES,
    PRODUCT_ITEM,
    PURCHASE,
    STATUS_FLOWS,
    STATUSES,
    MONEY_TOTAL,
)
from ledgerline.sources.scratch import materialize

ALLOWED_TRANSITIONS = sorted({step for flow in STATUS_FLOWS for step in pairwise(flow)})

_SECONDS_PER_HOUR = 3600


def summarize_status_transitions(events: DataFrame) -> DataFrame:
    """Return the count and mean duration of each status transition, and whether it is allowed."""
    hot_keys = find_hot_keys(events, PURCHASE.key)
    order_by = PURCHASE.order_deciding(["purchase_status"])
    status = col("purchase_status")
    previous = col("previous")
    ordered_events = with_previous(
        events.filter(status.isNotNull()), hot_keys, order_by
    )
    change_columns = ["event_no", "transaction_datetime", "purchase_status"]
    status_changes = (
        ordered_events.filter(~status.eqNullSafe(previous.purchase_status))
        .withColumnRenamed("position", "event_no")
        .select("purchase_id", *change_columns)
    )
    if hot_keys:
        # The second pass reads its input twice: once for the hot keys and once for the rest.
        status_changes = materialize(status_changes, "status-entries")
    transitions = with_previous(status_changes, hot_keys, change_columns).filter(
        previous.isNotNull()
    )

    # Sum as decimals so that the mean does not depend on row order.
    seconds = (col("transaction_datetime") - previous.transaction_datetime).cast(
        "decimal(20, 6)"
    )
    allowed = [lit(list(transition)) for transition in ALLOWED_TRANSITIONS]
    return (
        transitions.groupBy(
            previous.purchase_status.alias("from_status"), status.alias("to_status")
        )
        .agg(
            count("*").alias("transition_count"),
            (F.sum(seconds).cast("double") / count("*") / _SECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
        )
        .withColumn("allowed", array("from_status", "to_status").isin(*allowed))
    )


def check_status_consistency(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase count and value by status and payment state.

    `consistent` indicates whether the two agree, and is null for unrecognized statuses.
    """
    status = col("purchase_status")
    is_consistent = col("is_paid") == status.isin(*PAID_STATUSES)
    return (
        purchases.groupBy(status, is_paid().alias("is_paid"))
        .agg(count("*").alias("purchase_count"), total().alias("total_value"))
        .withColumn("consistent", when(status.isin(*STATUSES), is_consistent))
    )


def compute_release_delays(purchases: DataFrame) -> DataFrame:
    """Count paid purchases by order month and days to payment, with the cumulative share."""
    month_window = Window.partitionBy("order_month")
    count_sum = F.sum("purchase_count")
    cumulative_count = count_sum.over(month_window.orderBy("delay_days"))
    return (
        purchases.filter(is_paid() & col("order_date").isNotNull())
        .groupBy(
            month_of("order_date").alias("order_month"),
            datediff("release_date", "order_date").alias("delay_days"),
        )
        .agg(count("*").alias("purchase_count"))
        .withColumn("cumulative_share", cumulative_count / count_sum.over(month_window))
    )


def check_initial_values(
    purchase_events: DataFrame, item_events: DataFrame
) -> DataFrame:
    """Compare each purchase's initial value with its item's price times quantity at that time."""
    join_key = PRODUCT_ITEM.key
    order_by = PURCHASE.order_deciding(["purchase_total_value"])
    first_events = earliest(purchase_events, PURCHASE.key, order_by).select(
        *join_key, "transaction_datetime", "purchase_id", "purchase_total_value"
    )
    hot_keys = find_hot_keys(
        purchase_events.unionByName(item_events, allowMissingColumns=True), join_key
    )

    actual = col("purchase_total_value")
    item = col("matched")
    expected = (item.purchase_value * item.item_quantity).cast(MONEY_TOTAL)
    verdict = when(actual == expected, "MATCH").when(actual != expected, "MISMATCH")
    return asof_join(
        first_events, item_events, hot_keys, PRODUCT_ITEM.event_order
    ).select(
        "purchase_id",
        actual,
        expected.alias("expected_value"),
        verdict.otherwise("UNKNOWN").alias("verdict"),
    )


def group_linked_buyers(events: DataFrame) -> DataFrame:
    """Group buyer IDs that are linked by purchase corrections, directly or transitively.

    Each buyer is linked only to the purchase's lowest buyer ID. This yields the same connected
    components as linking all pairs, with just one edge per buyer.
    """
    buyers = events.filter("buyer_id >= 1").select(
        "purchase_id", col("buyer_id").alias("node")
    )
    corrected = (
        buyers.groupBy("purchase_id")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("greatest"))
        .filter("neighbour < greatest")
    )
    hot_keys = find_hot_keys(events, PURCHASE.key)
    edges = salted_join(
        buyers.distinct(), corrected, hot_keys, "inner", spread_by=["node"]
    )
    return connected_components(edges).toDF("buyer_id", "group_id", "group_size")
