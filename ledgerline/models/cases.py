"""Builds the training and scoring examples for the propensity model.

Each example has `purchase_id`, `producer_id`, `purchase_total_value`, `label` (null if unknown) and
`is_training`. Any additional columns are passed through.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ledgerline.schemas import INTERNATIONAL, PURCHASE, STARTED, SUBSIDIARIES


def build_subsidiary_examples(purchases: DataFrame, train_before: date) -> DataFrame:
    """Build examples for predicting whether a purchase is international.

    Purchases ordered before `train_before` with a known subsidiary form the training set.
    """
    subsidiary = col("subsidiary")
    has_label = subsidiary.isin(*SUBSIDIARIES)
    return purchases.select(
        *purchases.drop("purchase_partition", "order_date", "subsidiary").columns,
        when(has_label, subsidiary == INTERNATIONAL).alias("label"),
        (has_label & (col("order_date") < train_before))
        .eqNullSafe(True)
        .alias("is_training"),
    )


def build_payment_examples(events: DataFrame, train_before: date) -> DataFrame:
    """Build examples for predicting whether a started purchase will be paid.

    Features come from the purchase's first event and the label from its last.
    """
    event = struct(*PURCHASE.order_deciding(PURCHASE.attributes))
    first_event = col("opening")
    last_event = col("closing")
    is_initially_pending = (
        first_event.purchase_status == STARTED
    ) & first_event.release_date.isNull()
    return (
        events.groupBy("purchase_id")
        .agg(F.min(event).alias("opening"), F.max(event).alias("closing"))
        .filter(is_initially_pending & first_event.order_date.isNotNull())
        .select(
            "purchase_id",
            "opening.producer_id",
            "opening.purchase_total_value",
            last_event.release_date.isNotNull().alias("label"),
            (first_event.order_date < train_before).alias("is_training"),
        )
    )
