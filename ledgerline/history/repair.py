"""Repair a history corrupted by reruns and backdated runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerline.operators.periods import build_scd2_versions
from ledgerline.operators.ranking import latest
from ledgerline.schemas import BUSINESS_COLUMNS, HISTORY, PURCHASE, VERSION_COLUMNS


def repair_history(history: DataFrame) -> DataFrame:
    """Make each purchase's versions unique and contiguous, with only the last one current.

    Versions that share a start date are deduplicated by preferring those whose validity period is
    neither empty nor inverted, and then the one from the latest event.
    """
    flagged = history.withColumn(
        "was_in_force", expr("valid_to IS NULL OR valid_to > valid_from")
    )
    deduplicated = latest(flagged, HISTORY.key, ["was_in_force", *HISTORY.event_order])
    return build_scd2_versions(deduplicated, PURCHASE.key, BUSINESS_COLUMNS).select(
        *VERSION_COLUMNS
    )
