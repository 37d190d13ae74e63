"""Built-in validation suites, which can be used directly or to seed a rule table."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.frames import create_local_dataframe
from ledgerline.quality.rules import AT_LEAST, NOT_NULL, ONE_OF, ROW_COUNT, Rule, Suite
from ledgerline.schemas import (
    EXTRA_INFO,
    HISTORY,
    PRODUCT_ITEM,
    PURCHASE,
    QUALITY_RULE,
    STATUSES,
    SUBSIDIARIES,
)

# Each table's data contract: required columns, lower bounds, allowed values and pass thresholds.
_COMMON_FEED_RULES = (
    Rule(ROW_COUNT, "*", min_value="1"),
    Rule(NOT_NULL, "transaction_date"),
    Rule(NOT_NULL, "transaction_datetime"),
)
_PURCHASE_RULES = (
    *_COMMON_FEED_RULES,
    Rule(NOT_NULL, "purchase_id"),
    Rule(NOT_NULL, "order_date"),
    Rule(AT_LEAST, "purchase_id", min_value="1"),
    Rule(AT_LEAST, "buyer_id", min_value="1", mostly=Decimal("0.99")),
    Rule(AT_LEAST, "producer_id", min_value="1", mostly=Decimal("0.99")),
    Rule(AT_LEAST, "prod_item_id", min_value="1", mostly=Decimal("0.99")),
    Rule(AT_LEAST, "purchase_partition", min_value="0", mostly=Decimal("0.99")),
    Rule(AT_LEAST, "purchase_total_value", min_value="0"),
    Rule(ONE_OF, "purchase_status", allowed_values=STATUSES, mostly=Decimal("0.95")),
)
_ITEM_RULES = (
    *_COMMON_FEED_RULES,
    Rule(NOT_NULL, "prod_item_id"),
    Rule(AT_LEAST, "prod_item_id", min_value="1"),
    Rule(AT_LEAST, "prod_item_partition", min_value="0"),
    Rule(AT_LEAST, "product_id", min_value="1", mostly=Decimal("0.95")),
    Rule(AT_LEAST, "item_quantity", min_value="1"),
    Rule(AT_LEAST, "purchase_value", min_value="0"),
)
# The subsidiary often arrives days after its purchase, hence the wide tolerance.
SUBSIDIARY_NOT_NULL_RULE = Rule(NOT_NULL, "subsidiary", mostly=Decimal("0.90"))
SUBSIDIARY_ALLOWED_VALUES_RULE = Rule(
    ONE_OF, "subsidiary", allowed_values=SUBSIDIARIES, mostly=Decimal("0.90")
)
_EXTRA_INFO_RULES = (
    *_COMMON_FEED_RULES,
    Rule(NOT_NULL, "purchase_id"),
    Rule(AT_LEAST, "purchase_id", min_value="1"),
    Rule(AT_LEAST, "purchase_partition", min_value="0"),
    SUBSIDIARY_NOT_NULL_RULE,
    SUBSIDIARY_ALLOWED_VALUES_RULE,
)
_HISTORY_RULES = (
    Rule(NOT_NULL, "purchase_id"),
    Rule(NOT_NULL, "valid_from"),
    Rule(NOT_NULL, "is_current"),
    Rule(NOT_NULL, "transaction_date"),
    Rule(AT_LEAST, "purchase_id", min_value="1"),
    Rule(AT_LEAST, "purchase_total_value", min_value="0"),
    Rule(AT_LEAST, "valid_from", min_value="2020-01-01"),
    Rule(ONE_OF, "is_current", allowed_values=("true", "false")),
    Rule(ONE_OF, "subsidiary", allowed_values=SUBSIDIARIES, mostly=Decimal("0.85")),
    Rule(ONE_OF, "purchase_status", allowed_values=STATUSES, mostly=Decimal("0.99")),
)

STANDARD_SUITES = {
    PURCHASE.name: Suite(PURCHASE, dict(enumerate(_PURCHASE_RULES, 101))),
    PRODUCT_ITEM.name: Suite(PRODUCT_ITEM, dict(enumerate(_ITEM_RULES, 201))),
    EXTRA_INFO.name: Suite(EXTRA_INFO, dict(enumerate(_EXTRA_INFO_RULES, 301))),
    HISTORY.name: Suite(
        HISTORY, dict(enumerate(_HISTORY_RULES, 401)), unique_key=HISTORY.key
    ),
}


def build_standard_rule_table(spark: SparkSession) -> DataFrame:
    """Return the standard rules in the rule table's schema, so teams can store and tune them."""
    rows = [
        (
            rule_id,
            name,
            rule.column,
            rule.kind,
            rule.min_value,
            rule.allowed_values,
            rule.mostly,
        )
        for name, suite in STANDARD_SUITES.items()
        for rule_id, rule in suite.rules.items()
    ]
    return create_local_dataframe(spark, rows, QUALITY_RULE.schema)
