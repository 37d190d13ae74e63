"""Producer revenue rankings and distinct product counts.

Input rows are not deduplicated. Pass full change feeds to rank raw events, or only the latest
events to count each purchase once.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    row_number,
)

from ledgerline.functions import is_paid, total


def get_top_producers(purchases: DataFrame, year: int, n: int) -> DataFrame:
    """Return the top `n` producers by paid revenue from orders placed in `year`, highest first."""
    is_ordered_in_year = col("order_date").between(date(year, 1, 1), date(year, 12, 31))
    rank_order = [desc_nulls_last("total_value"), asc_nulls_last("producer_id")]
    return (
        purchases.filter(is_paid() & is_ordered_in_year)
        .groupBy("producer_id")
        .agg(total().alias("total_value"), count("*").alias("qty_purchases"))
        .orderBy(*rank_order)
        .limit(n)
        .withColumn("rank_no", row_number().over(Window.orderBy(*rank_order)))
        .select("producer_id", "rank_no", "total_value", "qty_purchases")
    )


def count_distinct_products(items: DataFrame) -> DataFrame:
    """Return the exact number of distinct products."""
    return items.agg(count_distinct("product_id").alias("product_count"))
