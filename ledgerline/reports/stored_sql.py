"""Reports defined as SQL queries with a `:ref_date` parameter."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions import parse_day

GMV_AS_OF_DATE_SQL = """
SELECT :ref_date AS ref_date,
       CAST(sum(purchase_total_value) AS DECIMAL(38, 2)) AS gmv,
       count(*) AS qty_purchases
FROM (
    SELECT release_date,
           purchase_total_value,
           row_number() OVER (
               PARTITION BY purchase_id
               ORDER BY transaction_datetime DESC, purchase_partition DESC, buyer_id DESC,
                        prod_item_id DESC, prod_item_partition DESC, order_date DESC,
                        release_date DESC, producer_id DESC, purchase_total_value DESC
           ) AS recency
    FROM purchase
    WHERE transaction_date <= :ref_date
)
WHERE recency = 1 AND release_date IS NOT NULL
"""


def run_stored_report(
    spark: SparkSession, sql: str, ref_date: date | str, **views: DataFrame
) -> DataFrame:
    """Register `views` as temporary views in the session and run a single SQL statement.

    `ref_date` is bound as a typed parameter, never interpolated into the SQL. Raises `ValueError`
    if it is not a valid date.
    """
    parameters = {"ref_date": parse_day(ref_date)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=parameters)
