"""Gross merchandise value (GMV): the value of paid purchases, including refunded ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_distinct,
    get,
    grouping_id,
    inline,
    lit,
    month,
    struct,
    year,
)

from ledgerline.functions import is_paid, month_of, total, total_or_zero
from ledgerline.operators.calendar import fill_missing_days
from ledgerline.operators.frames import create_local_dataframe
from ledgerline.schemas import (
    BUSINESS_COLUMNS,
    DATE,
    DOMESTIC,
    INTERNATIONAL,
    LONG,
    REFUNDED,
    STRING,
    MONEY_TOTAL,
    Table,
    build_schema,
)

CURRENT_VIEW = "v_gmv_current"

DAILY_GMV = Table(
    "daily_gmv",
    build_schema(gmv_date=DATE, subsidiary=STRING, gmv=MONEY_TOTAL, qty_purchases=LONG),
    key=("gmv_date", "subsidiary"),
)

# Grain labels, indexed by the number of rolled-up columns.
_GRAINS = ["subsidiary", "month", "year", "total"]


def get_current_paid_purchases(history: DataFrame) -> DataFrame:
    """Return the current snapshot of paid purchases, so consumers need no temporal filters."""
    paid_df = history.filter("is_current = true").filter(is_paid())
    return paid_df.select(
        "purchase_id", *BUSINESS_COLUMNS, paid_df.valid_from.alias("effective_since")
    )


def publish_current_view(history: DataFrame) -> DataFrame:
    """Create or replace the temporary view `v_gmv_current` and return it as a DataFrame."""
    get_current_paid_purchases(history).createOrReplaceTempView(CURRENT_VIEW)
    return history.sparkSession.table(CURRENT_VIEW)


def compute_daily_gmv(purchases: DataFrame) -> DataFrame:
    """Compute GMV and the number of paid purchases per payment date and subsidiary."""
    return (
        purchases.filter(is_paid())
        .groupBy(col("release_date").alias("gmv_date"), "subsidiary")
        .agg(total().alias("gmv"), count_distinct("purchase_id").alias("qty_purchases"))
    )


def compute_subtotals(purchases: DataFrame) -> DataFrame:
    """Roll up GMV by year, month and subsidiary; `grain` labels subtotals and the grand total."""
    rollup_columns = ["gmv_year", "gmv_month", "subsidiary"]
    paid_df = purchases.filter(is_paid()).withColumns(
        {"gmv_year": year("release_date"), "gmv_month": month("release_date")}
    )
    # A rollup of empty input has no grand total. An all-null row forces one and changes no sums.
    null_row_df = create_local_dataframe(
        paid_df.sparkSession, [(None,)], build_schema(purchase_id=LONG)
    )
    return (
        paid_df.unionByName(null_row_df, allowMissingColumns=True)
        .rollup(*rollup_columns)
        .agg(
            get(lit(_GRAINS), bit_count(grouping_id())).alias("grain"),
            total().alias("gmv"),
            count_distinct("purchase_id").alias("qty_purchases"),
        )
        .filter("gmv_year IS NOT NULL OR grain = 'total'")
        .select("grain", *rollup_columns, "gmv", "qty_purchases")
    )


def compute_daily_trend(purchases: DataFrame) -> DataFrame:
    """Compute GMV per subsidiary and calendar day, with rolling 7-day and month-to-date sums.

    The windows run over daily totals, so they hold one row per day regardless of sales volume.
    """
    daily_df = (
        purchases.filter(is_paid())
        .groupBy("subsidiary", col("release_date").alias("gmv_date"))
        .agg(total_or_zero().alias("gmv"))
    )
    rolling_window = (
        Window.partitionBy("subsidiary").orderBy("gmv_date").rowsBetween(-6, 0)
    )
    mtd_window = Window.partitionBy("subsidiary", month_of("gmv_date")).orderBy(
        "gmv_date"
    )
    return fill_missing_days(
        daily_df, ["subsidiary"], "gmv_date", {"gmv": lit(0)}
    ).withColumns(
        {
            "gmv_7_days": F.sum("gmv").over(rolling_window),
            "gmv_month_to_date": F.sum("gmv").over(mtd_window),
        }
    )


def estimate_subsidiary_split(purchases: DataFrame) -> DataFrame:
    """Compute each subsidiary's daily `confirmed` GMV and its `estimated` share of unlabeled GMV.

    `label` is true for international purchases. Where it is null, `chance` gives that probability.
    The domestic estimate is the remainder, so daily totals reconcile to the cent.
    """
    label = col("label")
    value = col("purchase_total_value")
    international_estimate = total_or_zero(
        value * col("chance").cast("decimal(7, 6)"), where=label.isNull()
    )
    domestic_estimate = total_or_zero(where=label.isNull()) - international_estimate
    shares = array(
        struct(lit(DOMESTIC), total_or_zero(where=~label), domestic_estimate),
        struct(lit(INTERNATIONAL), total_or_zero(where=label), international_estimate),
    )
    return (
        purchases.filter(is_paid())
        .groupBy(col("release_date").alias("gmv_date"))
        .agg(shares.alias("shares"))
        .select(
            "gmv_date", inline("shares").alias("subsidiary", "confirmed", "estimated")
        )
    )


def compute_net_gmv(purchases: DataFrame) -> DataFrame:
    """Compute GMV, refunded value and net GMV per payment month and subsidiary."""
    return (
        purchases.filter(is_paid())
        .groupBy(month_of("release_date").alias("gmv_month"), "subsidiary")
        .agg(
            total_or_zero().alias("gmv"),
            total_or_zero(where=col("purchase_status") == REFUNDED).alias(
                "refunded_value"
            ),
        )
        .withColumn("net_gmv", col("gmv") - col("refunded_value"))
    )
