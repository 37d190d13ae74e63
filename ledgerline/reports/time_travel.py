"""Point-in-time reports over the SCD Type 2 purchase history."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    last_day,
    least,
    lit,
    month,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from ledgerline.functions import in_force_on, is_paid, month_of, total, total_or_zero
from ledgerline.operators.frames import union_all
from ledgerline.operators.sequence import preceding_rows_window


def as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the versions effective on `as_of_date`. The predicate is pushed down to the scan."""
    return history.filter(in_force_on(as_of_date))


def get_purchase_versions(history: DataFrame, purchase_id: int) -> DataFrame:
    """Return the versions of one purchase exactly as stored, oldest first."""
    validity_columns = ("valid_from", "valid_to", "is_current")
    return (
        history.filter(col("purchase_id") == purchase_id)
        .select(
            "purchase_id",
            *validity_columns,
            "buyer_id",
            "release_date",
            "purchase_total_value"
        )
        .orderBy("valid_from")
    )


def compute_gmv_as_of_dates(
    history: DataFrame, ordered: tuple[date, date], moments: Mapping[str, date | None]
) -> DataFrame:
    """Compute GMV for the order date range `ordered`, as of each labeled date in `moments`.

    A date of None selects the current versions. All dates are aggregated in a single scan.
    """
    labeled_totals = (
        struct(
            lit(label),
            total(where=in_force_on(as_of_date) if as_of_date else col("is_current")),
        )
        for label, as_of_date in moments.items()
    )
    return (
        history.filter(is_paid() & col("order_date").between(*ordered))
        .agg(array(*labeled_totals).alias("sums"))
        .select(inline("sums").alias("momento", "gmv"))
    )


def compare_gmv_across_builds(
    old_history: DataFrame,
    new_history: DataFrame,
    baseline_date: date,
    current_date: date,
) -> DataFrame:
    """Compare GMV per order month: both builds at `baseline_date`, the new at `current_date`."""
    is_old = col("is_old")
    snapshot_filters = {
        "gmv_old": is_old,
        "gmv_new_then": ~is_old & in_force_on(baseline_date),
        "gmv_new_now": ~is_old & in_force_on(current_date),
    }
    old_df = as_of(old_history, baseline_date).withColumn("is_old", lit(True))
    new_df = new_history.filter(
        in_force_on(baseline_date) | in_force_on(current_date)
    ).withColumn("is_old", lit(False))
    return (
        old_df.unionByName(new_df)
        .filter(is_paid())
        .groupBy(month_of("order_date").alias("order_month"))
        .agg(
            *(
                total_or_zero(where=predicate).alias(name)
                for name, predicate in snapshot_filters.items()
            )
        )
    )


def find_restated_days(history: DataFrame, report_date: date) -> DataFrame:
    """Return the payment dates and subsidiaries whose GMV has changed since `report_date`."""
    return (
        _get_reported_or_current_versions(history, report_date)
        .groupBy(col("release_date").alias("gmv_date"), "subsidiary")
        .agg(
            total_or_zero(where=col("was_reported")).alias("gmv_then"),
            total_or_zero(where=col("is_current")).alias("gmv_now"),
        )
        .withColumn("difference", col("gmv_now") - col("gmv_then"))
        .filter("difference != 0")
    )


def summarize_restatement_causes(history: DataFrame, report_date: date) -> DataFrame:
    """Return the purchase count and GMV difference per restatement cause since `report_date`.

    Each purchase is attributed to the first matching cause. History integrity errors come first so
    they are not mistaken for business events: a missing or duplicate current version, overlapping
    versions on the report date, or a gap on that date. The differences sum to the same total as
    those of `find_restated_days`.
    """
    was_effective = in_force_on(report_date)
    was_paid = col("release_date") <= report_date
    was_reported = was_effective & was_paid
    is_current_paid = col("is_current") & was_paid
    group_key = struct("release_date", "subsidiary")
    reported_key = col("was")
    current_key = col("now")
    cause = (
        when(col("current") == 0, "HISTORY_LACKS_CURRENT_VERSION")
        .when(col("current") > 1, "HISTORY_REPEATS_CURRENT_VERSION")
        .when(col("in_force") > 1, "HISTORY_OVERLAP")
        .when((col("in_force") == 0) & (col("first_run") <= report_date), "HISTORY_GAP")
        .when(reported_key.isNull(), "PAYMENT_REPORTED_LATE")
        .when(current_key.isNull(), "PAYMENT_WITHDRAWN_OR_POSTPONED")
        .when(col("change") != 0, "VALUE_CORRECTED")
        .when(
            reported_key.release_date != current_key.release_date, "PAYMENT_DAY_MOVED"
        )
        .otherwise("SUBSIDIARY_CHANGED")
    )
    return (
        history.groupBy("purchase_id")
        .agg(
            count_if("is_current").alias("current"),
            count_if(was_effective).alias("in_force"),
            F.min("valid_from").alias("first_run"),
            F.max(when(was_reported, group_key)).alias("was"),
            F.max(when(is_current_paid, group_key)).alias("now"),
            (
                total_or_zero(where=is_current_paid) - total_or_zero(where=was_reported)
            ).alias("change"),
        )
        .filter((col("change") != 0) | ~reported_key.eqNullSafe(current_key))
        .withColumn("cause", cause)
        .groupBy("cause")
        .agg(count("*").alias("purchase_count"), total("change").alias("difference"))
    )


def compute_month_end_vintages(
    history: DataFrame, first_close: date, last_close: date
) -> DataFrame:
    """Compute each order month's GMV as of every month end from `first_close` to `last_close`.

    A version is effective over a range of month ends. Versions are aggregated per range before the
    ranges are exploded, which avoids duplicating each version for every month end.
    """

    def to_month_index(date_col: Column) -> Column:
        return (
            (year(date_col) - first_close.year) * 12
            + month(date_col)
            - first_close.month
        )

    start_index = greatest(to_month_index(col("valid_from")), lit(0))
    end_index = least(
        to_month_index(col("valid_to")) - 1, to_month_index(lit(last_close))
    )
    # One row per purchase and month combination, which bounds the window partition size below.
    ranges_df = (
        history.filter(is_paid())
        .withColumns(
            {
                "order_month": month_of("order_date"),
                "since": start_index,
                "until": end_index,
            }
        )
        .filter("since <= until")
        .groupBy("purchase_id", "order_month", "since", "until")
        .agg(total().alias("gmv"))
    )
    # Where a purchase's ranges overlap, count it only in the first to avoid double counting.
    max_previous_end = F.max("until").over(
        preceding_rows_window(["purchase_id", "order_month"], ["since", "until"])
    )
    deduplicated_count = when(col("close") >= col("counts_since"), col("purchases"))
    return (
        ranges_df.withColumn("counts_since", greatest("since", max_previous_end + 1))
        .groupBy("order_month", "since", "until", "counts_since")
        .agg(total("gmv").alias("gmv"), count("*").alias("purchases"))
        .withColumn("close", explode(sequence("since", "until")))
        .withColumn("known_on", last_day(add_months(lit(first_close), col("close"))))
        .groupBy("known_on", "order_month")
        .agg(
            total("gmv").alias("gmv"), F.sum(deduplicated_count).alias("qty_purchases")
        )
    )


def compute_settling_curve(
    history: DataFrame, ages: Sequence[int], last_run: date
) -> DataFrame:
    """Compare the GMV known at each age (days after payment) with current GMV, per payment month.

    Only payment dates that had reached the maximum age by `last_run` are included, so all ages of
    a month cover the same dates. All ages are aggregated in a single scan.
    """
    valid_from_age = datediff("valid_from", "release_date")
    valid_to_age = datediff("valid_to", "release_date")

    def build_curve_point(age: int) -> Column:
        is_effective = (valid_from_age <= age) & (
            valid_to_age.isNull() | (valid_to_age > age)
        )
        return struct(lit(age), total_or_zero(where=is_effective))

    return (
        history.filter(col("release_date") <= last_run - timedelta(days=max(ages)))
        .groupBy(month_of("release_date").alias("gmv_month"))
        .agg(
            array(*map(build_curve_point, ages)).alias("curve"),
            total_or_zero(where=col("is_current")).alias("gmv_now"),
        )
        .select("gmv_month", inline("curve").alias("age_days", "gmv_known"), "gmv_now")
        .withColumn(
            "share_known", try_divide(col("gmv_known").cast("double"), "gmv_now")
        )
    )


def summarize_runs(history: DataFrame) -> DataFrame:
    """Summarize versions opened and closed, new purchases and the GMV change per run date."""
    periods_df = history.groupBy("valid_from", "valid_to").agg(
        count("*").alias("versions"), total(where=is_paid()).alias("gmv")
    )
    deltas_df = periods_df.selectExpr("""stack(2, valid_from, versions, 0L, gmv,
                    valid_to, 0L, versions, -gmv) AS (run_date, opened, closed, gmv)""")
    first_runs_df = history.groupBy("purchase_id").agg(
        F.min("valid_from").alias("run_date")
    )
    summary_df = (
        union_all([deltas_df.filter(col("run_date").isNotNull()), first_runs_df])
        .groupBy("run_date")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("closed").alias("closed"),
            count("purchase_id").alias("new_purchases"),
            total_or_zero("gmv").alias("gmv_change"),
        )
    )
    # An unpartitioned window is safe here: there is at most one row per calendar day.
    return summary_df.withColumn(
        "gmv_running", F.sum("gmv_change").over(Window.orderBy("run_date"))
    )


def _get_reported_or_current_versions(
    history: DataFrame, report_date: date
) -> DataFrame:
    """Return versions paid by `report_date` and effective then (`was_reported`) or current now."""
    return (
        history.filter(col("release_date") <= report_date)
        .withColumn("was_reported", in_force_on(report_date))
        .filter("was_reported OR is_current")
    )
