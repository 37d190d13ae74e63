"""Gap filling for daily time series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)


def fill_missing_days(
    df: DataFrame,
    key: Sequence[str],
    date_column: str,
    fill_values: Mapping[str, Column],
) -> DataFrame:
    """Add a row for every missing date between each key's first and last date.

    `df` must have at most one row per key and date, so the number of days bounds the window size.
    Added rows use `fill_values`; all other columns are forward-filled from the previous day.
    """
    next_date = lead(date_column).over(Window.partitionBy(*key).orderBy(date_column))
    day_offset = col("_days_later")
    filled_columns = {
        column: when(day_offset == 0, col(column)).otherwise(fill_value)
        for column, fill_value in fill_values.items()
    }
    return (
        df.withColumn("_missing", zeroifnull(datediff(next_date, date_column) - 1))
        .withColumn("_days_later", explode(sequence(lit(0), "_missing")))
        .withColumns({date_column: date_add(date_column, day_offset), **filled_columns})
        .drop("_missing", "_days_later")
    )
