"""DataFrame helpers for unions, joins by column name, file clustering and small local datasets."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join on `key` and an optional extra `condition`, keeping the key columns from `left`."""
    right_aliases = {column: f"_right_{column}" for column in key}
    predicates = [
        (
            equal_null(left_key, right_key)
            if null_safe
            else col(left_key) == col(right_key)
        )
        for left_key, right_key in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(right_aliases), predicates, how).drop(
        *right_aliases.values()
    )


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort `df` so that each output file covers one range of `columns`."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
