"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a
shuffle. Most joins here follow a window or aggregation on the same key, so they are salted
explicitly. Which keys are considered hot affects only partitioning, never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerline.operators.frames import join_on, create_local_dataframe
from ledgerline.sources.scratch import materialize

HOT_KEY_ROWS = "spark.ledgerline.hotKeyRows"

# If HOT_KEY_ROWS is not configured, a key is hot once it reaches 10% of Spark's advisory partition
# size, about 100,000 rows by default.
_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_HOT_SHARE_OF_PARTITION = 0.1
_BYTES_PER_ROW = 64

# Above this limit, hot keys are materialized and shuffle-joined instead of broadcast. AQE splits
# any skewed partitions of that join.
MAX_BROADCAST_KEYS = 100_000

# Expected sample count for a key at the threshold, enough to estimate its size within 10%.
_SAMPLES_AT_THRESHOLD = 200
# A few salt buckets per shuffle partition balance the load; more would only add replication.
_PARTS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """The hot values of `key`, each with its salt bucket count in `_parts`. Falsy when empty."""

    key: tuple[str, ...]
    parts: DataFrame | None = None
    total_parts: int = 0
    is_short: bool = True

    def __bool__(self) -> bool:
        return self.parts is not None

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add the salt bucket count `_parts`, which is 1 for regular keys."""
        return self._join(df, "left").fillna(1, "_parts")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with regular keys and rows with hot keys."""
        return self._join(df, "left_anti"), self._join(df, "left_semi")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        parts = broadcast(self.parts) if self.is_short else self.parts
        return join_on(df, parts, self.key, how, null_safe=True)


def find_hot_keys(
    df: DataFrame, key: Sequence[str], at_most: float = math.inf
) -> HotKeys:
    """Find all values of `key`, including null, whose estimated row count exceeds the threshold.

    The threshold is the lower of `spark.ledgerline.hotKeyRows` and `at_most`. Sampling runs one job
    that reads only the key columns, so pass the DataFrame closest to the scan.
    """
    spark = df.sparkSession
    threshold = min(_get_hot_key_threshold(spark), at_most)
    sample_threshold = min(threshold, _SAMPLES_AT_THRESHOLD)
    max_parts = _PARTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys_df = (
        df.select(*key)
        .sample(sample_threshold / threshold, seed=0)
        .groupBy(*key)
        .agg(least(ceil(count("*") / sample_threshold), lit(max_parts)).alias("_parts"))
        .filter(col("_parts") > 1)
    )
    key_rows = hot_keys_df.take(MAX_BROADCAST_KEYS + 1)
    if not key_rows:
        return HotKeys(tuple(key))
    if len(key_rows) > MAX_BROADCAST_KEYS:
        return HotKeys(
            tuple(key), materialize(hot_keys_df, "hot-keys"), max_parts, is_short=False
        )
    total_parts = min(sum(row["_parts"] for row in key_rows), max_parts)
    return HotKeys(
        tuple(key),
        create_local_dataframe(spark, key_rows, hot_keys_df.schema),
        total_parts,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    hot: HotKeys,
    how: str,
    *,
    spread_by: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Inner or left join on `hot.key`, salting the hot keys of `left` to spread them across tasks.

    For hot keys, left rows are salted with a hash of `spread_by`, which must distinguish them, and
    right rows are replicated to every salt bucket. Other keys are not replicated. Unlike a random
    salt, the hash is deterministic across task retries. Null keys never match.
    """
    if not hot:
        return join_on(left, right, hot.key, how, condition=condition)
    left_salt = pmod(xxhash64(*spread_by), col("_parts"))
    right_salts = explode(sequence(lit(0), col("_parts") - 1))
    left = hot.with_parts(left).withColumn("_salt", left_salt).drop("_parts")
    right = hot.with_parts(right).withColumn("_salt", right_salts).drop("_parts")
    return join_on(left, right, [*hot.key, "_salt"], how, condition=condition).drop(
        "_salt"
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    if configured := spark.conf.get(HOT_KEY_ROWS, None):
        return int(configured)
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    partition_bytes = java_utils.byteStringAsBytes(spark.conf.get(_PARTITION_SIZE))
    return math.ceil(_HOT_SHARE_OF_PARTITION * partition_bytes / _BYTES_PER_ROW)
