"""DataFrame helpers for adding results while preserving other columns, and for sampling."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    equal_null,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Composite join key that identifies a document even when ids are null or duplicated. Rows with the
# same key get the same result.
ROW_KEY = ("doc_id", "text_hash")

# Maximum number of 64-bit words (one per row) in `split_by_bloom_filter`'s filter, about 100 MB
# when broadcast. With ten million ids, the false positive rate is about 1 in 14.
SIEVE_WORDS = 1 << 21

_SAMPLING_RESOLUTION = 1 << 53
_OVERSAMPLING_FACTOR = 1.25


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join `results` to `docs` on `ROW_KEY`. `results` must have at most one row per key."""
    left_hash = temp_column_name()
    right_id = temp_column_name()
    right_hash = temp_column_name()
    result_cols = [name for name in results.columns if name not in ROW_KEY]
    left = docs.drop(*result_cols).withColumn(left_hash, xxhash64("text"))
    right = results.withColumnsRenamed({"doc_id": right_id, "text_hash": right_hash})
    join_condition = equal_null("doc_id", right_id) & (
        col(left_hash) == col(right_hash)
    )
    return left.join(right, join_condition, how).drop(left_hash, right_id, right_hash)


def split_by_bloom_filter(
    docs: DataFrame, lookup_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` by `doc_id` into rows definitely not in `lookup_ids` and possible matches.

    Each lookup id, including null, sets one bit of a fixed-size Bloom filter that is probed during
    the scan. A join that affects only those ids then needs to shuffle only the possible matches.
    More ids produce more possible matches, but the broadcast size stays bounded.
    """
    word_col = temp_column_name()
    mask_col = temp_column_name()
    id_hash = xxhash64("doc_id")
    word_index = pmod(shiftright(id_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = lookup_ids.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit_mask).alias(mask_col)
    )
    probed = docs.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    is_set = coalesce(mask_col, lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(~is_set).drop(word_col, mask_col), probed.filter(is_set).drop(
        word_col, mask_col
    )


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and expand its fields into top-level columns."""
    temp_col = temp_column_name()
    with_struct = docs.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def bounded_sample(
    df: DataFrame, max_rows: int, condition: Column | bool = True
) -> DataFrame:
    """Sample up to `max_rows` distinct rows that satisfy `condition`.

    Sampling is hash-based, so retries select the same rows. Each task prefilters its partition, so
    only about `max_rows` rows in total reach the final selection.
    """
    fraction = min(1.0, _OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1))
    sample_key = pmod(xxhash64(*df.columns), lit(_SAMPLING_RESOLUTION))
    return (
        df.filter((sample_key < int(fraction * _SAMPLING_RESOLUTION)) & condition)
        .distinct()
        .orderBy(sample_key)
        .limit(max_rows)
    )
