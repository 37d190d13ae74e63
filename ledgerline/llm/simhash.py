"""Groups near-duplicate documents by their SimHash fingerprints.

Texts are scanned once to compute fingerprints. These are deduplicated before the search, so a group
of exact duplicates costs the same as one document, and all later steps work on 64-bit integers.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from ledgerline.llm.batches import map_text_batches
from ledgerline.llm.hamming_index import BITS, find_close_pairs
from ledgerline.llm.rows import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    split_by_bloom_filter,
    temp_column_name,
)
from ledgerline.operators.components import component_labels
from ledgerline.operators.skew import find_hot_keys, salted_join
from ledgerline.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# With 32-bit keys, buckets stay small for up to billions of fingerprints.
SEGMENTS = 2

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of `text` as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle counts. Text shorter
    than `shingle_words` forms a single shingle; null text or text without words yields 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_text_batches(text, fingerprint_batch, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest ID in the connected component. It is null only if every ID in the component is null.
    Texts without words have fingerprint 0 and therefore form one group.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance, segments)
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each group, with its columns unchanged.

    Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance, segments)
    key_counts = grouped.groupBy(
        *ROW_KEY, (col("first") == _dedup_sort_key()).alias("is_first")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT is_first OR count > 1"), "surplus-rows"
    )
    unaffected, candidates = split_by_bloom_filter(docs, duplicate_keys)
    retained = join_results(
        candidates, duplicate_keys.filter("NOT is_first").select(*ROW_KEY), "left_anti"
    )
    # These texts are shuffled a second time only if a representative's row key is duplicated.
    return unaffected.union(
        retained
        if duplicate_keys.filter("is_first").isEmpty()
        else _deduplicate_by_key(retained)
    )


def _deduplicate_by_key(docs: DataFrame) -> DataFrame:
    rank_col = temp_column_name()
    row_hash = xxhash64(to_json(struct("*")))
    key_window = Window.partitionBy("doc_id", xxhash64("text")).orderBy(row_hash)
    return (
        docs.withColumn(rank_col, row_number().over(key_window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> DataFrame:
    """Return each row's key, `fingerprint` and its group representative's sort key (`first`)."""
    fingerprints = select_keyed_texts(docs).select(
        *ROW_KEY, simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(_dedup_sort_key()).alias("first")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")

    edges = find_close_pairs(
        distinct_fingerprints.select("fingerprint"), max_distance, segments
    )
    labels = component_labels(edges).withColumnRenamed("node", "fingerprint")
    members = labels.join(distinct_fingerprints, "fingerprint")
    representatives = members.groupBy("label").agg(F.min("first").alias("linked"))
    hot_labels = find_hot_keys(labels, ["label"])
    linked = salted_join(
        labels, representatives, hot_labels, "inner", spread_by=["fingerprint"]
    )
    groups = distinct_fingerprints.join(linked, "fingerprint", "left").select(
        "fingerprint", coalesce("linked", "first").alias("first")
    )
    hot_fingerprints = find_hot_keys(fingerprints, ["fingerprint"])
    return salted_join(
        fingerprints, groups, hot_fingerprints, "inner", spread_by=ROW_KEY
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("has_no_id"), *ROW_KEY)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = 2 * bit_counts > len(words) - shingle_size + 1
    return int.from_bytes(np.packbits(majority_bits).tobytes(), signed=True)
