"""Filter a large table by a set of entity ids without shuffling the whole table."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftright,
    signum,
    xxhash64,
)

from ledgerline.sources.scratch import materialize

# Broadcast size limit, measured in ids (32 MB). Each bitmap block is the size of two ids.
MAX_BROADCAST_IDS = 4_000_000
# Above the broadcast limit, blocks are hashed into this many slots and merged by bitwise OR.
SHARED_SLOTS = 2_000_000

_MAX_RANGES = 16
# Parquet scans a row group's dictionary for each range bound, so only wide gaps are worth a split.
_MIN_GAP_SHARE = 0.25
# Ids are bucketed on a log scale, giving at most 128 times this many buckets.
_LOG_BUCKETS_PER_DOUBLING = 64


class KeySet:
    """A broadcast bitmap filter over the non-null values of the single integer column of `ids`.

    Each id is one bit in a block of 64 consecutive ids. If there are too many blocks to broadcast,
    they are hashed into shared slots. Only rows that match the bitmap are then shuffled and joined
    to the actual ids to remove false positives.

    `ids` must be cheap to read unless `keep_as` is given. For a set that is reused, `keep_as` names
    a scratch table in which to materialize the blocks. `ids` is then read once; only `pick` and
    `drop` read it again, and only if slots are shared.
    """

    def __init__(self, ids: DataFrame, keep_as: str | None = None):
        (self._name,) = ids.columns
        self._ids, key = ids.dropna(), col(self._name).cast("bigint")
        block_id = shiftright(key, 6)
        # Permute the bits per block so that ids with the same low bits do not all collide.
        bit_index = key.bitwiseXOR(F.hash(block_id)).bitwiseAND(63).cast("int")
        self._bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)

        bitmaps = self._ids.select(block_id.alias("_slot"), self._bit.alias("_bits"))
        blocks = _merge_bitmaps_by_slot(bitmaps)
        if keep_as:
            bitmaps = blocks = materialize(blocks, keep_as)
        by_bucket = blocks.select(shiftleft("_slot", 6).alias("low")).groupBy(
            _log_bucket("low")
        )
        buckets = by_bucket.agg(F.min("low"), F.max("low") + 63, F.count("*")).collect()
        self.is_small = 2 * sum(count for *_, count in buckets) <= MAX_BROADCAST_IDS
        if self.is_small:
            self._slot, self._slots = block_id, blocks
        else:
            self._slot = _hash_to_slot(block_id)
            self._slots = _merge_bitmaps_by_slot(
                bitmaps.withColumn("_slot", _hash_to_slot(col("_slot")))
            )
        self._ranges = _merge_closest_ranges(
            sorted((low, high) for _, low, high, _ in buckets)
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` to rows whose id may be in the set, without a shuffle.

        False positives are possible, and are the same ids for every table. The id ranges are
        pushed down to the scan for file skipping.
        """
        range_filters = (col(self._name).between(*bounds) for bounds in self._ranges)
        return self._probe(
            df.filter(reduce(or_, range_filters, lit(False))), "left_semi"
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set (an exact semi join)."""
        candidates = self.narrow(df)
        return (
            candidates
            if self.is_small
            else candidates.join(self._ids, self._name, "left_semi")
        )

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set (an exact anti join)."""
        unmatched_df = self._probe(df, "left_anti")
        if self.is_small:
            return unmatched_df
        false_positives = self._probe(df, "left_semi").join(
            self._ids, self._name, "left_anti"
        )
        return unmatched_df.unionByName(false_positives)

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        is_set = (self._slot == col("_slot")) & (
            self._bit.bitwiseAND(col("_bits")) != 0
        )
        return df.join(broadcast(self._slots), is_set, how)


def _merge_bitmaps_by_slot(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("_slot").agg(bit_or("_bits").alias("_bits"))


def _hash_to_slot(block_id: Column) -> Column:
    return pmod(xxhash64(block_id), lit(SHARED_SLOTS))


def _log_bucket(column: str) -> Column:
    value = col(column).cast("double")
    return floor(signum(value) * log2(F.abs(value) + 1) * _LOG_BUCKETS_PER_DOUBLING)


def _merge_closest_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most `_MAX_RANGES` covering ranges, split at the widest gaps.

    A gap becomes a split only if it is at least `_MIN_GAP_SHARE` of the span still covered.
    """
    if not ranges:
        return []
    gaps = [(ranges[i][0] - ranges[i - 1][1], i) for i in range(1, len(ranges))]
    covered_span = ranges[-1][1] - ranges[0][0]
    splits = [0, len(ranges)]
    for width, i in sorted(gaps, reverse=True)[: _MAX_RANGES - 1]:
        if width >= _MIN_GAP_SHARE * covered_span:
            covered_span -= width
            splits.append(i)
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise(sorted(splits))
    ]
