"""Find all pairs of 64-bit fingerprints within a Hamming distance using multi-index hashing.

A matching pair must be within a smaller radius in at least one segment. For each fingerprint, the
search enumerates a small Hamming ball around each segment, fetches the candidates in those buckets,
and verifies their full distance (Norouzi, Punjani and Fleet, "Fast search in Hamming space with
multi-index hashing", CVPR 2012).

A bucket is skewed if it holds more fingerprints than there are allowed bit-flip combinations
outside its segment. Its members are joined on the full fingerprint instead of the bucket key. This
is still exact and bounds the work per fingerprint by a constant, regardless of bucket size.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_count, col, explode, expr, lit, split

from ledgerline.operators.frames import union_all
from ledgerline.sources.scratch import materialize

BITS = 64


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, n_segments: int
) -> DataFrame:
    """Return (`node`, `neighbour`) pairs of distinct `fingerprint` values within `max_distance`.

    The input must be deduplicated. A pair appears once for each segment that matches it.
    """
    if not 1 <= n_segments <= BITS or max_distance < 0:
        raise ValueError(
            f"cannot search {n_segments} segments for a distance of {max_distance}"
        )
    # If each segment differed by more than its radius, the total would exceed `max_distance`.
    radius, remainder = divmod(max_distance, n_segments)
    bounds = pairwise(BITS * i // n_segments for i in range(n_segments + 1))
    radii = (radius if i <= remainder else radius - 1 for i in range(n_segments))
    return union_all(
        _find_pairs_by_segment(fingerprints, range(*bits), segment_radius, max_distance)
        for bits, segment_radius in zip(bounds, radii)
        if segment_radius >= 0
    )


def _find_pairs_by_segment(
    fingerprints: DataFrame, bits: range, radius: int, max_distance: int
) -> DataFrame:
    other_bits = [bit for bit in range(BITS) if bit not in bits]
    segment = col("fingerprint").bitwiseAND(_build_bitmask(bits))
    index = fingerprints.select(
        col("fingerprint").alias("neighbour"), segment.alias("bucket")
    )
    # Probe only buckets up to the fingerprint's own; one side of each pair still finds the other.
    probes = (
        fingerprints.withColumn("flips", explode(_hamming_ball_masks(bits, radius)))
        .withColumn("bucket", segment.bitwiseXOR(col("flips")))
        .filter(col("bucket") <= segment)
        .withColumnRenamed("fingerprint", "node")
    )

    n_lookups = sum(
        comb(len(other_bits), n_flips) for n_flips in range(max_distance + 1)
    )
    bucket_sizes = index.groupBy("bucket").count()
    skewed_buckets = materialize(
        bucket_sizes.filter(col("count") > n_lookups).select("bucket"), "buckets"
    )
    if skewed_buckets.isEmpty():
        candidates = probes.join(index, "bucket")
    else:
        other_masks = array(
            *(
                _hamming_ball_masks(other_bits, max_distance - n_flips)
                for n_flips in range(radius + 1)
            )
        )
        skewed_candidates = (
            probes.join(skewed_buckets, "bucket", "left_semi")
            .withColumn("other_flips", explode(other_masks[bit_count("flips")]))
            .withColumn("neighbour", expr("node ^ flips ^ other_flips"))
            .join(index, "neighbour", "left_semi")
        )
        regular_candidates = probes.join(
            index.join(skewed_buckets, "bucket", "left_anti"), "bucket"
        )
        candidates = union_all([regular_candidates, skewed_candidates])

    is_close = bit_count(expr("node ^ neighbour")) <= max_distance
    is_canonical_pair = (col("flips") != 0) | (col("node") > col("neighbour"))
    return candidates.filter(is_close & is_canonical_pair).select("node", "neighbour")


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> Column:
    """Return all XOR masks that flip at most `radius` of the given `bits`."""
    masks = (
        _build_bitmask(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    )
    return split(lit(",".join(map(str, masks))), ",").cast("array<long>")


def _build_bitmask(bits: Sequence[int]) -> int:
    return int.from_bytes(
        sum(1 << bit for bit in bits).to_bytes(BITS // 8), signed=True
    )
