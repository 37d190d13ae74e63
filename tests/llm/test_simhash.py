from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
import xxhash

from ledgerline.llm.hamming_index import find_close_pairs
from ledgerline.llm.queries import simhash_groups
from ledgerline.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_words,
    generate_prose,
    table,
    words_of,
    write_corpus,
)
from tests.support import collect_sorted_values


def fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_brute_force_connected_components(any_scale, tmp_path):
    rng = Random(1)
    mutated_words, texts = generate_words(rng, 500), [
        *EDGE_CASE_TEXTS,
        "two WORDS",
        generate_prose(rng, 3000),
    ]
    for _ in range(60):
        mutated_words[rng.randrange(500)] = "changed"
        texts.append(" ".join(mutated_words))
    texts += texts[-1:] * 20
    rng.shuffle(texts)

    fingerprints, component_ids = [fingerprint(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2:
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    assert any(
        hamming_distance(fingerprints[label], fp) > 2
        for label, fp in zip(component_ids, fingerprints)
    )

    report_df = simhash_groups(any_scale, write_corpus(tmp_path, texts))
    expected = [(f"{fp:016x}", label) for fp, label in zip(fingerprints, component_ids)]
    assert collect_by_doc_id(report_df, "fingerprint", "component_id") == expected


@pytest.mark.parametrize(
    "max_distance, segments", [(0, 2), (1, 1), (2, 2), (3, 2), (4, 3)]
)
def test_close_pairs_match_brute_force_with_skewed_buckets(
    spark, max_distance, segments
):
    rng = Random(2)

    def flip_random_bits(centre, bits, max_flips):
        return centre ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    unsigned = {
        flip_random_bits(centre, range(64), 3) for centre in centres for _ in range(60)
    }
    for bit_range in (range(32), range(32, 64)):
        unsigned |= {flip_random_bits(centres[2], bit_range, 4) for _ in range(1100)}
    signed = [value - 2**64 * (value >> 63) for value in unsigned]
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    pairs_df = find_close_pairs(fingerprints_df, max_distance, segments)
    expected = {
        pair
        for pair in combinations(sorted(signed), 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert {
        tuple(sorted(row.values())) for row in pairs_df.toArrow().to_pylist()
    } == expected


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text_a, text_b, text_c = (generate_prose(Random(seed), 40) for seed in range(3))
    rows = [
        (7, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (4, text_b, "a"),
        (4, text_b, "b"),
        (4, text_b, "b"),
    ]
    rows += [(None, text_c), (None, text_c), (9, None), (8, " ")]
    deduped_df = drop_near_duplicates(spark.createDataFrame(table("documents", rows)))
    expected = [(None, text_c), (3, text_a.upper()), (4, text_b), (8, " ")]
    assert collect_sorted_values(deduped_df, "doc_id", "text") == expected
