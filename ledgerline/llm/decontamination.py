"""Detect benchmark contamination in training documents using only DataFrame operations.

The hashes of the benchmark's normalised n-grams are broadcast as a set. Every word window in the
corpus probes that set during the scan, and the few candidate matches are verified word by word.
Only verified hits are shuffled, plus the candidate documents when removing contamination.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from ledgerline.llm.expressions import (
    ascii_lower,
    extract_matches,
    build_character_class,
    drop_positions,
)
from ledgerline.llm.rows import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    split_by_bloom_filter,
    temp_column_name,
)
from ledgerline.sources.scratch import materialize

WINDOW_WORDS = 10

# Hash and n-gram tables above this size fall back to a shuffle join, with the same result.
MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_ENTRY, _BYTES_PER_WORD = 48, 16

# All non-alphanumeric ASCII characters.
_SEPARATORS = build_character_class(
    char for char in map(chr, range(128)) if not char.isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words` and the ascending arrays `hit_words` (zero-based positions) and `item_ids`.

    `benchmark` must have `item_id` and `text`. Words are runs of ASCII letters, digits and
    non-ASCII characters, compared ignoring ASCII case. A word is a hit if it is part of a match
    with `window_size` consecutive words of an item, or with the whole of a shorter item. Items
    without words never match, items with a null id match but are omitted from `item_ids`, and
    duplicate items count once.
    """
    with_counts = docs.withColumn(
        "n_words", F.size(extract_matches(col("text"), _WORD)).cast("long")
    )
    return join_results(
        with_counts, _find_hits(docs, benchmark, window_size, max_broadcast_bytes)
    ).withColumns({name: coalesce(name, array()) for name in ("hit_words", "item_ids")})


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_size: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop contaminated documents, or remove the matched words from their text.

    Each word is removed with its trailing separators. The schema and clean documents, including
    those with null text, are unchanged. Only the benchmark's `text` is read, so any number of items
    can share a passage at no extra cost.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"can remove 'documents' or 'spans', not {remove!r}")
    benchmark_texts = benchmark.select(lit(None).cast("long").alias("item_id"), "text")
    hits = materialize(
        _find_hits(docs, benchmark_texts, window_size, max_broadcast_bytes),
        "benchmark-hits",
    )
    clean_docs, candidates = split_by_bloom_filter(docs, hits)
    if remove == "documents":
        return clean_docs.union(
            join_results(candidates, hits.select(*ROW_KEY), "left_anti")
        )

    text = col("text")
    hit_words_col = temp_column_name()
    remaining = drop_positions(
        extract_matches(text, f"{_WORD}[{_SEPARATORS}]*"), col(hit_words_col)
    )
    cleaned_text = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), array_join(remaining, "")
    )
    return clean_docs.union(
        join_results(
            candidates, hits.select(*ROW_KEY, col("hit_words").alias(hit_words_col))
        )
        .withColumn("text", when(isnull(hit_words_col), text).otherwise(cleaned_text))
        .drop(hit_words_col)
    )


def build_benchmark_ngrams(
    benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct normalised n-gram as `gram`, with the `item_ids` that contain it."""
    ngram_length = greatest(least(F.size("words"), lit(window_size)), lit(1))
    return (
        _explode_word_windows(
            benchmark.select("item_id", "text"), window_size, at_least=ngram_length
        )
        .groupBy(col("window").alias("gram"))
        .agg(collect_set("item_id").alias("item_ids"))
    )


def probe_hash_set(
    docs: DataFrame, ngrams: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return each document `gram` whose hash matches one of `ngrams`, with its `start` position.

    Hashing a prefix as long as the shortest n-gram lets one probe cover all lengths. Short prefixes
    may match often, so a second probe checks the hash of the full n-gram.
    """
    size = F.size("gram")
    count, min_len, max_len = (
        ngrams.agg(F.count("*"), F.min(size), F.max(size)).fillna(1).first()
    )
    can_broadcast = count * _BYTES_PER_ENTRY <= max_broadcast_bytes

    windows = _explode_word_windows(
        select_keyed_texts(docs), max_len, at_least=lit(min_len)
    )
    if min_len < max_len:
        prefixes = ngrams.groupBy(
            xxhash64(F.slice("gram", 1, min_len)).alias("opening")
        ).agg(collect_set(size).alias("lengths"))
        windows = (
            windows.withColumn("opening", xxhash64(F.slice("window", 1, min_len)))
            .join(_broadcast_if(can_broadcast, prefixes), "opening")
            .withColumn("length", explode("lengths"))
            .filter(col("length") <= F.size("window"))
            .withColumn("window", F.slice("window", 1, col("length")))
        )
    hash_set = _broadcast_if(
        can_broadcast, ngrams.select(xxhash64("gram").alias("hash")).distinct()
    )
    hits = windows.withColumn("hash", xxhash64("window")).join(hash_set, "hash")
    return hits.select(*ROW_KEY, "start", col("window").alias("gram"))


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_size: int, max_bytes: int
) -> DataFrame:
    """Return `hit_words` and `item_ids` for each contaminated document."""
    ngrams = materialize(
        build_benchmark_ngrams(benchmark, window_size), "benchmark-grams"
    )
    (ngram_bytes,) = ngrams.agg(F.sum(_estimate_entry_bytes())).fillna(0).first()
    verified = probe_hash_set(docs, ngrams, max_bytes).join(
        _broadcast_if(ngram_bytes <= max_bytes, ngrams), "gram"
    )
    positions = sequence("start", col("start") + F.size("gram") - 1)
    return verified.groupBy(*ROW_KEY).agg(
        _collect_array_union(positions).alias("hit_words"),
        _collect_array_union(col("item_ids")).alias("item_ids"),
    )


def _broadcast_if(condition: bool, df: DataFrame) -> DataFrame:
    return broadcast(df) if condition else df


def _explode_word_windows(
    texts: DataFrame, window_size: int, at_least: Column
) -> DataFrame:
    """Return one row per sliding `window` of `at_least` to `window_size` words, with `start`."""
    last_start = F.size("words") - at_least
    return (
        texts.withColumn("words", extract_matches(ascii_lower(col("text")), _WORD))
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("window", F.slice("words", col("start") + 1, window_size))
        .drop("text", "words")
    )


def _estimate_entry_bytes() -> Column:
    n_values = F.size("gram") + F.size("item_ids")
    return (
        _BYTES_PER_ENTRY
        + _BYTES_PER_WORD * n_values
        + octet_length(array_join("gram", ""))
    )


def _collect_array_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
