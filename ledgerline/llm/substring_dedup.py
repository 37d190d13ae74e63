"""Removes passages that occur more than once in a corpus, using prefix-partitioned suffix trees.

1. Variable-length prefixes partition the suffixes into groups that fit in a task. A hot prefix (one
   with too many suffixes) is replaced by longer ones (Mansour et al., "ERA", VLDB 2011).
2. A suffix with a unique prefix is a leaf. Words are fetched only for the remaining suffixes.
3. A subtree is built for each group, and its deep internal nodes give the maximal repeats.

See `suffix_trees` for how windows map to suffixes. The trees compare actual words. The exception is
a prefix that is still hot at the full window length: it is already a deep node, so its windows are
resolved as repeats by their 64-bit hash alone and are never shuffled into a single group.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerline.llm.batches import (
    is_run_start,
    make_list_array,
    map_text_batches,
    sanitize_text,
    make_struct_array,
)
from ledgerline.llm.expressions import let, split_on_whitespace
from ledgerline.llm.rows import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    with_struct_fields,
)
from ledgerline.llm.suffix_trees import (
    WindowRuns,
    prefix_lengths,
    find_repeated_windows,
    iter_window_runs_by_length,
    rebatch_by_prefix,
)
from ledgerline.sources.scratch import materialize

WINDOW_WORDS = 35

# The number of suffixes a task holds in memory at once, at about 350 bytes of text each.
MAX_GROUP_SUFFIXES = 10_000
# Caps the broadcast list of hot prefixes (8 bytes each). Beyond this, groups grow larger instead.
MAX_CROWDED_PREFIXES = 8_000_000

# The number of occurrences in the planning sample at which a prefix counts as hot.
_SAMPLES_AT_THRESHOLD = 16
# Smaller corpora use a lower threshold: a prefix is hot if it occurs once per this many documents.
_DOCUMENTS_PER_SUFFIX = 400
_WINDOW_RUNS_SCHEMA = "array<struct<first: int, count: int, lead: int, prefix: long>>"

_log = logging.getLogger(__name__)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    max_group_suffixes: int = MAX_GROUP_SUFFIXES,
) -> DataFrame:
    """Remove repeated passages, adding `n_words`, `n_removed`, `repeats` and `kept_text`.

    Text is split on ASCII whitespace. A word is removed if it belongs to `window` consecutive words
    that also occur elsewhere, in the same or another document. All occurrences are removed, so
    duplicate rows all lose their text. `repeats` holds the removed ranges as zero-based word
    positions with an exclusive `end`. `kept_text` preserves each remaining word's trailing
    whitespace. Null text has no words, and nothing is removed from text shorter than the window.
    """
    joined = join_results(
        docs, _find_repeats(select_keyed_texts(docs), window, max_group_suffixes)
    )
    merged = joined.withColumn(
        "repeats", let(coalesce("repeats", array()), _merge_ranges)
    )
    words_with_spacing = split_on_whitespace(col("text"), keep_spacing=True)
    return with_struct_fields(
        merged,
        let(words_with_spacing, lambda words: _remove_repeats(words, col("repeats"))),
    )


def _find_repeats(texts: DataFrame, window: int, max_group_suffixes: int) -> DataFrame:
    """Return sorted `repeats` for each document that has any. Ranges may overlap but never nest."""
    hot_prefixes = _find_hot_prefixes(texts, window, max_group_suffixes)
    runs_col = map_text_batches(
        "text",
        lambda batch: _build_final_window_runs(batch, window, hot_prefixes),
        _WINDOW_RUNS_SCHEMA,
    )
    runs = texts.select(*ROW_KEY, inline(runs_col))

    # A run with a null prefix is a known repeat. Pass it through, partitioned by its position.
    is_resolved = isnull("prefix")
    partition_key = coalesce("prefix", xxhash64(*ROW_KEY, "first"))
    has_shared_prefix = F.count("*").over(Window.partitionBy(partition_key)) > 1
    candidates = (
        runs.withColumn("wanted", is_resolved | has_shared_prefix)
        .filter("wanted")
        .groupBy(*ROW_KEY)
        .agg(collect_set(struct("first", "count", "lead", "prefix")).alias("stretches"))
    )

    # The join below mirrors the final join and has no filter, so both reuse one shuffle of the text.
    def attach_words(words: Column) -> Column:
        def attach_to_run(run: Column) -> Column:
            run_words = F.slice(words, run["first"] + 1, run["count"] + window - 1)
            text = when(run["prefix"].isNotNull(), concat_ws(" ", run_words))
            return run.withField("words", text)

        return transform("stretches", attach_to_run)

    runs_with_words = when(
        isnotnull("stretches"),
        let(split_on_whitespace(sanitize_text("text")), attach_words),
    )
    ranges = (
        join_results(texts.select("doc_id", "text"), candidates)
        .select("doc_id", xxhash64("text").alias("text_hash"), inline(runs_with_words))
        .withColumn("prefix", partition_key)
        .repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(
            lambda batches: (
                _find_repeated_ranges(batch, window)
                for batch in rebatch_by_prefix(batches)
            ),
            texts.select(*ROW_KEY, lit(0).alias("start"), lit(0).alias("end")).schema,
        )
    )
    sorted_ranges = sort_array(collect_set(struct("start", "end")))
    return ranges.groupBy(*ROW_KEY).agg(sorted_ranges.alias("repeats"))


def _find_hot_prefixes(
    texts: DataFrame, window: int, max_group_suffixes: int
) -> np.ndarray:
    """Return the sorted hashes of the prefixes to extend, searching one prefix length at a time.

    Group sizes are estimated from a sample of the documents. The estimates affect only how suffixes
    are partitioned, never the result.
    """
    group_limit = min(
        max_group_suffixes,
        max(texts.count() // _DOCUMENTS_PER_SUFFIX, 4 * _SAMPLES_AT_THRESHOLD),
    )
    min_count = max(min(group_limit, _SAMPLES_AT_THRESHOLD), 2)
    sample = materialize(
        texts.select("text").sample(min(min_count / group_limit, 1.0), seed=0), "probe"
    )

    hot_prefixes = np.zeros(0, np.int64)
    lengths = prefix_lengths(window)
    for level in range(len(lengths)):
        counts = sample.select(
            explode(_prefix_hashes_at_level(level, window, hot_prefixes)).alias(
                "prefix"
            )
        )
        counts = counts.groupBy("prefix").count().filter(col("count") >= min_count)
        new_prefixes = _collect_most_frequent(
            counts, MAX_CROWDED_PREFIXES // len(lengths)
        )
        if not len(new_prefixes):
            break
        hot_prefixes = np.union1d(hot_prefixes, new_prefixes)
    return hot_prefixes


def _prefix_hashes_at_level(
    level: int, window: int, hot_prefixes: np.ndarray
) -> Column:
    def hash_prefixes(texts: pa.Array) -> pa.Array:
        runs = list(iter_window_runs_by_length(texts, window, hot_prefixes))[level]
        return make_list_array(runs.prefix, np.bincount(runs.doc, minlength=len(texts)))

    return map_text_batches("text", hash_prefixes, "array<long>")


def _collect_most_frequent(counts: DataFrame, limit: int) -> np.ndarray:
    """Collect the prefixes in `counts`, doubling the minimum count until at most `limit` remain."""
    counts = materialize(counts, "prefixes")
    while (stats := counts.agg(F.count("*"), F.min("count")).first())[0] > limit:
        _log.warning(
            "%d prefixes are crowded; groups of twice the size are allowed", stats[0]
        )
        counts = counts.filter(col("count") >= 2 * stats[1])
    return counts.select("prefix").toArrow()["prefix"].to_numpy()


def _build_final_window_runs(
    texts: pa.Array, window: int, hot_prefixes: np.ndarray
) -> pa.Array:
    """Return each text's runs, covering every window once. Resolved runs have a null prefix."""
    *shorter_levels, last_level = iter_window_runs_by_length(
        texts, window, hot_prefixes
    )
    non_hot_runs = [
        [column[~level.crowded] for column in level] for level in shorter_levels
    ]
    runs = WindowRuns(
        *map(np.concatenate, zip(*non_hot_runs, _merge_resolved_windows(last_level)))
    )
    rows = make_struct_array(
        first=runs.first.astype(np.int32),
        count=runs.count.astype(np.int32),
        lead=runs.lead.astype(np.int32),
        prefix=pa.array(runs.prefix, mask=runs.crowded),
    )
    rows_by_doc = rows.take(np.argsort(runs.doc, kind="stable"))
    return make_list_array(rows_by_doc, np.bincount(runs.doc, minlength=len(texts)))


def _merge_resolved_windows(windows: WindowRuns) -> WindowRuns:
    """Merge consecutive resolved windows into one run, so a heavily duplicated text takes one row."""
    island_ids = windows.first - np.arange(len(windows.first))
    run_starts = np.flatnonzero(
        ~windows.crowded | is_run_start(windows.doc, island_ids, windows.crowded)
    )
    merged = WindowRuns(*(column[run_starts] for column in windows))
    return merged._replace(count=np.diff(run_starts, append=len(island_ids)))


def _find_repeated_ranges(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the word ranges covered by the repeated windows in `runs`."""
    has_words = runs["words"].is_valid().to_numpy(zero_copy_only=False)
    resolved = np.flatnonzero(~has_words)
    unresolved = np.flatnonzero(has_words)
    first, count, lead = (runs[name].to_numpy() for name in ("first", "count", "lead"))
    words = runs["words"].take(unresolved)
    run_indices, window_offsets, window_counts = find_repeated_windows(
        words, lead[unresolved], window
    )

    row_indices = np.append(resolved, unresolved[run_indices])
    starts = first[row_indices] + np.append(np.zeros_like(resolved), window_offsets)
    ends = starts + np.append(count[resolved], window_counts) + window - 1
    keys = {name: runs[name].take(row_indices) for name in ROW_KEY}
    return pa.record_batch(
        keys | {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge adjacent or overlapping ranges. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    start_ranges = F.filter(ranges, lambda span, i: has_gap(get(ranges, i - 1), span))
    end_ranges = F.filter(ranges, lambda span, i: has_gap(span, get(ranges, i + 1)))
    return zip_with(
        start_ranges,
        end_ranges,
        lambda first, last: first.withField("end", last["end"]),
    )


def _remove_repeats(words: Column, repeats: Column) -> Column:
    starts = array_prepend(repeats["end"], 0)
    ends = array_append(repeats["start"], size(words))
    kept_slices = zip_with(
        starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
    )
    n_removed = aggregate(
        repeats, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        n_removed.cast("long").alias("n_removed"),
        concat_ws("", flatten(kept_slices)).alias("kept_text"),
    )
