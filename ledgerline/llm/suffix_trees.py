"""Task-local steps of substring deduplication: selecting prefixes and building subtrees.

Each window of words is represented by the suffix that starts at its minimizer, the short n-gram
with the smallest hash. The choice depends only on the window's words, so equal windows select the
same offset, and most adjacent windows select the same suffix. Windows that share a suffix form a
window run; there are about fourteen times fewer runs than words.

Two windows are equal if and only if their suffixes share a suffix tree path up to the end of the
windows, and the words preceding the suffixes match back to the start of the windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from ledgerline.llm.batches import (
    TextBatch,
    is_run_start,
    factorize_rows,
    is_duplicated,
    sizes_to_offsets,
    expand_ranges,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_LEAF = -1


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share a suffix and its prefix.

    Each run has `count` windows, starting at word `first` of text `doc`. The suffix starts `lead`
    words into the first window. `crowded` flags a hot prefix, one with too many suffixes for a
    single group.
    """

    doc: np.ndarray
    first: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    prefix: np.ndarray
    crowded: np.ndarray


def prefix_lengths(window: int) -> list[int]:
    """Return the lengths to try while a prefix stays hot: a quarter, half and all of the window."""
    return sorted({max(window // 4, 1), max(window // 2, 1), window})


def iter_window_runs_by_length(
    texts: pa.Array, window: int, hot_prefixes: np.ndarray
) -> Iterator[WindowRuns]:
    """For each prefix length, yield the runs of windows whose shorter prefixes were all hot.

    `hot_prefixes` must hold the prefix hashes in ascending order.
    """
    words = TextBatch(texts).tokens()
    rolling_hash = _RollingHash(words.vocabulary, words.ids)
    docs, positions = expand_ranges(np.maximum(words.per_text - window + 1, 0))
    starts = sizes_to_offsets(words.per_text)[docs] + positions
    lengths = prefix_lengths(window)
    suffix_offsets = np.zeros(0, np.int64)
    if len(starts):
        ngram_hashes = rolling_hash.of(
            np.arange(len(words) - lengths[0] + 1), lengths[0]
        )
        suffix_offsets = _sliding_argmin(ngram_hashes, window - lengths[0] + 1)[starts]

    for length in lengths:
        # A prefix must fit inside the window, so a longer one may have to start earlier.
        suffix_offsets = np.minimum(suffix_offsets, window - length)
        run_starts = np.flatnonzero(
            is_run_start(starts + suffix_offsets, starts - np.arange(len(starts)))
        )
        counts = np.diff(run_starts, append=len(starts))
        prefixes = rolling_hash.of((starts + suffix_offsets)[run_starts], length)
        is_hot = hot_prefixes.searchsorted(prefixes) < hot_prefixes.searchsorted(
            prefixes, "right"
        )
        yield WindowRuns(
            docs[run_starts],
            positions[run_starts],
            counts,
            suffix_offsets[run_starts],
            prefixes,
            is_hot,
        )
        hot_mask = np.repeat(is_hot, counts)
        docs, positions, starts, suffix_offsets = (
            arr[hot_mask] for arr in (docs, positions, starts, suffix_offsets)
        )


def rebatch_by_prefix(
    batches: Iterator[pa.RecordBatch], batch_size: int = 4000
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `prefix` to about `batch_size` rows, never splitting a prefix group."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            chunk = batch.slice(start, batch_size)
            prefixes = chunk["prefix"].to_numpy()
            last_group_start = np.searchsorted(prefixes, prefixes[-1])
            if last_group_start or (
                buffer and buffer[-1]["prefix"][-1].as_py() != prefixes[0]
            ):
                yield pa.concat_batches([*buffer, chunk[:last_group_start]])
                buffer = []
            buffer.append(chunk[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def find_repeated_windows(
    texts: pa.Array, suffix_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal ranges of repeated windows in a set of complete prefix groups.

    `texts` holds the words of each window run. For each range, return the index of its run, the
    offset of its first window within that run and its number of windows.
    """
    words = TextBatch(texts).tokens()
    suffix_starts = sizes_to_offsets(words.per_text)[:-1] + suffix_offsets
    forward_tree = _build_tree(
        words.ids, suffix_starts, words.per_text - suffix_offsets, 1, window
    )
    backward_tree = _build_tree(
        words.ids, suffix_starts - 1, suffix_offsets, -1, window
    )

    run_indices, positions = expand_ranges(words.per_text - window + 1)
    offsets = suffix_offsets[run_indices] - positions
    forward_nodes = forward_tree[window - offsets, run_indices]
    backward_nodes = backward_tree[offsets, run_indices]
    non_leaf = np.flatnonzero((forward_nodes != _LEAF) & (backward_nodes != _LEAF))
    repeated = non_leaf[
        is_duplicated(
            factorize_rows(
                offsets[non_leaf], forward_nodes[non_leaf], backward_nodes[non_leaf]
            )
        )
    ]
    starts = np.flatnonzero(
        is_run_start(run_indices[repeated], repeated - np.arange(len(repeated)))
    )
    return (
        run_indices[repeated[starts]],
        positions[repeated[starts]],
        np.diff(starts, append=len(repeated)),
    )


def _build_tree(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    direction: int,
    max_depth: int,
) -> np.ndarray:
    """Build a trie, level by level, of the paths that read `lengths` symbols from `starts`.

    Entry [d, i] is the internal node at depth d that path i shares with another path. A path that
    diverges from all others becomes a leaf and is not extended further.
    """
    nodes = np.full((max_depth + 1, len(starts)), _LEAF, np.int32)
    nodes[0] = 0
    paths = np.arange(len(starts))
    for level in range(max_depth):
        paths = paths[lengths[paths] > level]
        children = factorize_rows(
            nodes[level, paths], symbols[starts[paths] + direction * level]
        )
        is_shared = is_duplicated(children)
        paths = paths[is_shared]
        nodes[level + 1, paths] = children[is_shared]
    return nodes


def _sliding_argmin(
    values: np.ndarray, width: int, chunk_size: int = 1 << 14
) -> np.ndarray:
    """Return each sliding window's leftmost argmin. Chunked because `argmin` copies its input."""
    windows = sliding_window_view(values, width)
    chunks = (
        windows[start : start + chunk_size]
        for start in range(0, len(windows), chunk_size)
    )
    return np.concatenate([chunk.argmin(axis=1) for chunk in chunks])


class _RollingHash:
    """Computes a 64-bit polynomial hash of any word n-gram in constant time using prefix sums."""

    def __init__(self, vocabulary: pa.Array, ids: np.ndarray):
        encoded_words = vocabulary.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, encoded_words), np.uint64)[
            ids
        ]
        powers = np.cumprod(np.full(len(ids), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(ids), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.append(np.uint64(0), np.cumsum(hashes * powers))

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        scaled = self._sums[starts + length] - self._sums[starts]
        return (scaled * self._inverses[starts]).view(np.int64)
