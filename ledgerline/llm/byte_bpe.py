"""Byte-level byte-pair encoding (BPE) that applies merges to a whole corpus shard at once.

Each task stores the distinct words of its shard as linked lists of bytes and builds an inverted
index from each mergeable pair to its positions. It then applies the merges in rank order,
vectorised across positions, and indexes only the newly adjacent pairs. Each word is therefore
encoded once per shard regardless of its frequency, and no shuffle is needed.
"""

import base64
import heapq
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.batches import (
    TextBatch,
    is_run_start,
    make_list_array,
    sizes_to_offsets,
    map_text_batches,
    iter_slices,
    make_struct_array,
)
from ledgerline.llm.bpe_words import split_words

# Larger shards deduplicate more words; a task needs about twenty times this much memory.
_SHARD_BYTES = 8 << 20
_INDEX_BATCH_SIZE = 1 << 16
_NONE = -1


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary whose token ids are also its merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._vocabulary = pa.array(ranks.keys(), pa.binary())
        self._ids = pa.array(ranks.values(), pa.int32())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (_pair_key(*pair), rank)
            for token, rank in ranks.items()
            if (pair := _find_last_merge(token, ranks))
        )
        # Append a sentinel greater than every pair key so binary search stays in bounds.
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()

    @classmethod
    def from_rank_file(cls, path: str) -> "BytePairCodec":
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids (empty for null). Special tokens are treated as plain text."""
        return map_text_batches(text, self.encode_shard, "array<int>", _SHARD_BYTES)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or has an unknown id."""

        def decode_batch(token_id_lists: pa.Array) -> pa.Array:
            return self.decode_shard(token_id_lists)

        return arrow_udf(decode_batch, "binary")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of `token_ids` and `decoded` bytes, using one Python worker per task."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = self.encode_shard(texts)
            return make_struct_array(
                token_ids=token_ids, decoded=self.decode_shard(token_ids)
            )

        return_type = "token_ids array<int>, decoded binary"
        return map_text_batches(text, encode_and_decode, return_type, _SHARD_BYTES)

    def decode_shard(self, token_id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._vocabulary.take(pc.index_in(token_id_lists.flatten(), self._ids))
        sizes = pc.list_value_length(token_id_lists).fill_null(0).to_numpy()
        return pc.if_else(
            token_id_lists.is_valid(),
            pc.binary_join(make_list_array(tokens, sizes), b""),
            None,
        )

    def encode_shard(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, with one merge pass over the shard's distinct words."""
        # Release memory that Arrow's pool retains from earlier shards so NumPy can use it.
        pa.default_memory_pool().release_unused()
        words, counts = zip(
            *(split_words(TextBatch(texts[rows])) for rows in iter_slices(texts))
        )
        words = pa.concat_arrays(words).cast(pa.binary()).dictionary_encode()
        word_tokens = self._encode_words(words.dictionary).take(words.indices)
        text_offsets = sizes_to_offsets(np.concatenate(counts))
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(text_offsets), word_tokens.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # A word in the vocabulary maps directly to its token, even if no merges produce it.
        word_ids = (
            self._ids.take(pc.index_in(words, self._vocabulary))
            .fill_null(_NONE)
            .to_numpy()
        )
        is_token = word_ids != _NONE
        masked_words = pc.if_else(is_token, b" ", words)
        offsets = sizes_to_offsets(pc.binary_length(masked_words).to_numpy())
        (joined,) = pc.binary_join(
            make_list_array(masked_words, [len(masked_words)]), b""
        )
        tokens = self._byte_ids[np.frombuffer(joined.as_py(), np.uint8)]
        tokens[offsets[:-1][is_token]] = word_ids[is_token]

        _PairMerger(tokens, offsets, self._pairs, self._merged).run()
        is_active = tokens != _NONE
        return make_list_array(
            tokens[is_active], np.diff(sizes_to_offsets(is_active)[offsets])
        )


class _PairMerger:
    """Merges `tokens` in place: a pair's left slot gets the new token, its right slot `_NONE`."""

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        pair_keys: np.ndarray,
        ranks: np.ndarray,
    ):
        self._tokens = tokens
        self._pairs = pair_keys
        self._merged = ranks
        self._next = np.arange(1, len(tokens) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = _NONE
        # Rank of the pending merge at each position. Index entries with another rank are stale.
        self._due = np.full(len(tokens), _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks_to_do: list[int] = []

    def run(self) -> None:
        for start in range(0, len(self._tokens), _INDEX_BATCH_SIZE):
            has_next = self._next[start : start + _INDEX_BATCH_SIZE] != _NONE
            self._index(start + np.flatnonzero(has_next))
        while self._ranks_to_do:
            rank = heapq.heappop(self._ranks_to_do)
            candidates = np.concatenate(self._positions.pop(rank))
            left_idx = candidates[self._due[candidates] == rank]
            if len(left_idx):
                self._merge(self._leftmost_first(np.sort(left_idx)), rank)

    def _index(self, left_idx: np.ndarray) -> None:
        """Add the pairs starting at `left_idx` to the inverted index, keyed by merge rank."""
        keys = _pair_key(
            self._tokens[left_idx].astype(np.int64), self._tokens[self._next[left_idx]]
        )
        order = np.argsort(keys)
        left_idx, keys = left_idx[order], keys[order]
        run_offsets = np.append(np.flatnonzero(is_run_start(keys)), len(keys))
        unique_keys = keys[run_offsets[:-1]]
        pair_idx = np.searchsorted(self._pairs, unique_keys)
        ranks = np.where(
            self._pairs[pair_idx] == unique_keys, self._merged[pair_idx], _NONE
        )
        self._due[left_idx] = np.repeat(ranks, run_offsets[1:] - run_offsets[:-1])
        for rank, (start, end) in zip(ranks.tolist(), pairwise(run_offsets.tolist())):
            if rank == _NONE:
                continue
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks_to_do, rank)
            self._positions[rank].append(left_idx[start:end])

    def _leftmost_first(self, left_idx: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in `aaaaa`, by keeping every other pair from the left."""
        overlaps = self._next[left_idx[:-1]] == left_idx[1:]
        if not overlaps.any():
            return left_idx
        indices = np.arange(len(left_idx))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return left_idx[(indices - run_start) % 2 == 0]

    def _merge(self, left_idx: np.ndarray, rank: int) -> None:
        right_idx = self._next[left_idx].astype(np.intp)
        prev_idx = self._previous[left_idx]
        next_idx = self._next[right_idx]
        self._tokens[left_idx], self._tokens[right_idx] = rank, _NONE
        self._due[left_idx] = self._due[right_idx] = _NONE
        self._next[left_idx] = next_idx
        non_tail_idx = left_idx[next_idx != _NONE]
        self._previous[next_idx[next_idx != _NONE]] = non_tail_idx
        # Skip predecessors removed by this merge; `non_tail_idx` already covers their new pairs.
        prev_idx = prev_idx[prev_idx != _NONE]
        self._index(
            np.concatenate([prev_idx[self._tokens[prev_idx] != _NONE], non_tail_idx])
        )


def _pair_key(left, right):
    return left << 32 | right


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
    """Return the unique pair that greedy merging combines into `token`, or None."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = enumerate(map(b"".join, pairwise(parts)))
        candidates = [(ranks[pair], i) for i, pair in pairs if pair in ranks]
        if not candidates:
            return None
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    if len(parts) < 2:
        return None
    if any(len(part) > 1 and ranks[part] > ranks[token] for part in parts):
        raise ValueError(
            f"the ranks are not in merge order: {token!r} comes before a part of it"
        )
    return ranks[parts[0]], ranks[parts[1]]
