"""Run vectorized NumPy code over a text column in batches of about 1 MB, never splitting a text."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_SLICE_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_text_batches(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF that produces one value of `return_type` per text."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_slices(texts, slice_bytes)]
        )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a filter.
    return arrow_udf(compute_batch, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def iter_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices, each holding at most `slice_bytes` plus one text."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // slice_bytes
    boundaries = [*np.flatnonzero(is_run_start(slice_ids)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def make_list_array(values, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive ranges of these sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's range index and position in it, for consecutive ranges of `sizes`."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) - sizes_to_offsets(sizes)[range_ids]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def factorize_rows(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Assign codes to distinct rows of two or more index columns, in order of first appearance."""
    codes = first.astype(np.int64)
    for column in others:
        codes = pd.factorize(codes * (int(column.max(initial=0)) + 1) + column)[0]
    return codes


def is_duplicated(codes: np.ndarray) -> np.ndarray:
    return np.bincount(codes)[codes] > 1


def is_repeat_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of repeat occurrences. Codes must be assigned in order of first appearance."""
    return ~is_run_start(np.maximum.accumulate(codes))


class TextBatch:
    """Texts concatenated as code points. Text i starts at `bounds[i]` and ends with a newline."""

    def __init__(self, texts: pa.Array):
        self.strings = texts.to_pylist()
        self._joined = "\n".join([*self.strings, ""])
        self.points = np.frombuffer(self._joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.bounds = sizes_to_offsets([len(string) + 1 for string in self.strings])
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def __len__(self) -> int:
        return len(self.strings)

    def look_up(self, func: Callable[[str], np.ndarray]) -> np.ndarray:
        """Map each code point to a value, where `func` returns one value per distinct character."""
        values = func("".join(map(chr, self._alphabet)))
        lookup_table = np.zeros(self._alphabet.max(initial=0) + 1, values.dtype)
        lookup_table[self._alphabet] = values
        return lookup_table.take(self.points)

    def marks(self, character_class: str) -> np.ndarray:
        """Return a mask of the code points that match the regex character class."""
        is_member = regex.compile(character_class).match
        return self.look_up(
            lambda alphabet: np.fromiter(map(is_member, alphabet), bool)
        )

    def count(
        self, character_class: str, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the code points that match the character class in each range."""
        match_positions = np.flatnonzero(self.marks(character_class))
        return np.searchsorted(match_positions, ends) - np.searchsorted(
            match_positions, starts
        )

    def tokens(
        self, token_class: str = WORD_CHARACTER, singly: str | None = None
    ) -> "Tokens":
        """Tokenize into maximal runs of `token_class` and single characters matching `singly`."""
        in_run = self.marks(token_class)
        is_start = in_run & ~np.roll(in_run, 1)
        is_end = in_run & ~np.roll(in_run, -1)
        if singly:
            is_single = self.marks(singly) & ~in_run
            is_start = is_start | is_single
            is_end = is_end | is_single
        return Tokens(self, np.flatnonzero(is_start), np.flatnonzero(is_end) + 1)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the substring for each range. Ranges must be ascending and non-overlapping."""
        utf8 = self._joined.encode()
        is_char_start = np.frombuffer(utf8 + b"\n", np.uint8) & 0xC0 != 0x80
        byte_offsets = np.flatnonzero(is_char_start)[
            np.append(0, np.column_stack([starts, ends]))
        ]
        gaps_and_strings = pa.LargeStringArray.from_buffers(
            len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(utf8)
        )
        return gaps_and_strings.take(np.arange(1, len(byte_offsets) - 1, 2))


class Tokens:
    """Token spans in a `TextBatch`. Token i is `vocabulary[ids[i]]`, in text `docs[i]`."""

    def __init__(self, batch: TextBatch, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.ends = starts, ends
        self.per_text = np.diff(np.searchsorted(starts, batch.bounds))
        self.docs = np.repeat(np.arange(len(batch)), self.per_text)
        encoded = batch.cut(starts, ends).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def __len__(self) -> int:
        return len(self.starts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        return np.diff(sizes_to_offsets(values)[sizes_to_offsets(self.per_text)])

    def in_repeated_window(self, n: int) -> np.ndarray:
        """Return a mask of the tokens in any n-gram that occurs more than once in its text."""
        end_docs = self.docs[n - 1 :]
        starts = np.flatnonzero(self.docs[: len(end_docs)] == end_docs)
        ngram_ids = factorize_rows(
            self.docs[starts], *(self.ids[starts + i] for i in range(n))
        )
        covered = np.zeros(len(self), bool)
        covered[starts[is_duplicated(ngram_ids), None] + np.arange(n)] = True
        return covered
