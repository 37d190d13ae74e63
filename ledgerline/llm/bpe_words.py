"""Pre-tokenize texts into the words that byte-pair encoding (BPE) processes independently."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.batches import TextBatch, is_run_start

# Words are the matches of this pattern. Comparing the classes of adjacent characters finds them
# several times faster than a regex engine.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _WHITE_SPACE, _END_OF_TEXT = range(5)


def split_words(batch: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, and the word count of each text."""
    classes = batch.look_up(_classify_characters)
    classes[batch.bounds[1:] - 1] = _END_OF_TEXT
    is_boundary = is_run_start(classes)

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    leading_whitespace = np.flatnonzero(
        (classes[:-1] == _WHITE_SPACE) & (classes[1:] < _WHITE_SPACE)
    )
    is_boundary[leading_whitespace] = True
    is_boundary[leading_whitespace + 1] = batch.points[leading_whitespace] != ord(" ")

    apostrophes = np.flatnonzero(is_boundary & (batch.points == ord("'")))
    for contraction in _CONTRACTIONS:
        lookahead = batch.points.take(
            apostrophes[:, None] + np.arange(len(contraction)), mode="clip"
        )
        match_starts = apostrophes[
            (lookahead == list(map(ord, contraction))).all(axis=1)
        ]
        is_boundary[match_starts + 1], is_boundary[match_starts + len(contraction)] = (
            False,
            True,
        )

    boundaries = np.flatnonzero(is_boundary)
    is_word = classes[boundaries[:-1]] != _END_OF_TEXT
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    return batch.cut(starts, ends), np.diff(np.searchsorted(starts, batch.bounds))


def _classify_characters(alphabet: str) -> np.ndarray:
    characters = pa.array(alphabet, pa.string())
    class_masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _WHITE_SPACE: pc.match_substring_regex(characters, r"[\x09-\x0D\x85\p{Z}]"),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in class_masks.values()]
    return np.select(conditions, list(class_masks), _OTHER).astype(np.uint8)
