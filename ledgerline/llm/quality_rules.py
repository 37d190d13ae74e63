"""Document quality filtering by length, repetition and boilerplate ratio.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate. Training
is weakly supervised and needs no annotation: rules label the unambiguous lines of a sample, and the
CRF learns from those labels and their order to classify the rest. Evaluating a corpus takes one
scan without a shuffle.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    split,
)

from ledgerline.llm import linear_chain
from ledgerline.llm.batches import (
    TextBatch,
    is_run_start,
    make_list_array,
    factorize_rows,
    sizes_to_offsets,
    map_text_batches,
    is_repeat_occurrence,
    make_struct_array,
)
from ledgerline.llm.expressions import drop_positions
from ledgerline.llm.learning import Weights
from ledgerline.llm.rows import bounded_sample, with_struct_fields

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…。！？"'”»)]"""
_REPEAT_WINDOW = 3

# Phrases typical of legal notices and website boilerplate.
_NOTICE = (
    "copyright|©|all rights reserved|licensed under|spdx-license|permission is hereby granted"
    "|privacy policy|terms of (use|service)|use(s| of)? cookies|enable javascript|click here"
)

# Prior weight of each line feature. Positive weights favour boilerplate.
_PRIOR_WEIGHTS = {
    "bias": 0.5,
    "length": -2.0,
    "ends_sentence": -1.5,
    "symbols": 7.0,
    "exclamations": 3.0,
    "capitals": 3.0,
    "non_letters": 1.0,
    "repeated_words": 3.0,
    "duplicate": 6.0,
    "notice": 6.0,
    "at_edge": 0.3,
}
PRIOR_MODEL = {
    "emission": np.array(list(_PRIOR_WEIGHTS.values())),
    "transition": 0.7 * np.eye(2),
}

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " content_share double, boilerplate_lines array<int>"
)


def fit_line_model(
    docs: DataFrame,
    max_train_docs: int = 1000,
    max_train_lines: int = 1000,
    max_train_chars: int = 100_000,
) -> Weights:
    """Train the CRF on at most `max_train_docs` texts within the line and character limits.

    Returns `PRIOR_MODEL` if there are no training lines.
    """
    n_lines = regexp_count("text", lit("\n")) + 1
    within_limits = (length("text") <= max_train_chars) & (n_lines <= max_train_lines)
    sample = bounded_sample(docs.select("text"), max_train_docs, within_limits)
    sequence_col = map_text_batches(
        "text", _build_training_sequences, "features array<double>, labels array<int>"
    )
    sequences = sample.select(sequence_col.alias("chain")).select("chain.*").toArrow()
    return linear_chain.fit(
        pc.list_flatten(sequences["features"])
        .to_numpy()
        .reshape(-1, len(_PRIOR_WEIGHTS)),
        pc.list_flatten(sequences["labels"]).to_numpy(),
        pc.list_value_length(sequences["labels"]).to_numpy(),
        PRIOR_MODEL,
    )


def apply_quality_rules(
    docs: DataFrame,
    model: Weights,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics, `content` (the text without boilerplate lines) and a `kept` flag.

    - `n_words`, `word_chars`: word count (split on ASCII whitespace) and total word code points.
    - `n_symbols`: number of characters in `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words in trigrams that occur more than once in the text.
    - `boilerplate_lines`: zero-based line numbers. Blank lines are not labelled.
    - `content_share`: fraction of words that are in content lines.
    - `base_failed`: the text has too few words or too many repeated words, and is never kept.

    A null or empty text gets 0 for every metric and fails.
    """
    docs_with_metrics = with_struct_fields(
        docs,
        map_text_batches(
            "text", lambda texts: _compute_metrics(texts, model), _METRICS_SCHEMA
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    lines = split(coalesce("text", lit("")), "\n")
    return docs_with_metrics.withColumns(
        {
            "content": array_join(
                drop_positions(lines, col("boilerplate_lines")), "\n"
            ),
            "base_failed": base_failed,
            "kept": ~base_failed & (col("content_share") >= min_content_share),
        }
    )


class _Lines:
    """The non-blank lines of a text batch, in order, with their features."""

    def __init__(self, texts: TextBatch):
        self.words = words = texts.tokens()
        lines = texts.tokens(r"[^\n]")
        start_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
        has_words = end_word > start_word
        start_word, end_word, starts, ends = (
            start_word[has_words],
            end_word[has_words],
            lines.starts[has_words],
            lines.ends[has_words],
        )
        self.docs = lines.docs[has_words]
        line_ids = lines.ids[has_words]
        self.per_text = np.bincount(self.docs, minlength=len(texts))
        self.numbers = texts.count(r"\n", texts.bounds[self.docs], starts)

        def sum_per_line(values: np.ndarray) -> np.ndarray:
            prefix_sums = sizes_to_offsets(values)
            return prefix_sums[end_word] - prefix_sums[start_word]

        self.n_words = end_word - start_word
        self.word_chars = sum_per_line(words.ends - words.starts)
        self.n_repeat_words = sum_per_line(words.in_repeated_window(_REPEAT_WINDOW))
        self.n_symbols = texts.count(_SYMBOL, starts, ends)
        self.duplicate = is_repeat_occurrence(factorize_rows(self.docs, line_ids))
        is_notice = pc.match_substring_regex(
            lines.vocabulary, _NOTICE, ignore_case=True
        )
        is_first_line = is_run_start(self.docs)
        self.features = {
            "bias": np.ones(len(line_ids)),
            "length": np.minimum(np.log(self.n_words) / np.log(50), 1),
            "ends_sentence": texts.marks(_SENTENCE_END)[words.ends[end_word - 1] - 1],
            "symbols": np.minimum(self.n_symbols / self.n_words, 1),
            "exclamations": np.minimum(
                texts.count("!", starts, ends) / self.n_words, 1
            ),
            "capitals": texts.count(r"\p{Lu}", starts, ends) / self.word_chars,
            "non_letters": texts.count(r"[^\p{L}\p{M}\s]", starts, ends)
            / self.word_chars,
            "repeated_words": self.n_repeat_words / self.n_words,
            "duplicate": self.duplicate,
            "notice": is_notice.to_numpy(zero_copy_only=False)[line_ids]
            & (self.n_words < 40),
            "at_edge": is_first_line | np.roll(is_first_line, -1),
        }

    def matrix(self) -> np.ndarray:
        return np.column_stack([self.features[name] for name in _PRIOR_WEIGHTS])

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[sizes_to_offsets(self.per_text)])

    def labels_by_rule(self) -> np.ndarray:
        """Return weak labels: 1 for boilerplate, 0 for prose, `UNLABELLED` for ambiguous lines."""
        features = self.features
        is_boilerplate = (
            features["duplicate"]
            | features["notice"]
            | (features["symbols"] > 0.3)
            | (
                (self.n_words >= 5)
                & ((features["capitals"] > 0.5) | (features["repeated_words"] > 0.95))
            )
            | ((self.n_words < 4) & ~features["ends_sentence"])
        )
        is_prose = (
            (self.n_words >= 8)
            & features["ends_sentence"]
            & (features["non_letters"] < 0.15)
        )
        return np.select(
            [is_boilerplate, is_prose], [1, 0], linear_chain.UNLABELLED
        ).astype(np.int32)


def _build_training_sequences(texts: pa.Array) -> pa.Array:
    lines = _Lines(TextBatch(texts))
    return make_struct_array(
        features=make_list_array(
            lines.matrix().ravel(), lines.per_text * len(_PRIOR_WEIGHTS)
        ),
        labels=make_list_array(lines.labels_by_rule(), lines.per_text),
    )


def _compute_metrics(texts: pa.Array, model: Weights) -> pa.Array:
    lines = _Lines(TextBatch(texts))
    scores = (lines.matrix() @ model["emission"]).tolist()
    transition = model["transition"].tolist()
    is_boilerplate = np.zeros(len(scores), bool)
    for start, end in pairwise(sizes_to_offsets(lines.per_text)):
        is_boilerplate[start:end] = linear_chain.viterbi(scores[start:end], transition)
    n_words = lines.words.per_text
    return make_struct_array(
        n_words=n_words,
        word_chars=lines.sum_per_text(lines.word_chars),
        n_symbols=lines.sum_per_text(lines.n_symbols),
        n_dup_lines=lines.sum_per_text(lines.duplicate),
        n_repeat_words=lines.sum_per_text(lines.n_repeat_words),
        content_share=lines.sum_per_text(lines.n_words * ~is_boilerplate)
        / np.maximum(n_words, 1),
        boilerplate_lines=make_list_array(
            lines.numbers[is_boilerplate].astype(np.int32),
            lines.sum_per_text(is_boilerplate),
        ),
    )
