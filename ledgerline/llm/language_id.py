"""Word-based language identification with backoff to progressively shorter character n-grams.

A known word is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest known n-grams (Jauhiainen, Lindén and Jauhiainen, "HeLI, a
word-based backoff method for language identification", VarDial 2016).

Spark counts words and n-grams over all training documents. Each language keeps only features that
reach a minimum relative frequency, which caps its vocabulary at `1 / min_frequency` features per
length regardless of corpus size. Prediction is a single scan with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    split,
    when,
)

from ledgerline.llm.batches import (
    TextBatch,
    Tokens,
    factorize_rows,
    map_text_batches,
    expand_ranges,
    sanitize_text,
    is_repeat_occurrence,
    iter_slices,
    make_struct_array,
)
from ledgerline.llm.learning import softmax
from ledgerline.llm.rows import with_struct_fields
from ledgerline.sources.scratch import materialize

UNDETERMINED = "und"

# The model stores one four-byte score per feature and language.
MAX_MODEL_SCORES = 50_000_000

# Sentinel in the `length` column for whole-word features.
_WHOLE_WORD = 0
# A feature missing from a language's vocabulary gets this fraction of the minimum frequency.
_SMOOTHING_FACTOR = 0.1
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class LanguageModel:
    """Per-language log frequencies of words and n-grams, built from relative frequencies."""

    def __init__(self, frequencies: pd.DataFrame, unseen_frequency: float):
        self.languages = sorted(frequencies["lang"].unique())
        self._tables = {}
        for length, rows in frequencies.groupby("length"):
            table = rows.pivot(index="feature", columns="lang", values="frequency")
            table = table.reindex(columns=self.languages).fillna(unseen_frequency)
            keys = pa.array(table.index, pa.large_string())
            if length != _WHOLE_WORD:
                ngrams = TextBatch(keys)
                keys = pa.array(_hash_ngrams(ngrams, ngrams.bounds[:-1], length))
            self._tables[length] = keys, np.log(table.to_numpy(np.float32).T.copy())

    def predict(self, texts: pa.Array) -> pa.Array:
        batch = TextBatch(pc.utf8_lower(texts))
        best_idx = np.full(len(batch), -1)
        confidence = np.zeros(len(batch))
        if self.languages:
            words = _tokenize_words(batch)
            scores = self._score_words(words.vocabulary)
            totals = [
                np.bincount(words.docs, row[words.ids], len(batch)) for row in scores
            ]
            # Words in a text are strongly correlated, so divide the totals by sqrt(word count).
            probs = softmax(np.array(totals) / np.sqrt(np.maximum(words.per_text, 1)))
            has_letter = batch.count(r"\p{L}", batch.bounds[:-1], batch.bounds[1:]) > 0
            best_idx = np.where(has_letter, probs.argmax(axis=0), -1)
            confidence = np.where(has_letter, probs.max(axis=0), 0.0)
        labels = np.array([*self.languages, UNDETERMINED], object)
        return make_struct_array(
            lang_pred=pa.array(labels[best_idx], pa.string()), score=confidence
        )

    def _score_words(self, words: pa.Array) -> np.ndarray:
        """Return one row of word scores per language. Words with no known features score 0."""
        scores = np.zeros((len(self.languages), len(words)))
        is_known, known_scores = self._look_up(_WHOLE_WORD, words)
        scores[:, is_known] = known_scores
        oov_idx = np.flatnonzero(~is_known)
        space = pa.scalar(" ", words.type)
        empty = pa.scalar("", words.type)
        padded = TextBatch(
            pc.binary_join_element_wise(space, words.take(oov_idx), space, empty)
        )
        starts = padded.bounds[:-1]
        sizes = np.diff(padded.bounds) - 1

        for length in range(max(self._tables), 0, -1):
            word_idx, offsets = expand_ranges(np.maximum(sizes - length + 1, 0))
            ngram_hashes = pa.array(
                _hash_ngrams(padded, starts[word_idx] + offsets, length)
            )
            is_known, known_scores = self._look_up(length, ngram_hashes)
            matched_idx = word_idx[is_known]
            counts = np.bincount(matched_idx, minlength=len(oov_idx))
            sums = np.array(
                [np.bincount(matched_idx, row, len(oov_idx)) for row in known_scores]
            )
            scores[:, oov_idx] = sums / np.maximum(counts, 1)
            oov_idx, starts, sizes = (
                oov_idx[counts == 0],
                starts[counts == 0],
                sizes[counts == 0],
            )
        return scores

    def _look_up(
        self, length: int, features: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, scores = self._tables.get(
            length, (features[:0], np.zeros((len(self.languages), 0)))
        )
        indices = pc.index_in(features, keys).fill_null(-1).to_numpy()
        return indices >= 0, scores[:, indices[indices >= 0]]


def fit_language_model(
    docs: DataFrame, max_ngram_length: int = 4, min_frequency: float = 1e-5
) -> LanguageModel:
    """Train on `text` and `lang` of all `docs`, skipping null languages and keeping duplicates.

    Raises `ValueError` if the model would hold more than `MAX_MODEL_SCORES` scores.
    """
    labelled = docs.where(isnotnull("lang")).select(
        "lang", sanitize_text("text").alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, feature string, count long"
    )
    word_counts = partial_counts.groupBy("lang", "feature").agg(
        F.sum("count").alias("count")
    )
    word_counts = materialize(
        word_counts.withColumn("length", lit(_WHOLE_WORD)), "word-counts"
    )
    counts = word_counts.unionByName(
        materialize(_count_ngrams(word_counts, max_ngram_length), "gram-counts")
    )

    totals = counts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
    totals = materialize(totals, "language-totals")
    n_languages = totals.where(col("length") == _WHOLE_WORD).count()
    _check_model_size(n_languages, features=n_languages)
    frequencies = counts.join(broadcast(totals), ["lang", "length"]).select(
        "lang", "length", "feature", (col("count") / col("total")).alias("frequency")
    )
    vocab = materialize(
        frequencies.where(col("frequency") >= min_frequency), "language-model"
    )
    _check_model_size(
        n_languages, features=vocab.select("length", "feature").distinct().count()
    )
    return LanguageModel(vocab.toArrow().to_pandas(), _SMOOTHING_FACTOR * min_frequency)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, using only the `text` column.

    Ties resolve to the language that sorts first. Null texts and texts without letters get `und`
    with a score of 0, as do all texts if the model has no languages.
    """
    return with_struct_fields(
        docs, map_text_batches("text", model.predict, "lang_pred string, score double")
    )


def _tokenize_words(texts: TextBatch) -> Tokens:
    return texts.tokens(r"[\p{L}\p{M}]")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            words = _tokenize_words(TextBatch(pc.utf8_lower(batch["text"][rows])))
            languages = batch["lang"][rows]
            language_ids = languages.dictionary_encode().indices.to_numpy()
            pair_ids = factorize_rows(language_ids[words.docs], words.ids)
            is_first = ~is_repeat_occurrence(pair_ids)
            yield pa.record_batch(
                {
                    "lang": languages.take(words.docs[is_first]),
                    "feature": words.vocabulary.take(words.ids[is_first]).cast(
                        languages.type
                    ),
                    "count": np.bincount(pair_ids),
                }
            )


def _count_ngrams(word_counts: DataFrame, max_length: int) -> DataFrame:
    """Count character n-grams in the space-padded distinct words, weighted by word count."""
    last_start = size("characters") - col("length") + 1
    return (
        word_counts.withColumn(
            "characters", split(concat(lit(" "), "feature", lit(" ")), "")
        )
        .withColumn("length", explode(sequence(lit(1), lit(max_length))))
        .withColumn(
            "start", explode(when(last_start > 0, sequence(lit(1), last_start)))
        )
        .withColumn("feature", concat_ws("", F.slice("characters", "start", "length")))
        .groupBy("lang", "length", "feature")
        .agg(F.sum("count").alias("count"))
    )


def _hash_ngrams(texts: TextBatch, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = hashes * _HASH_BASE + texts.points[starts + offset].astype(np.uint64)
    return hashes


def _check_model_size(languages: int, features: int) -> None:
    if languages * features > MAX_MODEL_SCORES:
        raise ValueError(
            f"a model of {languages} languages and {features} or more features is too large to"
            " send to the executors; raise min_frequency or merge languages"
        )
