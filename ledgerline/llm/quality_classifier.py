"""Document quality scoring with attention-based multiple-instance learning.

Labels apply to whole documents and do not identify low-quality passages. Each document is therefore
treated as a bag of passages, and `gated_attention` learns how to weight them. The model is trained
on a bounded sample; scoring covers every passage of every document in one scan without a shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, size

from ledgerline.llm import gated_attention
from ledgerline.llm.batches import (
    TextBatch,
    is_run_start,
    make_list_array,
    factorize_rows,
    sizes_to_offsets,
    map_text_batches,
    expand_ranges,
    is_repeat_occurrence,
    make_struct_array,
)
from ledgerline.llm.learning import Weights
from ledgerline.llm.rows import bounded_sample, with_struct_fields

PASSAGE_WORDS = 64

# Passage features are the fraction of characters in each of these classes, five length and
# repetition metrics, and a hashed bag of words.
_CHARACTER_CLASSES = (
    r"\p{Lu}",
    r"[\p{Ll}\p{Lo}]",
    r"\p{N}",
    r"[.。]",
    r"[,;:、]",
    r"[!?]",
    r"[\p{S}#*%&@_/\\]",
    r"[^\p{L}\p{M}\s.,]",
    r"\n",
)
_WORD_BUCKETS = 32
_N_FEATURES = len(_CHARACTER_CLASSES) + 5 + _WORD_BUCKETS
_MIN_FEATURE_SCALE = 0.02


class QualityModel(NamedTuple):
    """Network weights, feature standardisation parameters and maximum passage length in words."""

    weights: Weights
    mean: np.ndarray
    spread: np.ndarray
    passage_words: int


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    max_train_docs: int = 4000,
    max_train_passages: int = 200,
) -> QualityModel:
    """Train on at most `max_train_docs` documents that have a `label` of 0 or 1.

    `labels` must have `doc_id` and `label` columns. Non-binary labels, null ids and ids with
    conflicting labels are ignored, as are sampled documents with more than `max_train_passages`
    passages. Documents are deduplicated by id. Without training data, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg("label").cast("float").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    sampled_labels = broadcast(bounded_sample(valid_labels, max_train_docs))

    def featurize_batch(texts: pa.Array) -> pa.Array:
        features, bag_sizes = _extract_passage_features(TextBatch(texts), passage_words)
        return make_list_array(
            features.astype(np.float32).ravel(), bag_sizes * _N_FEATURES
        )

    bags = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            "label",
            map_text_batches("text", featurize_batch, "array<float>").alias("features"),
        )
        .filter(size("features") <= max_train_passages * _N_FEATURES)
        .toArrow()
        .sort_by("doc_id")
    )
    if not bags.num_rows:
        initial_weights = gated_attention.initialize_weights(_N_FEATURES)
        return QualityModel(
            initial_weights, np.zeros(_N_FEATURES), np.ones(_N_FEATURES), passage_words
        )

    passage_features = (
        pc.list_flatten(bags["features"]).to_numpy().reshape(-1, _N_FEATURES)
    )
    bag_sizes = pc.list_value_length(bags["features"]).to_numpy() // _N_FEATURES
    mean = passage_features.mean(axis=0)
    scale = np.maximum(passage_features.std(axis=0), _MIN_FEATURE_SCALE)
    # The word buckets are mostly noise, so scale them to the combined weight of a single feature.
    scale[-_WORD_BUCKETS:] *= _WORD_BUCKETS**0.5
    weights = gated_attention.fit(
        (passage_features - mean) / scale, bag_sizes, bags["label"].to_numpy()
    )
    return QualityModel(weights, mean, scale, passage_words)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (the probability of label 1) and `attention` (the weight of each passage).

    The score depends only on the text, so identical texts get the same score. A null or empty text
    is treated as a single empty passage.
    """
    return with_struct_fields(docs, _predict_quality(model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    return docs.filter(_predict_quality(model)["score"] >= min_score)


def _predict_quality(model: QualityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        features, bag_sizes = _extract_passage_features(
            TextBatch(texts), model.passage_words
        )
        scaled_features = (features - model.mean) / model.spread
        result = gated_attention.ForwardPass(model.weights, scaled_features, bag_sizes)
        # Round to remove floating-point noise that depends on how the rows were batched.
        return make_struct_array(
            score=result.chance.round(12),
            attention=make_list_array(result.attention, bag_sizes),
        )

    return map_text_batches(
        "text", score_batch, "score double, attention array<double>"
    )


def _extract_passage_features(
    batch: TextBatch, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages; return per-passage features and per-text counts."""
    words = batch.tokens()
    bag_sizes = np.maximum(-(-words.per_text // passage_words), 1)
    doc_indices, positions = expand_ranges(bag_sizes)
    first_words = (
        sizes_to_offsets(words.per_text)[doc_indices]
        + positions * words.per_text[doc_indices] // bag_sizes[doc_indices]
    )
    n_words = np.diff(first_words, append=len(words))
    passage_ids = np.repeat(np.arange(len(doc_indices)), n_words)
    starts = batch.bounds[doc_indices]
    starts[positions > 0] = words.starts[first_words[positions > 0]]
    ends = np.minimum(
        np.append(starts[1:], len(batch.points)), batch.bounds[doc_indices + 1] - 1
    )

    def mean_per_passage(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, values, len(doc_indices)) / np.maximum(
            n_words, 1
        )

    char_counts = np.array(
        [batch.count(pattern, starts, ends) for pattern in _CHARACTER_CLASSES]
    )
    metrics = [
        n_words / passage_words,
        np.log1p(mean_per_passage(words.ends - words.starts)),
        mean_per_passage(is_repeat_occurrence(factorize_rows(passage_ids, words.ids))),
        mean_per_passage(~is_run_start(passage_ids, words.ids)),
        mean_per_passage(words.in_repeated_window(3)),
    ]
    lowercase_vocab = (
        pc.utf8_lower(words.vocabulary).cast(pa.large_binary()).to_pylist()
    )
    buckets = (
        np.fromiter(map(xxhash.xxh32_intdigest, lowercase_vocab), np.int64)
        % _WORD_BUCKETS
    )
    flat_indices = passage_ids * _WORD_BUCKETS + buckets[words.ids]
    bucket_counts = np.bincount(
        flat_indices, minlength=len(doc_indices) * _WORD_BUCKETS
    )
    bags_of_words = bucket_counts.reshape(-1, _WORD_BUCKETS).T / np.maximum(n_words, 1)
    feature_blocks = [
        np.sqrt(char_counts / np.maximum(ends - starts, 1)),
        metrics,
        np.sqrt(bags_of_words),
    ]
    return np.vstack(feature_blocks).T, bag_sizes
