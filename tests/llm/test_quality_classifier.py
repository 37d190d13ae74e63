import zlib
from random import Random

import numpy as np
import pytest

from ledgerline.llm import gated_attention
from ledgerline.llm.quality_classifier import fit_quality_model, score_quality
from ledgerline.llm.queries import quality_scores, read_corpus_table
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    generate_prose,
    write_corpus,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_predicts_held_out_labels(spark, samples):
    data_dir = samples / "sf0.01"
    scored_df = quality_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    rows = collect_by_doc_id(labelled_df, "quality", "predicted")
    for label in (0, 1):
        predictions = [predicted for quality, predicted in rows if quality == label]
        assert predictions.count(label) > 0.9 * len(predictions)


def test_attention_locates_corrupted_passage_using_only_document_labels(spark):
    rng, texts, corrupt_indices = Random(1), [], []
    for doc_id in range(240):
        passages = [generate_words(rng, 64) for _ in range(8)]
        corrupt_indices.append(rng.randrange(8) if doc_id % 2 else None)
        if doc_id % 2:
            # Deliberately corrupted synthetic text.
            passages[corrupt_indices[-1]] = [
                f"{word}$$" for word in generate_words(rng, 64)
            ]
        texts.append(" ".join(sum(passages, [])))
    docs_df = make_documents_df(spark, texts)
    model = fit_quality_model(
        docs_df, make_labels_df(spark, [(n, 1 - n % 2) for n in range(200)])
    )

    scored_rows = collect_by_doc_id(score_quality(docs_df, model), "score", "attention")
    for corrupt_index, (score, attention) in zip(
        corrupt_indices[200:], scored_rows[200:]
    ):
        assert (score >= 0.5) == (corrupt_index is None) and sum(
            attention
        ) == pytest.approx(1)
        assert corrupt_index is None or attention[corrupt_index] > 0.5


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    texts = [
        generate_prose(Random(n), 3).upper() if n % 2 else generate_prose(Random(n), 3)
        for n in range(30)
    ]
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(30)]

    def compute_scores(held_out_label):
        labels = [(n, held_out_label if held_out[n] else 1 - n % 2) for n in range(30)]
        data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), texts, labels=labels)
        return collect_by_doc_id(quality_scores(spark, data_dir), "held_out", "score")

    assert (baseline := compute_scores(0)) == compute_scores(1) and [
        flag for flag, _ in baseline
    ] == held_out


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs_df = make_documents_df(spark, ["Some text.", None, ""])
    invalid_df = make_labels_df(
        spark, [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (99, 1)]
    )
    assert (
        collect_by_doc_id(
            score_quality(docs_df, fit_quality_model(docs_df, invalid_df)), "score"
        )
        == [0.5] * 3
    )


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 4))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    initial_weights = gated_attention.initialize_weights(4)
    weights = {
        name: 0.5 * rng.normal(size=values.shape)
        for name, values in initial_weights.items()
    }

    def loss(overrides):
        probs = gated_attention.ForwardPass(
            weights | overrides, instances, bag_sizes
        ).chance
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    gradients = gated_attention.ForwardPass(weights, instances, bag_sizes).gradient(
        labels
    )
    for name, gradient in gradients.items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)
