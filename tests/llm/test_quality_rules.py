from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from ledgerline.llm import linear_chain
from ledgerline.llm.quality_rules import (
    PRIOR_MODEL,
    apply_quality_rules,
    fit_line_model,
)
from ledgerline.llm.queries import quality_rule_verdicts, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    read_sample_texts,
    words_of,
    write_corpus,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_brute_force(spark, samples, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\na b c\n \n \n<#>",
        generate_prose(Random(1), 15_000),
    ]
    texts += read_sample_texts(samples)
    report_df = quality_rule_verdicts(spark, write_corpus(tmp_path, texts)).cache()
    assert collect_by_doc_id(report_df, *METRIC_COLUMNS) == [
        brute_force(text) for text in texts
    ]
    assert report_df.filter("base_failed AND kept").isEmpty()


def test_strips_boilerplate_lines_and_rejects_high_boilerplate_ratio(spark, samples):
    model = fit_line_model(read_corpus_table(spark, samples / "sf0.01"))
    body = generate_prose(Random(2), 6)
    menu = "\n".join(f"Shop {n} | Deals {n} | Help {n} | Cart {n}" for n in range(10))
    with_header_footer = (
        f"Home | News | About\n\n{body}\nCopyright 2020. All rights reserved."
    )
    texts = [with_header_footer, f"{menu}\n{body}"]
    result_df = apply_quality_rules(make_documents_df(spark, texts), model)
    assert collect_by_doc_id(
        result_df, "boilerplate_lines", "content", "base_failed", "kept"
    ) == [
        ([0, 8], f"\n{body}", False, True),
        (list(range(10)), body, False, False),
    ]


def test_rule_results_agree_with_unseen_labels(spark, samples):
    data_dir = samples / "sf0.01"
    result_df = quality_rule_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_df = result_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    confusion = Counter(collect_by_doc_id(labelled_df, "quality", "kept"))
    assert (
        confusion[1, True] > 100 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_label_sequence(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=seed % 8)
    transition = rng.normal(size=(2, 2))

    def score_sequence(labels):
        return scores @ labels + sum(transition[pair] for pair in pairwise(labels))

    best_sequence = max(product((0, 1), repeat=len(scores)), key=score_sequence)
    assert (
        tuple(linear_chain.viterbi(scores.tolist(), transition.tolist()))
        == best_sequence
    )


def test_fit_learns_transitions_from_partially_labelled_sequence():
    rng = np.random.default_rng(0)
    true_labels = np.repeat(rng.integers(2, size=100), 10)
    features = (2 * true_labels - 1 + rng.normal(size=len(true_labels)))[:, None]
    labels = np.where(
        rng.random(len(true_labels)) < 0.5, true_labels, linear_chain.UNLABELLED
    )
    zero_prior = {"emission": np.zeros(1), "transition": np.zeros((2, 2))}
    model = linear_chain.fit(features, labels, np.array([len(true_labels)]), zero_prior)
    scores = features @ model["emission"]
    decoded = linear_chain.viterbi(scores.tolist(), model["transition"].tolist())
    assert (
        np.mean(decoded == true_labels)
        > 0.94
        > 0.87
        > np.mean((features[:, 0] > 0) == true_labels)
    )


def test_model_falls_back_to_prior_without_training_lines(spark):
    model = fit_line_model(make_documents_df(spark, [None, " "]))
    assert all(np.allclose(model[name], PRIOR_MODEL[name]) for name in PRIOR_MODEL)
