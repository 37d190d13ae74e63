"""All names, addresses and numbers in this module are synthetic test data."""

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import skip_chain
from ledgerline.llm.batches import TextBatch
from ledgerline.llm.pii import fit_pii_model, redact_pii
from ledgerline.llm.pii_entities import ENTITY_KINDS, find_spans
from ledgerline.llm.pii_examples import generate_examples
from ledgerline.llm.queries import personal_data_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    read_sample_texts,
    sha256,
    write_corpus,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model():
    return fit_pii_model()


def extract_entities(model, text):
    (spans,) = find_spans(TextBatch(pa.array([text])), model)
    return [text[start:end] for kind, start, end in spans if kind in ENTITY_KINDS]


def test_pattern_spans_match_reference_regex_search(spark, samples, tmp_path):
    rng = Random(1)
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "1.",
        "0255.",
        "256",
        "4111",
        "4111 ",
        "-",
        "+1 ",
        "(2)",
        " ",
    ]
    fragments += ["😀", "٣"]
    texts = [
        "".join(rng.choices(fragments, k=200)) for _ in range(500)
    ] + EDGE_CASE_TEXTS
    texts += read_sample_texts(samples)

    report_df = personal_data_findings(spark, write_corpus(tmp_path, texts))
    rows = collect_by_doc_id(report_df, *report_df.columns[1:])
    assert all(
        any(row[rule_index] for row in rows[:500]) for rule_index in range(len(RULES))
    )
    for text, (*counts, digest, spans) in zip(texts, rows, strict=True):
        expected = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in RULES
        ]
        assert (digest, spans) == (sha256(",".join(expected)), ",".join(expected))


def test_skip_edges_propagate_label_from_cued_mention_to_distant_mentions(model):
    filler = "the talks went on for a while. " * 200
    text = f"Varnel spoke. {filler}We met Dr. Ilsa Varnel in Oslo. {filler}Later, VARNEL left."
    assert extract_entities(model, text) == ["Varnel", "Ilsa Varnel", "VARNEL"]
    assert extract_entities(model, text.replace("Dr. ", "")) == []
    no_skip_model = model | {"edge": model["edge"] * [1, 0]}
    assert set(extract_entities(no_skip_model, text)) <= {"Ilsa Varnel"}


def test_common_sentence_starter_is_tagged_as_name_only_after_cue(model):
    text = "We met Dr. Ilsa Varnel there. So VARNEL left! Then Varnel came back."
    assert extract_entities(model, text) == ["Ilsa Varnel", "VARNEL", "Varnel"]
    assert extract_entities(model, "We met Mr. So there.") == ["So"]


def test_detects_repeated_identifier_without_hyphens(model):
    text = (
        "Her passport number is 512-44-9087, order 77812345. We filed 512449087 today."
    )
    assert extract_entities(model, text) == ["512-44-9087", "512449087"]


def test_labels_do_not_cross_document_or_sentence_boundaries(model):
    texts = [
        "Dear Tomas Brell, hello",
        "Brell is a town.",
        "What a name. Nobody knows it.",
    ]
    assert find_spans(TextBatch(pa.array(texts)), model) == [[("name", 5, 16)], [], []]


def test_high_precision_and_recall_on_held_out_texts(model):
    texts, true_spans = generate_examples(200, seed=1)
    pred_spans = find_spans(TextBatch(pa.array(texts)), model)
    true_positives = sum(
        len(set(pred) & set(true)) for pred, true in zip(pred_spans, true_spans)
    )
    assert (
        true_positives / sum(map(len, true_spans)) > 0.95
        and true_positives / sum(map(len, pred_spans)) > 0.95
    )


def test_very_long_runs_take_linear_time(model):
    texts = ["a" * 1_000_000 + " @", "1" * 1_000_000 + ".1.1.1", "Word " * 200_000]
    assert find_spans(TextBatch(pa.array(texts)), model) == [[], [], []]


def make_small_crf(edges):
    """Build a CRF with four nodes and three labels from (source, target, kind) edges."""
    edges = np.array(edges)
    weights = {
        "node": np.random.default_rng(0).normal(size=(3, 4)),
        "edge": np.array([0.8, 1.3]),
    }
    return skip_chain.Graph(np.arange(4)[None], edges[:, :2].T, edges[:, 2]), weights


def test_belief_propagation_on_tree_matches_exact_marginals():
    graph, weights = make_small_crf([(0, 1, 0), (2, 3, 0), (0, 2, 1)])
    labellings = np.array(list(product(range(3), repeat=4)))
    labels_agree = labellings[:, graph.ends[0]] == labellings[:, graph.ends[1]]
    unary_scores = weights["node"][labellings, range(4)].sum(axis=1)
    probs = np.exp(unary_scores + labels_agree @ weights["edge"][graph.kinds])
    probs /= probs.sum()

    node_marginals, edge_agreement = skip_chain.compute_marginals(graph, weights)
    assert np.allclose(
        node_marginals, [probs @ (labellings == label) for label in range(3)]
    )
    assert np.allclose(edge_agreement, probs @ labels_agree)


def test_loopy_belief_propagation_converges_to_known_fixed_point():
    """On a single cycle, a node's two incoming messages are the transfer matrix's leading eigenvectors."""
    graph, weights = make_small_crf([(0, 1, 0), (1, 2, 1), (2, 3, 0), (3, 0, 1)])
    transfer_matrices = [
        np.exp(weights["node"][:, [node]] + weights["edge"][kind] * np.eye(3))
        for node, kind in enumerate(graph.kinds)
    ]
    belief = np.linalg.matrix_power(
        np.linalg.multi_dot(transfer_matrices), 20
    ).diagonal()
    node_marginals, _ = skip_chain.compute_marginals(graph, weights)
    assert np.allclose(node_marginals[:, 0], belief / belief.sum(), atol=1e-3)


def test_model_learns_from_annotated_texts(spark):
    rows = [("sent to account Belmora today", [("name", 16, 23)])] * 30 + [
        (None, []),
        ("x", None),
    ]
    schema = "text string, pii array<struct<kind: string, start: int, end: int>>"
    trained_model = fit_pii_model(spark.createDataFrame(rows, schema), generated_docs=0)
    assert extract_entities(trained_model, "paid from account Tessaly") == ["Tessaly"]


def test_redaction_masks_overlapping_spans_once_and_preserves_clean_texts(spark, model):
    texts = [
        "Mr. Orlo, é 10.0.0.1@mail.example.com, +1 (202) 555-0100",
        "All clean.",
        "",
        None,
    ]
    redacted = collect_by_doc_id(
        redact_pii(make_documents_df(spark, texts), model), "text"
    )
    assert redacted == ["Mr. [NAME], é [EMAIL], [PHONE]", *texts[1:]]
