"""All passwords, keys and tokens in this module are synthetic test data."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from ledgerline.llm.queries import secret_findings
from ledgerline.llm.secret_scan import CHARACTER_CLASSES, find_secrets, peak_entropy
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    read_sample_texts,
    sha256,
    write_corpus,
)

KEY = "q7Zp3xVb9LmT2cKw8RfYh4NdJ6sGu1Ae"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def find_pattern_spans(text):
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def find_high_entropy_strings(spark, texts, **options):
    spans_per_doc = collect_by_doc_id(
        find_secrets(make_documents_df(spark, texts), **options), "secrets"
    )
    return [
        [
            text[span["start"] : span["end"]]
            for span in spans
            if span["kind"] == "entropy"
        ]
        for text, spans in zip(texts, spans_per_doc)
    ]


def test_pattern_spans_match_reference_regex_search(spark, samples, tmp_path):
    rng = Random(1)
    fragments = [
        "Token",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += ["0123ABCD9", "0f" * 7]
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += [
        "token:token: abcdefgh",
        f"é secret='{'a1' * 12}' " * 3000,
        *read_sample_texts(samples),
    ]

    report_df = secret_findings(spark, write_corpus(tmp_path, texts))
    rows = collect_by_doc_id(report_df, *report_df.columns[1:])
    for text, (*counts, digest, spans) in zip(texts, rows, strict=True):
        expected = find_pattern_spans(text)
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind, *_ in RULES
        ]
        assert digest == sha256(",".join(expected))
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", spans) == expected


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=["hex", "upper_case", "base64"]
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng, window_size = Random(2), characters.window
    alphabets = (rng.sample(characters.alphabet, rng.randint(1, 22)) for _ in range(40))
    lengths = (window_size, window_size + 1, window_size + 200)
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice(lengths))) for alphabet in alphabets
    ]
    peaks_df = make_documents_df(spark, texts).withColumn(
        "peak", peak_entropy(col("text"), characters)
    )
    windows_per_doc = (
        [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for text in texts
    )
    expected = [max(map(entropy, windows)) for windows in windows_per_doc]
    assert collect_by_doc_id(peaks_df, "peak") == pytest.approx(expected, abs=1e-9)


def test_detects_key_embedded_in_low_entropy_string(spark):
    padded_key = "a" * 200 + KEY + "a" * 200
    upper_hex = "9F86D081884C7D659A2FEAA0C55AD015"
    assert entropy(padded_key) < 1
    texts = [f"😀 use {KEY}.", padded_key, f"id {upper_hex}", "a1" * 30 + "a"]
    assert find_high_entropy_strings(spark, texts) == [
        [KEY],
        [padded_key],
        [upper_hex],
        [],
    ]


def test_allow_list_suppresses_entropy_false_positives_but_not_pattern_matches(spark):
    non_secrets = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/v2/quick-brown-fox_jumps/lazy-2019",
        f"sha512-{KEY}",
        f"{KEY}EXAMPLE",
    ]
    assert (
        find_high_entropy_strings(
            spark, [*non_secrets, "3f2b8c1e-9d47-4a65-b0c3-7e5f1a2d8b96"]
        )
        == [[]] * 5
    )
    assert find_high_entropy_strings(spark, non_secrets, allow_list=[]) == [
        [text] for text in non_secrets
    ]
    findings_df = find_secrets(
        make_documents_df(spark, [f"token={KEY}"]), allow_list=["."]
    )
    assert collect_by_doc_id(findings_df, "secrets") == [
        [{"kind": "assign", "start": 0, "end": 38}]
    ]


def test_plain_prose_has_no_secrets(spark, samples):
    texts = [
        text
        for text in read_sample_texts(samples, "sf0.01")
        if not find_pattern_spans(text)
    ]
    assert not any(find_high_entropy_strings(spark, texts))
