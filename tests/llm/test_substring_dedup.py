from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm.queries import repeated_passage_removal
from ledgerline.llm.substring_dedup import remove_repeated_passages
from ledgerline.llm.suffix_trees import (
    prefix_lengths,
    iter_window_runs_by_length,
    rebatch_by_prefix,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    sha256,
    table,
    words_of,
    write_corpus,
)


def brute_force_dedup(texts, window_size):
    """Yield each document's words, excluding those in any n-gram that repeats in the corpus."""
    tokenized_docs = [words_of(text) for text in texts]
    ngrams_per_doc = [
        list(zip(*(words[offset:] for offset in range(window_size))))
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized_docs, ngrams_per_doc):
        repeated_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window_size)
        }
        yield [word for i, word in enumerate(words) if i not in repeated_positions]


def test_report_matches_brute_force_dedup(spark, tmp_path):
    rng = Random(1)

    def make_text(n_words):
        return " ".join(generate_words(rng, n_words))

    shared = {size: make_text(size) for size in (12, 34, 35, 36, 90)}
    texts = [
        f"{make_text(n)} {passage}\n{make_text(40 - n)}"
        for passage in shared.values()
        for n in (0, 9, 40)
    ]
    texts += [
        f"{make_text(30)} {shared[size]} {make_text(30)}"
        for size in (12, 90)
        for _ in range(150)
    ]
    repeated = make_text(40)
    texts += [
        f"{repeated} x {repeated}",
        "ha " * 36,
        "ho " * 35,
        make_text(60_000) + " " + repeated,
        *EDGE_CASE_TEXTS,
    ]

    report_df = repeated_passage_removal(spark, write_corpus(tmp_path, texts))
    assert collect_by_doc_id(report_df, *report_df.columns[1:]) == [
        (
            len(words_of(text)),
            len(words_of(text)) - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for text, kept_words in zip(texts, brute_force_dedup(texts, 35))
    ]


@pytest.mark.parametrize(
    "window, group, listed", [(1, 3, 99), (9, 2, 9999), (12, 40, 9999), (12, 2, 30)]
)
def test_result_is_independent_of_suffix_partitioning(
    spark, monkeypatch, window, group, listed
):
    monkeypatch.setattr("ledgerline.llm.substring_dedup.MAX_CROWDED_PREFIXES", listed)
    rng = Random(window)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(50))) for _ in range(80)] + [
        "c d d"
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts), window, max_group_suffixes=group
    )
    assert list(map(words_of, collect_by_doc_id(deduped_df, "kept_text"))) == list(
        brute_force_dedup(texts, window)
    )


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "Title\n\na b c d e\tend."),
        (2, "x a b c d e"),
        *[(3, "same row twice")] * 2,
    ]
    deduped_df = remove_repeated_passages(
        spark.createDataFrame(table("documents", rows)), window=3
    )
    assert collect_by_doc_id(deduped_df, "repeats", "kept_text") == [
        ([{"start": 1, "end": 6}], "Title\n\nend."),
        ([{"start": 1, "end": 6}], "x "),
        *[([{"start": 0, "end": 3}], "")] * 2,
    ]


def test_longer_prefixes_split_group_skewed_by_common_phrase():
    rng = Random(2)
    phrase = generate_words(rng, 20)
    contexts = ((generate_words(rng, 40), generate_words(rng, 40)) for _ in range(300))
    texts = pa.array(" ".join(before + phrase + after) for before, after in contexts)
    hot_prefixes = np.zeros(0, np.int64)
    max_group_sizes = []
    for level in range(len(prefix_lengths(35))):
        window_runs = list(iter_window_runs_by_length(texts, 35, hot_prefixes))[level]
        prefixes, group_sizes = np.unique(window_runs.prefix, return_counts=True)
        hot_prefixes = np.union1d(hot_prefixes, prefixes[group_sizes > 20])
        max_group_sizes.append(group_sizes.max())
    assert max_group_sizes[0] > 200 and max_group_sizes[-1] <= 20


@pytest.mark.parametrize("rows", [1, 3, 100])
def test_prefix_is_never_split_across_batches(rows):
    prefixes = [1, 1, 1, 1, 1, 2, 3, 3, 4, 4, 4, 5]
    batches = pa.table({"prefix": prefixes}).to_batches(4)
    rebatched = [
        batch["prefix"].to_pylist() for batch in rebatch_by_prefix(iter(batches), rows)
    ]
    assert (
        sum(rebatched, []) == prefixes
        and sum(len(set(batch)) for batch in rebatched) == 5
    )
