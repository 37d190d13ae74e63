import math
import zlib
from collections import Counter
from random import Random

import pytest

from ledgerline.llm.language_id import fit_language_model, identify_language
from ledgerline.llm.queries import language_predictions, read_corpus_table
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    table,
    write_corpus,
)


def extract_ngrams(word, length):
    starts = range(len(word) + 3 - length)
    return (
        [f" {word} "[start : start + length] for start in starts] if length else [word]
    )


def brute_force(words_by_lang, text, min_frequency):
    """Compute the reference backoff prediction word by word. N-gram length 0 means whole words."""
    frequencies = {}
    for (lang, words), length in (
        (pair, n) for pair in words_by_lang.items() for n in range(5)
    ):
        counts = Counter(
            ngram for word in words for ngram in extract_ngrams(word, length)
        )
        for ngram, count in counts.items():
            if count / counts.total() >= min_frequency:
                frequencies.setdefault((length, ngram), {})[lang] = (
                    count / counts.total()
                )
    totals = dict.fromkeys(words_by_lang, 0.0)
    for word in text.split():
        backoff_levels = (
            [
                frequencies[n, g]
                for g in extract_ngrams(word, n)
                if (n, g) in frequencies
            ]
            for n in (0, 4, 3, 2, 1)
        )
        features = next(filter(None, backoff_levels), [])
        for lang in totals:
            scores = [
                math.log(feature.get(lang, min_frequency / 10)) for feature in features
            ]
            totals[lang] += sum(scores) / max(len(scores), 1)
    odds = {
        lang: math.exp(total / len(text.split()) ** 0.5)
        for lang, total in totals.items()
    }
    return max(odds, key=odds.get), pytest.approx(
        max(odds.values()) / sum(odds.values()), 1e-4
    )


def test_scores_match_reference_backoff(spark):
    rng = Random(1)
    words_by_lang = {
        "aa": generate_words(rng, 400, "ka lo mi é"),
        "bb": generate_words(rng, 300, "ka nu pe s"),
    }
    rows = [(0, " ".join(words).upper(), lang) for lang, words in words_by_lang.items()]
    rows.append((1, "zz", None))
    model = fit_language_model(
        spark.createDataFrame(table("documents", rows)), min_frequency=0.004
    )
    texts = [
        " ".join(generate_words(rng, 3, "ka lo nu é s z k")) for _ in range(100)
    ] + ["zz"]
    predictions = collect_by_doc_id(
        identify_language(make_documents_df(spark, texts), model), "lang_pred", "score"
    )
    assert predictions == [brute_force(words_by_lang, text, 0.004) for text in texts]


def test_identifies_language_of_held_out_documents(spark, samples):
    data_dir = samples / "sf0.01"
    predictions = language_predictions(spark, data_dir).filter("held_out")
    rows = collect_by_doc_id(
        predictions.join(read_corpus_table(spark, data_dir), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert len(rows) > 300 and sum(
        lang == lang_pred for lang, lang_pred in rows
    ) > 0.99 * len(rows)


def test_held_out_languages_are_not_learned_and_texts_without_letters_are_undetermined(
    spark, tmp_path
):
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(24)]
    rows = [
        (n, *(("yyy", "hidden") if held_out[n] else ("xxx", "seen"))) for n in range(20)
    ]
    rows += [(20 + n, text, "seen") for n, text in enumerate([None, "", "12 !", "́"])]
    report = language_predictions(spark, write_corpus(tmp_path, documents=rows))
    expected = [("seen", 1.0)] * 20 + [("und", 0.0)] * 4
    assert (
        collect_by_doc_id(report, "lang_pred", "score") == expected
        and collect_by_doc_id(report, "held_out") == held_out
    )


def test_model_without_languages_predicts_undetermined(spark):
    docs = spark.createDataFrame(table("documents", [(1, "some words", None)]))
    assert collect_by_doc_id(
        identify_language(docs, fit_language_model(docs)), "lang_pred"
    ) == ["und"]


def test_rejects_model_exceeding_size_limit(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.language_id.MAX_MODEL_SCORES", 10)
    with pytest.raises(ValueError, match="min_frequency"):
        fit_language_model(
            spark.createDataFrame(table("documents", [(1, "some words", "en")]))
        )
