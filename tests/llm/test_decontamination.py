import re
from random import Random

import pytest

from ledgerline.llm.decontamination import (
    build_benchmark_ngrams,
    decontaminate,
    find_contamination,
    probe_hash_set,
)
from ledgerline.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    sha256,
    table,
    write_corpus,
)

QUESTION = "What is the capital of the small country north of Spain?"


def normalise_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(text, items):
    words = normalise_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = normalise_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        len(sorted_ids),
        sha256(",".join(sorted_ids)),
        bool(hit_positions),
    )


def make_benchmark_df(spark, *items):
    return spark.createDataFrame(table("benchmark", list(enumerate(items))))


@pytest.mark.parametrize(
    "short_items", [[], [(20, "B a, a-B b"), (21, "Straße ÉCOLE"), (None, "one")]]
)
def test_report_matches_brute_force_scan(spark, tmp_path, short_items):
    rng = Random(1)

    def generate_ab_text(num_words):
        return "".join(
            rng.choice("abAB") + rng.choice(" ,\n_") for _ in range(num_words)
        )

    items = [(item_id, generate_ab_text(rng.randint(10, 25))) for item_id in range(12)]
    items += [
        items[0],
        (30, None),
        (31, "?!"),
        (9, QUESTION),
        (100, QUESTION),
        *short_items,
    ]
    texts = [generate_ab_text(rng.randrange(80)) for _ in range(60)] + EDGE_CASE_TEXTS
    texts += [QUESTION.upper(), "straße école", generate_ab_text(30_000)]

    report = benchmark_contamination(
        spark, write_corpus(tmp_path, texts, benchmark=items)
    )
    assert collect_by_doc_id(report, *report.columns[1:]) == [
        brute_force(text, items) for text in texts
    ]


def test_removes_contaminated_documents_or_spans(spark):
    texts = [f"** Quiz: {QUESTION} Andorra.", QUESTION, "What is the capital?", None]
    docs = make_documents_df(spark, texts)
    benchmark = make_benchmark_df(spark, QUESTION)
    assert collect_by_doc_id(decontaminate(docs, benchmark), "text") == texts[2:]
    cleaned_docs = decontaminate(docs, benchmark, remove="spans")
    assert collect_by_doc_id(cleaned_docs, "text") == [
        "** Quiz: Andorra.",
        "",
        *texts[2:],
    ]
    with pytest.raises(ValueError, match="lines"):
        decontaminate(docs, benchmark, remove="lines")


def test_finds_same_hits_when_benchmark_exceeds_broadcast_limit(any_scale):
    docs = make_documents_df(any_scale, [f"So {QUESTION}", "Nothing here"])
    result = find_contamination(
        docs, make_benchmark_df(any_scale, QUESTION), max_broadcast_bytes=0
    )
    assert collect_by_doc_id(result, "hit_words", "item_ids") == [
        (list(range(1, 12)), [0]),
        ([], []),
    ]


def test_single_word_item_does_not_make_common_words_candidates(spark):
    docs = make_documents_df(spark, ["what is this " * 500, f"Andorra? {QUESTION}"])
    hits = probe_hash_set(
        docs, build_benchmark_ngrams(make_benchmark_df(spark, QUESTION, "Andorra"))
    )
    assert sorted((row.doc_id, row.start) for row in hits.collect()) == [
        (1, 0),
        (1, 1),
        (1, 2),
    ]


def test_decontaminate_does_not_require_item_ids(spark):
    docs = make_documents_df(spark, [QUESTION, "Clean"])
    items = make_benchmark_df(spark, *[QUESTION] * 1000)
    assert collect_by_doc_id(decontaminate(docs, items.select("text")), "text") == [
        "Clean"
    ]


def test_empty_benchmark_removes_no_documents(spark):
    assert (
        decontaminate(
            make_documents_df(spark, [QUESTION]), make_benchmark_df(spark)
        ).count()
        == 1
    )
