"""Tests for the corpus pipeline. The corrupted texts and personal data are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from ledgerline.llm.byte_bpe import BytePairCodec
from ledgerline.llm.queries import (
    BYTE_PAIR_RANKS,
    read_corpus_table,
    get_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    table,
    with_conflicting_columns,
    write_corpus,
)

CLEAN = [generate_prose(Random(seed), 8) for seed in range(40)]
JUNK = [generate_prose(Random(seed), 8).replace(" ", "### ") for seed in range(40, 60)]
ITEM, QUOTING, PRIVATE = (generate_prose(Random(seed), 4) for seed in range(60, 63))
DUPLICATES = [CLEAN[0], CLEAN[1].replace("\n", " \n")]
TEXTS = [*CLEAN, *JUNK, *DUPLICATES, f"{QUOTING}\n{ITEM}", f"{PRIVATE} a@b.example"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = [(doc_id, int(doc_id < len(CLEAN))) for doc_id in range(60)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(corpus_dir, TEXTS, labels=labels, benchmark=[(1, ITEM)])


def test_applies_all_stages_and_keeps_clean_documents(spark, folder, tmp_path, capsys):
    corpus_pipeline.main([folder, str(tmp_path)], spark)
    *stage_summaries, tokens_path = (
        line.split(": ")[1] for line in capsys.readouterr().out.splitlines()
    )
    assert stage_summaries == [
        "kept 44 of 64",
        "kept 42 of 44",
        "kept 41 of 42",
        *["kept 41 of 41"] * 2,
    ]

    codec = BytePairCodec.from_rank_file(get_tokenizer_path(BYTE_PAIR_RANKS))
    decoded = codec.decode("token_ids").cast("string")
    result = corpus_pipeline.run(spark, folder, str(tmp_path)).withColumn(
        "text", decoded
    )
    assert collect_by_doc_id(result, "text") == [*CLEAN, f"{PRIVATE} [EMAIL]"]
    assert set(result.inputFiles()) == set(spark.read.parquet(tokens_path).inputFiles())


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, folder, name):
    edge_case_rows = [(100 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    edge_case_rows += [
        (None, None),
        (None, QUOTING),
        (2, CLEAN[2]),
        (200, generate_prose(Random(99), 12_000)),
    ]
    docs = read_corpus_table(spark, folder).union(
        spark.createDataFrame(table("documents", edge_case_rows))
    )
    docs = with_conflicting_columns(docs)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert {*range(len(CLEAN)), 200} <= set(result.toArrow()["doc_id"].to_pylist())
    assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]


def test_redaction_updates_character_count(spark, folder):
    docs = make_documents_df(spark, ["to a@b.example", None]).selectExpr(
        "*", "14L AS n_chars"
    )
    assert collect_by_doc_id(
        corpus_pipeline.redact_personal_data(spark, docs, folder), "n_chars"
    ) == [10, None]


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
