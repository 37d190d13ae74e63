"""Contract tests for all operators: edge cases, column conflicts, empty input and query plans."""

from collections import Counter
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import col

from ledgerline.llm import expected, queries
from ledgerline.llm.byte_bpe import BytePairCodec
from ledgerline.llm.decontamination import decontaminate, find_contamination
from ledgerline.llm.language_id import fit_language_model, identify_language
from ledgerline.llm.pii import find_pii, fit_pii_model
from ledgerline.llm.quality_classifier import fit_quality_model, score_quality
from ledgerline.llm.quality_rules import apply_quality_rules, fit_line_model
from ledgerline.llm.secret_scan import find_secrets
from ledgerline.llm.simhash import near_duplicate_groups
from ledgerline.llm.substring_dedup import remove_repeated_passages
from ledgerline.llm.token_counts import count_tokens
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)


def benchmark_from(docs):
    return docs.selectExpr(
        "doc_id AS item_id", "left(text, 200) AS text", "words", "window"
    )


def labels_from(docs):
    return docs.withColumn("label", col("doc_id") % 2)


BYTE_CODEC = BytePairCodec({bytes([byte]): byte for byte in range(256)})
OPERATORS = {
    "contamination": lambda docs: find_contamination(docs, benchmark_from(docs)),
    "span_removal": lambda docs: decontaminate(
        docs, benchmark_from(docs), remove="spans"
    ),
    "quality_rules": lambda docs: apply_quality_rules(docs, fit_line_model(docs)),
    "token_counts": lambda docs: count_tokens(docs, ["one", "##x"]),
    "secrets": find_secrets,
    "byte_pairs": lambda docs: docs.withColumn(
        "bytes", BYTE_CODEC.decode(BYTE_CODEC.encode("text"))
    ),
    "pii": lambda docs: find_pii(docs, fit_pii_model(generated_docs=20)),
    "language": lambda docs: identify_language(docs, fit_language_model(docs)),
    "repeats": remove_repeated_passages,
    "simhash": near_duplicate_groups,
    "classifier": lambda docs: score_quality(
        docs, fit_quality_model(docs, labels_from(docs))
    ),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (doc_id, text, ("en", None)[doc_id % 2])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, generate_prose(Random(1), 5), "en")] * 2 + [
        (50, "same id, other text", "de")
    ]
    rows += [
        (None, "no id", "en"),
        (None, None, None),
        (-(2**63), generate_prose(Random(2), 12_000), "en"),
    ]
    invalid_utf8 = spark.sql("SELECT 60L, cast(unhex('61FF2062') AS string), 'en'")
    return with_conflicting_columns(
        spark.createDataFrame(table("documents", rows)).union(invalid_utf8)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_preserves_other_columns(odd_docs, name):
    result = OPERATORS[name](odd_docs).drop("text", "lang").toArrow()
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    input_ids = odd_docs.select("doc_id").toArrow()["doc_id"]
    assert Counter(result["doc_id"].to_pylist()) == Counter(input_ids.to_pylist())
    value_columns = [
        column for column in result.column_names if not column.endswith("_id")
    ]
    assert all(result[column].null_count == 0 for column in value_columns)
    passthrough_columns = [
        column for column in value_columns if result[column][0].as_py() == "mine"
    ]
    assert len(passthrough_columns) >= len(CONFLICTING_COLUMNS) - 3 or name == "simhash"


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(odd_docs, name):
    assert OPERATORS[name](odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, expected.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_passage_removal, expected.REPEATED_PASSAGE_REMOVAL_SQL),
    ],
    ids=["contamination", "repeats"],
)
def test_report_matches_reference_sql(spark, samples, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{samples}/sf0.01/{name}.parquet").create_view(name)
    report = query(spark, samples / "sf0.01").toArrow().sort_by("doc_id")
    expected_report = connection.sql(statement).to_arrow_table().sort_by("doc_id")
    assert report.to_pylist() == expected_report.to_pylist()


def get_query_plan(query, spark, samples, capsys) -> str:
    query(spark, samples / "sf0.001").explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.secret_findings]
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, samples, capsys, query):
    plan = get_query_plan(query, spark, samples, capsys)
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rule_verdicts,
        queries.word_piece_counts,
        queries.secret_findings,
        queries.byte_pair_round_trip,
        queries.personal_data_findings,
        queries.language_predictions,
        queries.quality_scores,
    ],
)
def test_plan_scans_text_once_without_shuffle(spark, samples, capsys, query):
    plan = get_query_plan(query, spark, samples, capsys)
    assert "Exchange" not in plan and plan.count("compute_batch(") <= 1
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
