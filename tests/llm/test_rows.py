from random import Random

import pytest

from ledgerline.llm.decontamination import decontaminate
from ledgerline.llm.rows import split_by_bloom_filter
from ledgerline.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize("words, most_suspects", [(1, 5001), (64, 300), (1 << 21, 102)])
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr("ledgerline.llm.rows.SIEVE_WORDS", words)
    docs_df = with_conflicting_columns(
        spark.range(-2500, 2501).selectExpr("nullif(id, 2500) AS doc_id")
    )
    splits = split_by_bloom_filter(
        docs_df, docs_df.filter("doc_id % 50 = 0 OR doc_id IS NULL")
    )
    unmatched_ids, candidate_ids = (
        collect_by_doc_id(df.selectExpr("doc_id", "doc_id AS id"), "id")
        for df in splits
    )
    assert all(df.dtypes == docs_df.dtypes for df in splits)
    assert (
        len(unmatched_ids + candidate_ids)
        == len({*unmatched_ids, *candidate_ids})
        == 5001
    )
    assert {None, *range(-2500, 2500, 50)} <= set(candidate_ids) and len(
        candidate_ids
    ) <= most_suspects


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.rows.SIEVE_WORDS", 1)
    texts = [generate_prose(Random(seed), 3) for seed in range(400)]
    deduped_df = drop_near_duplicates(make_documents_df(spark, texts + texts[:300]))
    clean_df = decontaminate(
        make_documents_df(spark, texts), make_documents_df(spark, texts[:300])
    )
    assert (
        collect_by_doc_id(deduped_df, "text") == texts
        and collect_by_doc_id(clean_df, "text") == texts[300:]
    )
