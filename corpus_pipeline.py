"""Prepare a training corpus: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes a Spark session, the output of the previous stage, and the data directory with the
`labels` and `benchmark` tables. All stages except the last preserve their input columns, regardless
of column names or nulls. No stage truncates long text, and every stage accepts empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from ledgerline.llm.byte_bpe import BytePairCodec
from ledgerline.llm.decontamination import decontaminate
from ledgerline.llm.pii import fit_pii_model, redact_pii
from ledgerline.llm.quality_classifier import drop_low_quality, fit_quality_model
from ledgerline.llm.queries import (
    BYTE_PAIR_RANKS,
    read_quality_training_labels,
    read_corpus_table,
    get_tokenizer_path,
)
from ledgerline.llm.simhash import drop_near_duplicates
from ledgerline.llm.staging import list_completed_stages, run_stages
from ledgerline.session import build_session
from ledgerline.sources.store import open_output_store

OUTPUT = "training_corpus"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality.

    Null text is scored as empty. If there are no training labels, all rows are kept.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_quality_training_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest ID in each group.

    Exact matches, near duplicates, repeated rows and texts with no words all count as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null or empty text never matches."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute `n_chars`. All rows are kept, and null text stays null."""
    redacted = redact_pii(docs, fit_pii_model())
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null text produces no tokens."""
    codec = BytePairCodec.from_rank_file(get_tokenizer_path(BYTE_PAIR_RANKS))
    encoded = docs.withColumn("token_ids", codec.encode("text")).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output as Parquet.

    With `out_dir`, an interrupted run resumes after its last completed stage. Otherwise, output is
    written to a new directory under `spark.checkpoint.dir`.
    """
    return run_stages(STAGES, sf_dir, open_output_store(spark, out_dir, OUTPUT))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline and print per-stage row counts and the token output paths."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "out_dir", help="where the stages write, and a stopped run goes on"
    )
    args = parser.parse_args(argv)
    store = open_output_store(spark or build_session(), args.out_dir, OUTPUT)
    run_stages(STAGES, args.data_dir, store)
    for stage in list_completed_stages(store):
        print("{stage}: kept {rows_out} of {rows_in}".format_map(stage))
    print("tokens:", *store.paths(STAGES[-1][0]))


if __name__ == "__main__":
    main()
