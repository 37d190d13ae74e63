"""Reports that run each corpus operator on a data directory and return one row per document.

Long outputs are replaced with digests so that runs can be compared cheaply. Call the operators
directly to get the full texts, spans and token ids.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    equal_null,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from ledgerline.llm import pii_patterns, secret_scan
from ledgerline.llm.byte_bpe import BytePairCodec
from ledgerline.llm.decontamination import find_contamination
from ledgerline.llm.expressions import split_on_whitespace
from ledgerline.llm.language_id import fit_language_model, identify_language
from ledgerline.llm.pii import find_pii, fit_pii_model
from ledgerline.llm.quality_classifier import fit_quality_model, score_quality
from ledgerline.llm.quality_rules import apply_quality_rules, fit_line_model
from ledgerline.llm.rows import with_struct_fields
from ledgerline.llm.simhash import near_duplicate_groups
from ledgerline.llm.substring_dedup import remove_repeated_passages
from ledgerline.llm.token_counts import count_tokens, read_sentencepiece_vocabulary

BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Flag the third of document ids held out from training. Null ids are never held out."""
    return equal_null(crc32(col("doc_id").cast("string")) % 3, lit(1))


def read_quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col("quality").alias("label"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = find_contamination(read_corpus_table(spark, data_dir), benchmark)
    return contamination.select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (size("hit_words") > 0).alias("contaminated"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length, repetition and content metrics, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir)
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(docs, fit_line_model(docs))
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "content_share"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the number of words, subword tokens and unknown words in each document."""
    vocabulary = read_sentencepiece_vocabulary(
        get_tokenizer_path(WORD_PIECES, tokenizer_dir)
    )
    token_counts = count_tokens(read_corpus_table(spark, data_dir), vocabulary)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and high-entropy strings in each document."""
    findings = secret_scan.find_secrets(read_corpus_table(spark, data_dir))
    return findings.select(
        "doc_id", *_summarize_spans("secrets", secret_scan.PATTERN_KINDS)
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec.from_rank_file(
        get_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir)
    )
    return with_struct_fields(
        read_corpus_table(spark, data_dir), codec.round_trip("text")
    ).select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII (addresses, numbers, names and identifiers) in each document."""
    findings = find_pii(read_corpus_table(spark, data_dir), fit_pii_model())
    return findings.select(
        "doc_id", *_summarize_spans("pii", pii_patterns.PATTERN_KINDS)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words substring deduplication removes, and a digest of those remaining."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    kept_digest = _digest(split_on_whitespace(col("kept_text")), separator=" ").alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_digest)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, fitting on the training split."""
    docs = read_corpus_table(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, read_quality_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def _summarize_spans(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count for each of `base_kinds`, a digest of their spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return [
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _digest(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        concat_ws(",", format_spans(col(spans_col))).alias("spans"),
    ]


def _count(values: Column | str) -> Column:
    return size(values).cast("long")


def _digest(strings: Column, separator: str = ",") -> Column:
    return sha2(concat_ws(separator, strings), 256)
