"""Detect and redact personally identifiable information (PII) in a single scan with no shuffle.

`pii_patterns` detects fixed-format PII. `pii_entities` adds names and identifiers with a
skip-chain conditional random field, which labels all mentions in a document consistently.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, length

from ledgerline.llm.batches import (
    TextBatch,
    make_list_array,
    map_text_batches,
    sanitize_text,
)
from ledgerline.llm.learning import Weights
from ledgerline.llm.pii_entities import find_spans, fit_entity_model
from ledgerline.llm.pii_examples import generate_examples
from ledgerline.llm.pii_patterns import Span
from ledgerline.llm.rows import bounded_sample

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


def fit_pii_model(
    annotated: DataFrame | None = None,
    generated_docs: int = 400,
    max_train_docs: int = 2000,
    max_train_chars: int = 10_000,
) -> Weights:
    """Train the tagger on synthetic texts and, optionally, a sample of `annotated` documents.

    `annotated` must have `text` and `pii` in the format returned by `find_pii`. At most
    `max_train_docs` rows are sampled. Rows with a null in either column, empty text or more than
    `max_train_chars` characters are excluded.
    """
    texts, spans = generate_examples(generated_docs)
    if annotated is not None:
        sanitized = annotated.select(sanitize_text("text").alias("text"), "pii")
        is_eligible = length("text").between(1, max_train_chars) & isnotnull("pii")
        for text, annotations in bounded_sample(
            sanitized, max_train_docs, is_eligible
        ).collect():
            texts.append(text)
            spans.append(
                [Span(span.kind, span.start, span.end) for span in annotations]
            )
    return fit_entity_model(texts, spans)


def find_pii(docs: DataFrame, model: Weights) -> DataFrame:
    """Add `pii`, an array of (`kind`, `start`, `end`) spans that is empty for null or empty text.

    Positions are zero-based code point offsets, and `end` is exclusive. Spans are ordered by kind
    (email, ip, card, phone, name, identifier), then by start. The first four kinds may overlap.
    """

    def find(texts: pa.Array) -> pa.Array:
        spans_per_text = find_spans(TextBatch(texts), model)
        spans = pa.array(
            [span for spans in spans_per_text for span in spans], _SPAN_TYPE
        )
        return make_list_array(
            spans, np.array([len(spans) for spans in spans_per_text])
        )

    return_type = "array<struct<kind: string, start: int, end: int>>"
    return docs.withColumn("pii", map_text_batches("text", find, return_type))


def redact_pii(docs: DataFrame, model: Weights) -> DataFrame:
    """Replace PII in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans merge into one placeholder, taken from the earliest span (longest on ties).
    Null texts and texts without PII are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        batch = TextBatch(texts)
        texts_with_spans = zip(batch.strings, find_spans(batch, model))
        return pa.array(
            [_redact_spans(*pair) if pair[1] else None for pair in texts_with_spans],
            pa.string(),
        )

    return docs.withColumn(
        "text", coalesce(map_text_batches("text", redact, "string"), "text")
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
