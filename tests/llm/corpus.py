"""Small test corpora and helpers. All text defined here is synthetic."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "one",
    "Two words",
    "1234 5678 !?",
    "  leading and trailing  \n",
    "İstanbul ΟΔΟΣ Straße ÉCOLE K",
    "no break space\x1cunit\x85next line",
    "emoji 😀😀 and 𝔘𝔫𝔦𝔠𝔬𝔡𝔢 beyond the plane",
    "漢字とかなの文章です。空白はありません。",
    "é combining ́ and a \x00 byte",
    "windows\r\nline ends\r\nwindows\r\n",
    "x" * 5000,
]

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "n_words Score kept content secrets pii repeats hit_words fingerprint token_ids n_tokens label"
    " text_hash words window start end length count first prefix stretches feature node a.b"
).split()

_SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def generate_words(
    rng: Random, count: int, syllables: str = "ka lo mi nu pe ra si tu"
) -> list[str]:
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(rng: Random, num_sentences: int, **options) -> str:
    """Generate sentences of twelve synthetic words, one sentence per line."""
    lines = (" ".join(generate_words(rng, 12, **options)) for _ in range(num_sentences))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    schema = _SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return spark.createDataFrame(table("documents", list(enumerate(texts)))).drop(
        "lang"
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def write_corpus(
    data_dir: Path, texts: Sequence[str | None] = (), **tables: Sequence
) -> str:
    """Write a corpus with `texts` as its documents and return its path. Omitted tables are empty."""
    rows_by_table: Mapping[str, Sequence] = {
        "documents": list(enumerate(texts))
    } | tables
    for name in _SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_sample_texts(samples_dir: Path, dataset: str = "sf0.001") -> list[str]:
    return pq.read_table(samples_dir / dataset / "documents.parquet")[
        "text"
    ].to_pylist()


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several columns, ordered by `doc_id`."""
    sorted_table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [sorted_table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))
