"""Runs corpus stages with checkpoints, so an interrupted run resumes after the last completed stage."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from ledgerline.functions import set_signature
from ledgerline.llm.queries import read_corpus_table
from ledgerline.sources.store import Store

# Takes a Spark session, the previous stage's output and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels", "benchmark")

_log = logging.getLogger(__name__)


def run_stages(
    stages: Sequence[tuple[str, Stage]], data_dir: str, store: Store
) -> DataFrame:
    """Apply the named `stages` to the documents in `data_dir` and return the final output.

    Each output is written as Parquet, committed to `store` and read back for the next stage. A
    completed stage is skipped unless an input file or the name of an earlier stage has changed.
    Changes to code or vocabularies are not detected and require a new store.
    """
    names = [name for name, _ in stages]
    if len(set(names)) < len(names):
        raise ValueError(f"stages need distinct names, not {names}")
    spark = store.spark
    input_fingerprint = _fingerprint_inputs(spark, data_dir)
    completed = (
        list_completed_stages(store)
        if store.properties.get("inputs") == input_fingerprint
        else []
    )

    docs = read_corpus_table(spark, data_dir)
    for index, (name, stage) in enumerate(stages):
        if index < len(completed) and completed[index]["stage"] == name:
            _log.info("%s is up to date", name)
            docs = spark.read.parquet(*store.paths(name))
            continue
        store.clear(*names[index:])
        path = store.new_folder(name)
        rows_in = docs.count()
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        completed = [
            *completed[:index],
            {"stage": name, "rows_in": rows_in, "rows_out": docs.count()},
        ]
        store.commit(inputs=input_fingerprint, stages=completed)
        _log.info("%(stage)s kept %(rows_out)d of %(rows_in)d rows", completed[-1])
    return docs


def list_completed_stages(store: Store) -> list[dict]:
    """Return `stage`, `rows_in` and `rows_out` for each committed stage, in execution order."""
    return store.properties.get("stages", [])


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    """Fingerprint the input files by path, size and modification time, without reading them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([f"{data_dir}/{name}.parquet" for name in _INPUT_TABLES])
    signature = set_signature("path", "length", "modificationTime")
    return files.agg(to_json(struct(signature.alias("files")))).first()[0]
